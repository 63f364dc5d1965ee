"""Packing of token ids into training sequences of a fixed length.

Documents are cut into whole sequences, and what remains of each is packed by
minimum bin slack: for one window after the other, a subset-sum table, kept as
the bits of one number, tells which multiset of the remaining lengths comes
closest to filling it, and is traced back to how many of each length to take.
A window that no multiset fills is topped up with the start of a further
remainder, so only the last window of a task can stay short.

Every task packs the documents of its partition, with a bounded number of them
waiting, so nothing is shuffled and a lost task is simply run again."""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climarc.llm.bpe import byte_letters
from climarc.llm.shared import bound_batches

#: Remainders that wait in a task until windows are filled, and that are left
#: waiting for better company.
WAITING, LEFT = 8192, 2048
#: Encoded stretches between spaces that a worker remembers.
REMEMBERED = 500_000
#: Words of lower-case letters up to U+00FF, which normalising leaves as they are.
PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: The marks that end a stretch, after such a letter.
MARKS = rb"[!-/:-@[-`{-~]"
FINAL_MARKS = re.compile(MARKS + rb"(?:(?<=[a-z]" + MARKS + rb")|(?<=\xc3[\x9f-\xb6\xb8-\xbf]" + MARKS + rb"))" + MARKS + rb"*(?=\s|\Z)")
LETTERS = {byte: letter for letter, byte in byte_letters().items()}
PIECE = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordEncoder:
    """Token ids of whole texts, for vocabularies of lower-case letters that
    drop white space.

    Such a vocabulary never merges over a space, nor from letters to the marks
    after them, so the ids of a text are those of its stretches in between, and
    each stretch is encoded once.  Plain words go straight to the merges."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        if self._ids(b"A b!") != b"".join(map(self._ids, [b"a", b"b", b"!"])):
            raise ValueError("the vocabulary has upper-case letters or tokens for white space")

    def _ids(self, stretch: bytes) -> bytes:
        if PLAIN.fullmatch(stretch):
            ids = [token.id for token in self.tokenizer.model.tokenize(stretch.decode("latin-1").translate(LETTERS))]
        else:
            ids = self.tokenizer.encode(stretch.decode(), add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def __call__(self, text: str) -> bytes:
        data = text.encode()
        lower = data.lower()
        if not any(name in lower for name in self.special):
            data = FINAL_MARKS.sub(rb" \g<0>", lower)
        stretches = data.split()
        new = set(stretches).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(stretches)
        for stretch in new:
            self.known[stretch] = self._ids(stretch)
        return b"".join(map(self.known.__getitem__, stretches))


@lru_cache(2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """How many of each length to put into one window so that as little as
    possible stays free.  ``counts`` tells how many there are of each length.

    The longest goes in first, as it is the hardest to place."""
    longest = max(counts)
    taken, room = Counter({longest: 1}), capacity - longest
    reachable, every, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        for _ in range(min(counts[length] - taken[length], room // length)):
            wider = (reachable | reachable << length) & every
            if wider == reachable:
                break
            steps.append((length, reachable))
            reachable = wider
        if reachable >> room:
            break
    at = reachable.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> at & 1:
            taken[length] += 1
            at -= length
    return taken


class Packer:
    """Packs the pieces of one task.  A piece is (document, start, ids), with
    ids packed as 32-bit integers; ``rows`` gathers what is placed."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list] = defaultdict(list)
        self.number = 0
        self.rows: list[tuple] = []

    def add(self, doc: tuple, ids: bytes) -> None:
        size = 4 * self.capacity
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            self._place([(doc, at // 4, ids[at : at + size])])
        if whole < len(ids):
            self._wait((doc, whole // 4, ids[whole:]))

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[2]) // 4].append(piece)
        self.number += 1

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.number -= 1
        return piece

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids in pieces:
            self.rows.append((*doc, start, len(ids) // 4, ids, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def fill(self, leave: int) -> None:
        """Fill windows until at most ``leave`` pieces wait."""
        while self.number > leave:
            taken = fullest({length: len(pieces) for length, pieces in self.waiting.items()}, self.capacity)
            free = self.capacity - sum(length * n for length, n in taken.items())
            repeats = min(len(self.waiting[length]) // n for length, n in taken.items())
            for _ in range(repeats if not free else 1):
                window = [self._take(length) for length, n in taken.items() for _ in range(n)]
                if free and self.number:
                    # All that would fit is in, so any other piece is longer than the gap.
                    doc, start, ids = self._take(max(self.waiting))
                    window.append((doc, start, ids[: 4 * free]))
                    self._wait((doc, start + free, ids[4 * free :]))
                elif free:
                    self._place_short(window)
                    return
                self._place(window)

    def _place_short(self, window: list[tuple]) -> None:
        """Cut a window that nothing is left for into sequences whose lengths
        are powers of two, which need no padding."""
        left = sum(len(ids) for _, _, ids in window) // 4
        while left:
            size = room = 1 << left.bit_length() - 1
            part = []
            while room:
                doc, start, ids = window.pop(0)
                part.append((doc, start, ids[: 4 * room]))
                if len(ids) > 4 * room:
                    window.insert(0, (doc, start + room, ids[4 * room :]))
                room -= len(part[-1][2]) // 4
            self._place(part)
            left -= size


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents: the id, where the piece starts among its
    document's tokens, its length, its ids (little-endian unsigned 32-bit
    integers), the document's number of tokens, and the piece's sequence and
    place in it.

    Each document's tokens are followed by the token ``end``; a null or empty
    text has this one only.  Repeated rows and rows without an id are packed
    each for itself, and an empty table gives no pieces.  Sequences are full,
    but for a few at the end of a partition whose lengths are powers of two.
    Their numbers hold the partition's number above 32 bits, so store ``docs``
    first if it could be dealt to tasks in another way when it is read again."""
    spark = docs.sparkSession
    bound_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    columns = [doc_id, *(part.split()[0] for part in PIECE.split(", "))]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, last = encoder(definition.value), np.array([end], "<u4").tobytes()
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)

        def placed() -> pd.DataFrame:
            rows, packer.rows = packer.rows, []
            return pd.DataFrame([(key, start, n, ids, total, *place) for key, total, start, n, ids, *place in rows], columns=columns)

        for frame in frames:
            for key, content in zip(frame["key"], frame["content"]):
                ids = encode(content) + last
                packer.add((key, len(ids) // 4), ids)
                if packer.number > WAITING:
                    packer.fill(LEFT)
            yield placed()
        packer.fill(0)
        yield placed()

    # As strings, ids beside nulls keep all their digits in pandas.
    rows = docs.select(F.col(doc_id).cast("string").alias("key"), F.coalesce(text, F.lit("")).alias("content"))
    return rows.mapInPandas(run, f"`{doc_id}` string, {PIECE}").withColumn(doc_id, F.col(doc_id).cast(docs.schema[doc_id].dataType))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every token of every document lies in sequences of 2048."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
