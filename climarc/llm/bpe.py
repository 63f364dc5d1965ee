"""Byte-pair encoding of texts in linear time, and decoding.

A word is cut into tokens without replaying merges.  An Aho-Corasick automaton
gives the longest token that starts at each byte.  The encoder takes tokens
from left to right, and keeps one only if merging it and the token before it,
byte by byte, would give just these two; otherwise it tries the next shorter
token, and steps back from dead ends.  The result equals that of the merges.
Decoding copies byte ranges out of one string that holds all tokens."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm.shared import bound_batches, utf8

#: How the byte-level vocabulary splits a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words, and pairs of tokens, that a worker remembers.
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 characters for themselves, the others for code points from 256."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary; tokens are numbered by merge order inside."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        ids, letters = content["model"]["vocab"], byte_letters()
        names = list(letters)
        index = {name: i for i, name in enumerate(names)}
        self.parts: list[tuple[int, int] | None] = [None] * len(names)
        self.merged: dict[tuple[int, int], int] = {}
        for merge in content["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = index[left], index[right]
            self.merged[pair] = index[left + right] = len(names)
            self.parts.append(pair)
            names.append(left + right)
        self.tokens = [bytes(letters[x] for x in name) for name in names]
        self.sizes = [len(token) for token in self.tokens]
        self.ids = [ids[name] for name in names]
        self.packed = [number.to_bytes(4, "little") for number in self.ids]
        self.automaton = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens):
            self.automaton.add_word(token.decode("latin-1"), number)
        self.automaton.make_automaton()
        numbers = {token: number for number, token in enumerate(self.tokens)}
        self.shorter = [next((numbers[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in numbers), None) for t in self.tokens]
        special = {x["content"]: x["id"] for x in content["added_tokens"] if x["special"]}
        self.special = {text: np.uint32(number).tobytes() for text, number in special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        by_id = dict(zip(self.ids, self.tokens)) | {number: text.encode() for text, number in special.items()}
        spelled = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.r_[0, np.cumsum([len(x) for x in spelled])]
        self.compatible: dict[tuple[int, int], bool] = {}
        self.starts: list = [None] * len(names)
        self.ends: list = [None] * len(names)
        self.known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that lie at one edge of a token while it is merged
        together, each with the merge that ends it."""
        pieces, end = [], len(self.parts)
        while True:
            pieces.append((token, end))
            if self.parts[token] is None:
                return pieces
            token, end = self.parts[token][side], token

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again: no
        merge across their border may come before the merges that use up the
        pieces beside it.  Of equal merges the leftmost comes first."""
        known = self.compatible.get((left, right))
        if known is None:
            known = self._fits(left, right)
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            self.compatible[left, right] = known
        return known

    def _fits(self, left: int, right: int) -> bool:
        starts = self.starts[right] = self.starts[right] or self._edge(right, 0)
        ends = self.ends[left] = self.ends[left] or self._edge(left, 1)
        merged = self.merged
        for a, end_a in ends:
            for b, end_b in starts:
                merge = merged.get((a, b))
                if merge is not None and merge < end_a and merge <= end_b:
                    return False
        return True

    def cut(self, word: bytes) -> list[int]:
        """The tokens of one word.  Mostly the longest tokens one after the
        other fit together; only otherwise is there a search."""
        letters = word.decode("latin-1")
        out = [token for _, token in self.automaton.iter_long(letters)]
        if all(map(self.fits, out, out[1:])):
            return out
        sizes, known = self.sizes, self.compatible
        dead, at, token, out = set(), 0, out[0], []
        while True:
            end = at + sizes[token]
            if end not in dead and (not out or (known.get((out[-1], token)) or self.fits(out[-1], token))):
                out.append(token)
                if end == len(word):
                    return out
                at, token = end, next(self.automaton.iter_long(letters, end))[1]
            else:
                shorter = self.shorter[token]
                while shorter is None:
                    dead.add(at)
                    token = out.pop()
                    at -= sizes[token]
                    shorter = self.shorter[token]
                token = shorter

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for piece in self.at_special.split(text) if self.at_special else [text]:
            if piece in self.special:
                out.append(self.special[piece])
                continue
            words = split_words().findall(piece)
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for word in [x for x in set(words) if x not in self.known]:
                self.known[word] = b"".join([self.packed[token] for token in self.cut(word.encode())])
            out.extend(map(self.known.__getitem__, words))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids spell."""
        numbers = np.frombuffer(ids, "<u4")
        starts = self.offsets[numbers]
        sizes = self.offsets[numbers + 1] - starts
        ends = np.cumsum(sizes)
        return self.spelling[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@lru_cache(1)
def split_words() -> regex.Pattern:
    return regex.compile(WORDS)


@lru_cache(2)
def vocabulary(definition: str) -> Vocabulary:
    """A worker builds the tables once."""
    return Vocabulary(definition)


class Tokenizer:
    """Column functions for the vocabulary file at ``path``.

    The file (under 2 MB) is read by the driver and sent to the workers."""

    def __init__(self, spark: SparkSession, path: str):
        bound_batches(spark)
        with open(path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """The token ids of whole texts, packed as little-endian unsigned
        32-bit integers; null counts as empty, and special tokens written out
        in a text are encoded as such."""
        definition = self.definition

        @F.pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            table = vocabulary(definition.value)
            return pd.Series([table.encode(text) for text in texts], dtype=object)

        return encoded(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The text that packed ids stand for.  Bytes that aren't UTF-8, as
        ids cut out of a text can give, become replacement characters."""
        definition = self.definition

        @F.pandas_udf("string")
        def decoded(packed: pd.Series) -> pd.Series:
            table = vocabulary(definition.value)
            return pd.Series([table.decode(bytes(ids)).decode("utf-8", "replace") for ids in packed], dtype=object)

        return decoded(ids)

    def both_ways(self, text: Column) -> Column:
        """A struct of ``ids`` as ``encode`` gives them, and ``decoded``, the
        text that these ids stand for; both in one pass through Python."""
        definition = self.definition

        @F.pandas_udf("ids binary, decoded string")
        def both(texts: pd.Series) -> pd.DataFrame:
            table = vocabulary(definition.value)
            ids = [table.encode(text) for text in texts]
            return pd.DataFrame({"ids": ids, "decoded": [table.decode(x).decode("utf-8", "replace") for x in ids]}, dtype=object)

        return both(F.coalesce(text, F.lit("")))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text
    decoded from them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), Tokenizer(spark, path))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    rows = docs.select("doc_id", tokenizer.both_ways(F.col("text")).alias("both")).select("doc_id", "both.*")
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(utf8("decoded"), 256).alias("decoded_sha256"),
    )
