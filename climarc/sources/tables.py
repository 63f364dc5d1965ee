"""Stored result tables that batches can change in part.

A table is a folder under a shared root (by default below
``spark.checkpoint.dir``) with Parquet folders and a list of versions::

    <root>/<table>/<write>/...            what one write brought
    <root>/<table>/_versions/<number>     the parts of the table as of then

A version names the files' folders, by part: a bucket of a key, or a year.  A
batch writes the parts that it touches into a new folder, and the next version
takes the other parts from where they are.  Rows that are only added lie in folders
of their own, which are merged by eights, so that a part has few of them and no
row is written again for every batch.  A version appears in one step, and
only if nobody else took its number, so a job that dies half-way changes nothing,
and of two jobs that build on the same version one fails.  Readers keep the files
of the version they started with."""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climarc.session import shared_dir

#: Buckets of a table that is divided by a key; at 100 TB a bucket is still
#: rewritten by many tasks, as files within it are split.
BUCKETS = 64
PART = "_part"
WHOLE = ""
#: Added folders of a part that are merged into one; eight of those merge again.
MERGED_AT_ONCE = 8


class ConcurrentWrite(RuntimeError):
    """Someone else stored a version while this one was being made."""


class Version(NamedTuple):
    number: int
    layout: str
    schema: StructType | None
    parts: dict[str, list[str]]


def part_of(layout: str) -> Column:
    """``year:<date column>`` or ``bucket:<key column>`` as an expression."""
    kind, column = layout.split(":")
    return F.year(column) if kind == "year" else F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")


def merges_behind(folder: str) -> int:
    """How often the rows of a folder have been merged; its name tells."""
    return int(folder.split("/")[0].partition("-")[2] or 0)


class TableStore:
    """Tables below one root folder.

    Files that later versions no longer need are removed ``keep_seconds`` after
    they were replaced, so give it more than the longest job that reads them.
    A store removes only what it wrote itself."""

    def __init__(self, spark: SparkSession, root: str, keep_seconds: float = 86_400):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_seconds = keep_seconds
        self.written: dict[str, dict[str, float | None]] = {}

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> TableStore:
        """The default store of a data folder: a subfolder of the shared
        checkpoint folder named after the input path, so results computed
        from different inputs never mix."""
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").split("/")[-1] or "root")
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
        return cls(spark, f"{shared_dir(spark)}/climarc-tables/{tag}-{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _hadoop(self, path: str):
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def _names(self, path: str) -> list[str]:
        fs, folder = self._hadoop(path)
        return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []

    def version(self, name: str) -> Version:
        """The newest version; number 0 if there is none."""
        numbers = [int(x) for x in self._names(f"{self.path(name)}/_versions") if x.isdigit()]
        if not numbers:
            return Version(0, WHOLE, None, {})
        fs, file = self._hadoop(f"{self.path(name)}/_versions/{max(numbers)}")
        stream = fs.open(file)
        try:
            content = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(max(numbers), content["layout"], StructType.fromJson(content["schema"]), content["parts"])

    def _commit(self, name: str, new: Version) -> None:
        """Store ``new`` unless its number is taken."""
        content = json.dumps({"layout": new.layout, "schema": new.schema.jsonValue(), "parts": new.parts})
        jvm, versions = self.spark.sparkContext._jvm, f"{self.path(name)}/_versions"
        fs, draft = self._hadoop(f"{versions}/draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(content.encode())
        out.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        keep = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        keep[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
        try:
            context.rename(draft, self._hadoop(f"{versions}/{new.number}")[1], keep)
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if "FileAlreadyExistsException" in str(error.java_exception):
                raise ConcurrentWrite(f"{name}: version {new.number} was stored by another job") from error
            raise
        self._tidy(name, new)

    def _tidy(self, name: str, current: Version) -> None:
        """Remove own files that were replaced long enough ago."""
        own, now = self.written.setdefault(name, {}), time.time()
        needed = {folder for folders in current.parts.values() for folder in folders}
        for folder in [x for x in own if x not in needed]:
            own[folder] = own[folder] or now
            if now - own[folder] >= self.keep_seconds:
                fs, path = self._hadoop(f"{self.path(name)}/{folder}")
                fs.delete(path, True)
                del own[folder]

    def _store_files(self, name: str, df: DataFrame, layout: str, order_by: Sequence[str] | None = None, merges: int = 0) -> dict[str, list[str]]:
        """Write ``df`` into a new folder; the folders of its parts."""
        folder = uuid.uuid4().hex + (f"-{merges}" if merges else "")
        target = f"{self.path(name)}/{folder}"
        if not layout:
            (df.orderBy(*order_by) if order_by else df).write.parquet(target)
            parts = {WHOLE: [folder]}
        else:
            # Gathers each part in few files, and splits large ones.
            dealt = df.withColumn(PART, part_of(layout)).hint("rebalance", PART)
            (dealt.sortWithinPartitions(PART, *order_by) if order_by else dealt).write.partitionBy(PART).parquet(target)
            parts = {x.split("=")[1]: [f"{folder}/{x}"] for x in self._names(target) if x.startswith(PART)}
        self.written.setdefault(name, {}).update({x: None for folders in parts.values() for x in folders})
        return parts

    def exists(self, name: str) -> bool:
        return self.version(name).number > 0

    def read(self, name: str, parts: Sequence[str] | None = None, version: Version | None = None) -> DataFrame:
        """The table's rows, or those of some parts."""
        version = version or self.version(name)
        if not version.number:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        chosen = version.parts if parts is None else {x: version.parts.get(x, []) for x in parts}
        paths = [f"{self.path(name)}/{folder}" for folders in chosen.values() for folder in folders]
        return self.spark.read.schema(version.schema).parquet(*paths) if paths else self.spark.createDataFrame([], version.schema)

    def write(self, name: str, df: DataFrame, *, order_by: Sequence[str] | None = None, layout: str = WHOLE) -> DataFrame:
        """Replace the whole table by ``df`` and return the stored rows.

        ``order_by`` writes the rows in key order: over the whole table, or
        within each part of a ``layout``."""
        parts = self._store_files(name, df, layout, order_by)
        while True:
            new = Version(self.version(name).number + 1, layout, df.schema, parts)
            try:
                self._commit(name, new)
                return self.read(name, version=new)
            except ConcurrentWrite:
                continue  # this write doesn't build on what the other one stored

    def append(self, name: str, df: DataFrame, layout: str = WHOLE, after: Version | None = None) -> DataFrame:
        """Add rows and return the stored ones.  With ``after``, fail if that is
        no longer the newest version."""
        return self.read(name, version=self.add(name, df, layout, after)[0])

    def add(self, name: str, df: DataFrame, layout: str = WHOLE, after: Version | None = None) -> tuple[Version, dict[str, list[str]]]:
        """Like ``append``, but returns the new version and the folders of the
        added rows by part."""
        added = self._store_files(name, df, layout)
        while True:
            old = after or self.version(name)
            parts = {x: old.parts.get(x, []) + added.get(x, []) for x in {**old.parts, **added}}
            new = Version(old.number + 1, layout, old.schema or df.schema, parts)
            try:
                self._commit(name, new)
                return new, added
            except ConcurrentWrite:
                if after:
                    raise

    def merge_added(self, name: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Merge folders that were added to a part one after another.

        Only folders that were merged equally often are merged with each other,
        so a row is written again once for each eightfold growth of its part.
        ``combine`` may drop rows that others of the same folders replace.  If
        another job stores a version meanwhile, the merge is left to a later one."""
        merges = 0
        while True:
            old = self.version(name)
            equal = {x: [f for f in folders if merges_behind(f) == merges] for x, folders in old.parts.items()}
            full = {x: folders for x, folders in equal.items() if len(folders) >= MERGED_AT_ONCE}
            if not full:
                return
            rows = combine(self.read(name, version=old._replace(parts=full)))
            merged = self._store_files(name, rows, old.layout, merges=merges + 1)
            parts = {x: [f for f in folders if f not in full.get(x, [])] + merged.get(x, []) for x, folders in old.parts.items()}
            try:
                self._commit(name, old._replace(number=old.number + 1, parts=parts))
            except ConcurrentWrite:
                return
            merges += 1

    def touched(self, keys: DataFrame, layout: str) -> list[str]:
        """The parts that ``keys`` lie in: buckets, or years of the calendar."""
        return [str(row[0]) for row in keys.select(part_of(layout)).distinct().collect()]

    def replace_parts(self, name: str, df: DataFrame, layout: str, parts: Sequence[str], after: Version) -> Version:
        """Put ``df`` in place of ``parts``; other parts keep their files.  Fails
        if ``after`` is no longer the newest version."""
        fresh = self._store_files(name, df, layout)
        kept = {x: folders for x, folders in after.parts.items() if x not in parts}
        new = Version(after.number + 1, layout, after.schema or df.schema, kept | fresh)
        self._commit(name, new)
        return new

    def replace_keys(
        self, name: str, fresh: DataFrame, keys: DataFrame, key: Sequence[str], layout: str,
        parts: Sequence[str] | None = None, after: Version | None = None,
    ) -> DataFrame:
        """Replace the rows of ``keys`` by ``fresh``, rewriting only the parts
        they lie in, and return the stored rows.  A table that was stored in
        another layout is rewritten once.  ``parts`` are those of ``keys``, if
        the caller knows them.  With ``after``, fail if that is no longer the
        newest version."""
        old = after or self.version(name)
        parts = self.touched(keys, layout) if parts is None else parts
        if old.number:
            same = old.layout == layout
            parts = parts if same else list(old.parts)
            rest = self.read(name, parts if same else None, old).join(keys.select(*key), list(key), "left_anti")
            fresh = rest.unionByName(fresh)
        return self.read(name, version=self.replace_parts(name, fresh, layout, parts, old))


def append_rows(store: TableStore, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append ``df`` to the stored table ``name`` and return the stored rows.

    The whole load is refused before anything is stored when a column is null,
    a key repeats inside the load, or a key is already stored.  Of two loads at
    the same time one fails."""
    before = store.version(name)
    nulls = df.where(F.greatest(*[F.col(c).isNull() for c in df.columns])).limit(1).count()
    if nulls:
        raise ValueError(f"{name}: refusing to append rows with nulls")
    if df.groupBy(*key).count().where("count > 1").limit(1).count():
        raise ValueError(f"{name}: refusing to append repeated keys")
    if before.number and df.join(store.read(name, version=before), list(key), "left_semi").limit(1).count():
        raise ValueError(f"{name}: refusing to append, a key is already stored")
    return store.append(name, df, after=before)
