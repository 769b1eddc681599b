"""A small table store of Parquet directories with all-or-nothing commits.

Each table lives at ``<root>/<layer>/<name>/`` as a series of commit
directories ``c000001-replace``, ``c000002-append`` and so on. The last thing
a commit writes is ``_LIVE``, a small file with the folders that make up the
table from then on and the table's columns. A commit without it doesn't count,
so a write that dies midway is never read and the previous version stays in
place until its replacement is complete. A column added by a later append reads
as NULL in earlier rows; reads take the columns from ``_LIVE`` and open no file
to find them.

A table may be partitioned: its commits then hold one ``_part=<value>``
folder per partition, and a *partial* commit replaces only the partitions whose
rows a batch changes; partitions that only gain rows get one more folder.
Before such a write, rows of one partition are brought together, so that the
number of files follows the size of the data.

Paths may be on any Hadoop-compatible file system; listing goes through
Hadoop's ``FileSystem`` so the same code works on a cluster's shared storage.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_COMMIT = re.compile(r"^c(\d{6})-(?:replace|append|partial)(?:-([A-Za-z0-9_]+))?$")
PART = "_part"
LIVE = "_LIVE"
#: Ids and digests, which barely repeat, take up to half less room than with snappy.
CODEC = "zstd"
#: A partition with so many folders is written anew at its next change, so that its files stay few.
MOST_FOLDERS = 32


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._made: set[str] = set()

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]

    def write_text(self, path: str, text: str) -> None:
        """Write a small file that appears whole or not at all."""
        fs, p = self._fs(path)
        unfinished = self._Path(f"{path}.new")
        out = fs.create(unfinished, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(unfinished, p):
            raise OSError(f"could not write {path}")

    def read_text(self, path: str) -> str | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def _write(
        self, df: DataFrame | None, path: str, partition: Column | None = None, in_place: DataFrame | None = None
    ) -> None:
        """Write one commit's data files.

        With ``partition``, rows go to ``_part=<value>`` folders; the data
        files keep every column, the folder name only routes the read. Rows
        of ``in_place`` already lie together by partition and are written by
        the tasks that hold them.
        """
        self._made.add(path)
        if partition is None:
            df.write.mode("errorifexists").option("compression", CODEC).parquet(path)
        else:
            dealt = [] if df is None else [df.withColumn(PART, partition.cast("string")).hint("rebalance", PART)]
            placed = [] if in_place is None else [in_place.withColumn(PART, partition.cast("string"))]
            parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dealt + placed)
            parts.write.mode("errorifexists").option("compression", CODEC).partitionBy(PART).parquet(path)

    # -- tables ----------------------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _entries(self, layer: str, name: str) -> list[tuple[int, str | None, str]]:
        """(number, token, path) of every commit folder, complete or not, in order."""
        base = self.table_path(layer, name)
        found = [(_COMMIT.match(child), child) for child in self._children(base)]
        return sorted(((int(m.group(1)), m.group(2), f"{base}/{child}") for m, child in found if m), key=lambda e: e[0])

    def _partition_dirs(self, path: str) -> dict[str, list[str]]:
        prefix = f"{PART}="
        return {c[len(prefix):]: [f"{path}/{c}"] for c in self._children(path) if c.startswith(prefix)}

    def _live(self, layer: str, name: str) -> tuple[T.StructType | None, dict[str, list[str]]]:
        """What a read sees, as the newest complete commit lists it: the columns, and partition (or commit) -> folders."""
        for _, _, path in reversed(self._entries(layer, name)):
            text = self.read_text(f"{path}/{LIVE}")
            if text is not None:
                found = json.loads(text)
                # Tables written before partitions could gain folders name a single one.
                folders = {k: [v] if isinstance(v, str) else v for k, v in found["folders"].items()}
                return T.StructType.fromJson(found["columns"]), folders
        return None, {}

    def _publish(self, path: str, columns: T.StructType, folders: dict[str, list[str]]) -> str:
        """Complete the commit at ``path``: from now on a read sees these columns of the rows in ``folders``."""
        self.write_text(f"{path}/{LIVE}", json.dumps({"columns": columns.jsonValue(), "folders": folders}))
        return path

    def partitions(self, layer: str, name: str) -> list[str]:
        return sorted(self._live(layer, name)[1])

    def scattered_partitions(self, layer: str, name: str) -> list[str]:
        """Partitions that have gained rows so often that they should be written anew."""
        return [k for k, folders in self._live(layer, name)[1].items() if len(folders) >= MOST_FOLDERS]

    def read_partitions(self, layer: str, name: str, values: list[str]) -> DataFrame | None:
        """Only the named partitions of a partitioned table, or None if none of them exist."""
        columns, live = self._live(layer, name)
        paths = [folder for v in values for folder in live.get(v, [])]
        return self.spark.read.schema(columns).parquet(*paths) if paths else None

    def exists(self, layer: str, name: str) -> bool:
        return self._live(layer, name)[0] is not None

    def read(self, layer: str, name: str) -> DataFrame:
        columns, live = self._live(layer, name)
        if columns is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed data under {self.root}")
        paths = [folder for folders in live.values() for folder in folders]
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        return self.read(layer, name) if self.exists(layer, name) else None

    def _next_path(self, layer: str, name: str, kind: str, token: str | None = None) -> str:
        existing = self._entries(layer, name)
        n = (existing[-1][0] + 1) if existing else 1
        suffix = f"-{token}" if token else ""
        return f"{self.table_path(layer, name)}/c{n:06d}-{kind}{suffix}"

    def replace(
        self, df: DataFrame | None, layer: str, name: str, partition: Column | None = None, in_place: DataFrame | None = None
    ) -> str:
        """Write ``df`` as the table's new content; readers see it only once it is complete.

        ``in_place`` holds further rows, or all, that already lie together by partition.
        """
        path = self._next_path(layer, name, "replace")
        self._write(df, path, partition, in_place)
        columns = reduce(_widened, [part.schema for part in (df, in_place) if part is not None], None)
        return self._publish(path, columns, {path: [path]} if partition is None else self._partition_dirs(path))

    def replace_partitions(
        self,
        df: DataFrame | None,
        layer: str,
        name: str,
        partition: Column,
        touched: list[str],
        in_place: DataFrame | None = None,
    ) -> str:
        """Replace the ``touched`` partitions with ``df``'s rows; a touched partition left empty is dropped.

        Rows of ``df`` for other partitions are added to them. ``in_place`` holds further rows
        for the touched ones: those read from these partitions that stay as they are.
        """
        columns, live = self._live(layer, name)
        columns = columns if df is None else _widened(columns, df.schema)
        path = self._next_path(layer, name, "partial")
        self._write(df, path, partition, in_place)
        kept = {k: folders for k, folders in live.items() if k not in touched}
        added = {k: kept.get(k, []) + folders for k, folders in self._partition_dirs(path).items()}
        return self._publish(path, columns, kept | added)

    def append(self, df: DataFrame, layer: str, name: str, token: str | None = None) -> str:
        """Add ``df``'s rows to the table as one commit; new columns widen the table, one of another type is refused."""
        columns, live = self._live(layer, name)
        columns = _widened(columns, df.schema)
        path = self._next_path(layer, name, "append", token)
        self._write(df, path)
        return self._publish(path, columns, live | {path: [path]})

    def commit_path(self, layer: str, name: str, token: str) -> str | None:
        """Folder of the complete commit that carries ``token``."""
        mine = (path for _, t, path in self._entries(layer, name) if t == token)
        return next((path for path in mine if self._exists(f"{path}/{LIVE}")), None)

    def append_once(self, df: DataFrame, layer: str, name: str, token: str) -> str | None:
        """Append ``df`` unless a complete append with the same ``token`` exists; replays become no-ops."""
        return None if self.commit_path(layer, name, token) else self.append(df, layer, name, token)

    def count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    def drop(self, layer: str, name: str) -> list[str]:
        """Empty a table and delete its data; folders that another run wrote are returned instead."""
        self.replace(self.read(layer, name).limit(0), layer, name)
        return self.remove_old_versions(layer, name)

    def remove_old_versions(self, layer: str, name: str) -> list[str]:
        """Delete the data of earlier versions that this object wrote and no read sees any more.

        Versions that another run wrote aren't this run's to delete; their
        folders are returned.
        """
        live, left = {folder for folders in self._live(layer, name)[1].values() for folder in folders}, []
        newest = max((path for *_, path in self._entries(layer, name) if self._exists(f"{path}/{LIVE}")), default=None)
        for *_, path in self._entries(layer, name):
            parts = [f"{path}/{child}" for child in self._children(path)]
            used = path in live or bool(live.intersection(parts)) or path == newest
            for old in [part for part in parts if part not in live] if used else [path]:
                if path in self._made:
                    fs, p = self._fs(old)
                    fs.delete(p, True)
                else:
                    left.append(old)
        return left


def _nullable(columns: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in columns])


def _widened(columns: T.StructType | None, more: T.StructType) -> T.StructType:
    """The table's columns followed by the new ones of ``more``."""
    known = {f.name: f.dataType.simpleString() for f in columns or []}
    for f in more:
        if known.get(f.name, f.dataType.simpleString()) != f.dataType.simpleString():
            raise ValueError(f"column {f.name} is {known[f.name]}, not {f.dataType.simpleString()}")
    return T.StructType([*(columns or []), *_nullable([f for f in more if f.name not in known])])
