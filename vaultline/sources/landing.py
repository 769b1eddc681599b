"""Landing feeds: raw text rows tagged with the delivery they came in.

A *landed frame* holds the feed's columns as text plus ``file_name`` (the
landing file) and ``landed_at`` (when that file arrived). One distinct
``(file_name, landed_at)`` pair is one delivery; a file delivered twice is
two deliveries. Landed frames come from CSV files in a landing folder or
from a table that already keeps landed rows with those two columns.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.spec import SourceSpec

HEADERS_AT_ONCE = 32
FILE_NAME = "file_name"
LANDED_AT = "landed_at"
DELIVERY = (FILE_NAME, LANDED_AT)

SOURCE_FILE = "_source_file"
SOURCE_SYSTEM = "_source_system"
INGEST_TS = "_ingest_ts"
LINEAGE = (SOURCE_FILE, SOURCE_SYSTEM, INGEST_TS)


def read_csv_landing(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read headered CSV files with every column as text and tag each row with its delivery.

    The file's name is the delivery's name and its modification time is when
    it landed. Files are read by their own headers and meet by column name; a
    column that a file lacks is NULL there. Empty fields read as NULL, short rows
    are padded with NULL and surplus fields dropped, as Spark's CSV reader does.
    With the option ``multiLine="true"``, quoted text keeps its commas, doubled
    quotes and line breaks, and each file is read by one task.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    if options.get("multiLine") == "true":
        options = {"escape": '"'} | options
    for k, v in options.items():
        reader = reader.option(k, v)
    folder, same_header = _folder(spark, path), defaultdict(list)
    for file, header in headers(spark, path).items():
        same_header[header].append(file)
    parts = [_tagged(reader.option("basePath", folder).csv(files)) for _, files in sorted(same_header.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else _tagged(reader.csv(path))


def _folder(spark: SparkSession, path: str) -> str:
    """``path``, or the folder around it if it is a file."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return path if fs.getFileStatus(at).isDirectory() else at.getParent().toString()


def headers(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of every file below ``path`` whose name isn't hidden, read from many files at once."""
    jvm, root = spark._jvm, spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    listed, files = fs.listFiles(root, True), []
    while listed.hasNext():
        file = listed.next().getPath()
        if file.getName()[0] not in "._":
            files.append(file)

    def first_line(file) -> str:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
        try:
            return lines.readLine() or ""
        finally:
            lines.close()

    with ThreadPoolExecutor(HEADERS_AT_ONCE) as readers:
        return dict(zip([file.toString() for file in files], readers.map(first_line, files), strict=True))


def _tagged(df: DataFrame) -> DataFrame:
    # A landing layout of ``file_name=<name>/`` folders names the delivery by
    # its folder; otherwise the file's own name does.
    name = F.col(FILE_NAME) if FILE_NAME in df.columns else F.col("_metadata.file_name")
    return df.withColumns(
        {
            FILE_NAME: name.cast("string"),
            LANDED_AT: F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
        }
    )


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of landed rows that already carries ``file_name`` and ``landed_at``."""
    return spark.read.parquet(path)


def feed_columns(landed: DataFrame) -> list[str]:
    return [c for c in landed.columns if c not in DELIVERY and not c.startswith("_")]


def to_bronze(landed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Bronze rows: feed text unchanged plus lineage (_source_file, _source_system, _ingest_ts).

    ``_ingest_ts`` is the delivery's landing time, so every row of one
    delivery shares it and later deliveries sort after earlier ones.
    """
    cols = feed_columns(landed)
    return landed.select(
        *cols,
        F.col(FILE_NAME).alias(SOURCE_FILE),
        F.lit(spec.source_system).alias(SOURCE_SYSTEM),
        F.col(LANDED_AT).cast("timestamp_ntz").alias(INGEST_TS),
    )


def deliveries(landed: DataFrame) -> DataFrame:
    """One row per delivery with its row count, repeats included."""
    return landed.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows"))


def latest_delivery(landed: DataFrame) -> DataFrame:
    """The rows of the delivery with the greatest ``landed_at``.

    The newest landing time is a scalar subquery, so this is a filter on the
    scan rather than a join or a sort.
    """
    newest = landed.agg(F.max(LANDED_AT)).scalar()
    return landed.where(F.col(LANDED_AT) == newest)
