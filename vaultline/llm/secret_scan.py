"""Secret scans through an incremental ledger of content-addressed blobs.

A blob is a text under the SHA-256 of its bytes, however many paths or versions
hold it. The ledger remembers which blobs were scanned with which version of
the rules; a run scans one copy of each blob it lacks and then joins findings
back to all paths. New texts are scanned where they are read; what is joined to tell them
from known ones is the shorter list of the two.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.rows import ROW, as_bytes, numbered, stored, table
from vaultline.workspace import checkpoint_root

RULES_VERSION = "1"
ASSIGNED = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(rb"[0-9a-f]{24,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
SPANS = "array<struct<kind:string, start:int, end:int>>"


def secrets_in(text: bytes) -> list[dict]:
    """Kind, start and end (in characters, end exclusive) of each secret in a UTF-8 text, in order."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    out, chars, last = [], 0, 0
    for start, kind, end in sorted(found):
        chars += len(text[last:start].decode(errors="replace"))
        last = start
        out.append({"kind": KINDS[kind], "start": chars, "end": chars + end - start})
    return out


class Ledger:
    """Findings by blob and rule version, in a Parquet folder that each scan adds to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        schema = f"blob binary, version string, spans {SPANS}"
        where = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        there = where.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(where)
        return self.spark.read.schema(schema).parquet(self.path) if there else self.spark.createDataFrame([], schema)

    def scan(self, docs: DataFrame, id_col: str, text_col: str, version: str = RULES_VERSION) -> DataFrame:
        """Scan the blobs of ``docs`` that ``version`` hasn't seen; one row per row of ``docs`` with its spans.

        Null counts as an empty text, in which nothing is found. A run that stops
        before its write ends leaves the ledger as it was, and the next one scans
        the same blobs. Ids may repeat or be null; other columns are ignored, and an
        empty table gives an empty result.
        """
        rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), as_bytes(text_col).alias("text")))
        rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
        paths = stored(rows.select(ROW, "id", "blob"), "blob-paths")
        seen = self.read().where(F.col("version") == version).select("blob")
        firsts = paths.groupBy("blob").agg(F.min(ROW).alias(ROW)).join(seen, "blob", "left_anti")
        unseen = stored(firsts.select(ROW), "unseen-blobs")
        if 2 * unseen.count() < paths.count():
            new = rows.join(unseen, ROW, "left_semi")
        else:
            others = stored(paths.select(ROW).join(unseen, ROW, "left_anti"), "other-copies")
            new = rows.join(others, ROW, "left_anti")

        @F.arrow_udf(SPANS)
        def spans(texts: pa.Array) -> pa.Array:
            return pa.array([secrets_in(t.as_py()) for t in texts], _SPANS)

        scanned = new.select("blob", F.lit(version).alias("version"), spans("text").alias("spans"))
        scanned.write.mode("append").parquet(self.path)
        found = self.read().where((F.col("version") == version) & (F.size("spans") > 0)).select("blob", "spans")
        return paths.join(found, "blob", "left").select(
            F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
        )


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def span_digests(found: DataFrame) -> DataFrame:
    """Secrets per document: a count of each kind, and all spans as text and digest."""
    listed = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = "CAST(size(filter(spans, s -> s.kind = '{0}')) AS BIGINT) AS n_{0}"
    counts = [F.expr(count.format(kind)) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    ledger = Ledger(spark, f"{checkpoint_root(spark)}/vaultline/secret-ledger-{uuid.uuid4().hex[:12]}")
    return span_digests(ledger.scan(table(spark, folder, "documents"), "doc_id", "text"))
