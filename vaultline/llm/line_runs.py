"""Line dedup by winnowing: repeated runs of lines are found through sparse fingerprints and deleted.

A run is a few lines, or fewer if they are long: one long line is a run of its
own. Of the short line sequences in a run, the one with the least hash is its
fingerprint, so equal runs have equal fingerprints and neighbouring runs mostly
share theirs. Only these minima are stored and joined. Around the places of
those that occur again, matches extend both ways over the runs that hold the
place: the earliest occurrence of each run stays, and the lines of later ones
are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.lines import digest, normal, without_lines
from vaultline.llm.rows import ROW, numbered, stored, table

RUN = 3
SEQUENCE = 2
#: Lines of so many characters together are a run however few they are: about 50 words.
ENOUGH = 300
#: A word counts as so many characters at least, the space after it included.
WORD = 6
LINES = "array<struct<line:int,size:int,digest:binary>>"
_LINES = pa.list_(pa.struct([("line", pa.int32()), ("size", pa.int32()), ("digest", pa.binary())]))
_MARKS = pa.list_(pa.struct([("mark", pa.binary()), ("at", pa.int32())]))
_RUNS = pa.list_(pa.struct([("lines", pa.list_(pa.int32())), ("run", pa.binary())]))


def measured(text: str | None) -> list[dict]:
    """Number, size and digest of each non-blank line."""
    lines = [(n, line) for n, line in enumerate(map(normal, (text or "").split("\n"))) if line]
    return [{"line": n, "size": max(len(x) + 1, WORD * (x.count(" ") + 1)), "digest": digest(x.encode())} for n, x in lines]


def fingerprints(lines: list[dict], run: int, sequence: int, enough: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Each run as its first and last line (exclusive), with place and hash of its fingerprint.

    Runs have ``run`` lines, or fewer of ``enough`` characters together. Those
    that shorter runs inside them cover are left out, as they add nothing.
    """
    sizes, digests = [x["size"] for x in lines], [x["digest"] for x in lines]
    marks = [[digest(b"".join(digests[i : i + n])) for i in range(len(lines) - n + 1)] for n in range(1, sequence + 1)]
    for i in range(len(lines)):
        for end in range(i + 1, min(i + run, len(lines)) + 1):
            size = sum(sizes[i:end])
            if (end - i < run and size < enough) or size - max(sizes[i], sizes[end - 1]) >= enough:
                continue
            wide = min(sequence, end - i)
            least = min(range(i, end - wide + 1), key=lambda k: (marks[wide - 1][k], -k))
            yield i, end, least, marks[wide - 1][least]


def deduplicated(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, sequence: int = SEQUENCE, enough: int = ENOUGH
) -> DataFrame:
    """Per row of ``docs``: id, ``text`` without later repeated runs, ``n_removed`` lines and their ``removed`` spans.

    A line goes if it lies in a run that occurs at an earlier place: in a document
    with a smaller id, or further up. A run is ``run`` non-blank lines, or fewer
    that have ``enough`` characters together. Rows without an id rank last; of
    repeated rows the first stays whole. Lines count as equal in any case and
    spacing. Texts too short for a run, null and empty ones stay as they are; an
    empty table gives an empty result.
    """

    @F.arrow_udf(LINES)
    def lines_of(texts: pa.Array) -> pa.Array:
        return pa.array([measured(t.as_py()) for t in texts], _LINES)

    @F.arrow_udf("array<struct<mark:binary,at:int>>")
    def minima(lines: pa.Array) -> pa.Array:
        found = [{(mark, at) for *_, at, mark in fingerprints(x.as_py(), run, sequence, enough)} for x in lines]
        return pa.array([[{"mark": mark, "at": at} for mark, at in some] for some in found], _MARKS)

    @F.arrow_udf("array<struct<lines:array<int>,run:binary>>")
    def around(lines: pa.Array, marks: pa.Array) -> pa.Array:
        """The runs whose fingerprint is one of the given places."""
        out = []
        for some, again in zip(lines, marks, strict=True):
            some, places = some.as_py(), {(m["mark"], m["at"]) for m in again.as_py()}
            runs = [some[i:end] for i, end, at, mark in fingerprints(some, run, sequence, enough) if (mark, at) in places]
            out.append([{"lines": [x["line"] for x in r], "run": digest(b"".join(x["digest"] for x in r))} for r in runs])
        return pa.array(out, _RUNS)

    rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")))
    lines = stored(rows.select(ROW, "id", lines_of("text").alias("l")), "line-digests")
    marks = stored(lines.select(ROW, F.explode(minima("l")).alias("m")).select(ROW, "m.*"), "line-minima")
    once = marks.groupBy("mark").agg(F.count("*").alias("n"), F.min(ROW).alias(ROW), F.min("at").alias("at")).where("n = 1")
    repeated = marks.join(once.select(ROW, "at", "mark"), [ROW, "at", "mark"], "left_anti")
    places = repeated.groupBy(ROW).agg(F.collect_list(F.struct("mark", "at")).alias("marks")).hint("merge")
    extended = lines.join(places, ROW).select(ROW, "id", F.explode(around("l", "marks")).alias("r")).select(ROW, "id", "r.*")
    runs = stored(extended, "repeated-runs")

    first_line = F.element_at("lines", 1).alias("line")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", ROW, first_line)
    firsts = runs.groupBy("run").agg(F.min(place).alias("first")).select("run", f"first.{ROW}", "first.line")
    later = runs.select(ROW, "run", "lines", first_line).join(firsts, [ROW, "line", "run"], "left_anti")
    gone = later.groupBy(ROW).agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("gone"))
    gone = stored(gone, "later-runs").hint("merge")  # the list grows with the corpus, so it is never broadcast
    out = rows.join(gone, ROW, "left").withColumn("cut", without_lines(F.col("text"), F.col("gone")))
    return out.select(F.col("id").alias(id_col), F.col("cut.text").alias("text"), F.size("cut.removed").alias("n_removed"), "cut.removed")


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place in the corpus already has."""
    return deduplicated(table(spark, folder, "documents"))
