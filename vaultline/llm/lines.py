"""Lines of a text as units that dedup operators compare, number and drop."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal(line: str) -> str:
    """A line for comparison: lower case, single spaces, none at the ends."""
    return " ".join(line.lower().split())


def digest(data: bytes) -> bytes:
    """128 bits, so that different lines of a very large corpus don't meet by chance."""
    return xxhash.xxh3_128_digest(data)


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_CUT = T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", _SPANS)])


@F.arrow_udf(_CUT)
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept, spans = [], []
    for text, numbers in zip(texts, dropped, strict=True):
        text, gone, removed = text.as_py(), set(numbers.as_py() or ()), []
        if gone and text is not None:
            lines, at, rest = text.split("\n"), 0, []
            for n, line in enumerate(lines):
                if n in gone:
                    removed.append({"start": at, "end": at + len(line)})
                else:
                    rest.append(line)
                at += len(line) + 1
            text = "\n".join(rest)
        kept.append(text)
        spans.append(removed)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(spans, pa.list_(span))], ["text", "removed"])


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines numbered in ``dropped``, and where those were in the original, in characters."""
    return _without(text, dropped)
