"""Byte-level BPE through SentencePiece: a model written straight from a vocabulary of byte strings.

SentencePiece merges characters, so each byte gets a character of its own and
each vocabulary entry becomes a piece of those characters. A piece's score is
its negative rank, so the lowest rank merges first; there is no normalisation
and no added space. A text is split into pre-tokens by a pattern, each encoded
by itself; decoding looks every id's bytes up and joins them.
"""

from __future__ import annotations

import base64
import os
import struct

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.rows import table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
FIRST_CHAR = 0x100
REMEMBERED = 1 << 17
_TO_CHARS = {b: chr(FIRST_CHAR + b) for b in range(256)}


def read_vocabulary(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} must run from 0 without gaps")
    return [token for _, token in ranked]


def chars(data: bytes) -> str:
    """A character for each byte."""
    return data.decode("latin-1").translate(_TO_CHARS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: bytes with their length, an int as a varint, a float as 32 bits."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def model(vocabulary: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the vocabulary's ranks; the unknown piece comes last."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [(chars(token), -float(rank), normal) for rank, token in enumerate(vocabulary)]
    pieces.append(("<unk>", 0.0, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(vocabulary))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return (
        b"".join(_field(1, _field(1, p.encode()) + _field(2, score) + _field(3, kind)) for p, score, kind in pieces)
        + _field(2, trainer)
        + _field(3, normalizer)
    )


class Encoder:
    """Encodes texts with a model; remembers the ids of pre-tokens it has seen, up to a bound."""

    def __init__(self, vocabulary: list[bytes], pattern: str = SPLIT):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model(vocabulary))
        self.split = regex.compile(pattern).findall
        self.whole = {token: rank for rank, token in enumerate(vocabulary)}
        self.seen: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers, one after another."""
        parts, seen = self.split(text), self.seen
        if new := list({p for p in parts if p not in seen}):
            data = [p.encode() for p in new]
            for part, token in zip(new, data, strict=True):
                found = [self.whole[token]] if token in self.whole else self.processor.encode(chars(token))
                seen[part] = struct.pack(f"<{len(found)}i", *found)
        ids = b"".join(map(seen.__getitem__, parts))
        if len(seen) > REMEMBERED:  # common pre-tokens came early and stay
            for part in new:
                del seen[part]
        return ids


_encoders: dict[int, Encoder] = {}


def encoded(text: Column, vocabulary_path: str, pattern: str = SPLIT) -> Column:
    """The token ids of a text column (array of int); null counts as empty and gives no ids."""
    vocabulary = _shared(read_vocabulary(vocabulary_path))
    key = hash((vocabulary_path, pattern))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        if key not in _encoders:
            _encoders[key] = Encoder(vocabulary.value, pattern)
        found = [_encoders[key].encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        flat = pa.py_buffer(b"".join(found))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, flat]))

    return ids(F.coalesce(text, F.lit("")))


def decoded(ids: Column, vocabulary_path: str) -> Column:
    """The bytes that token ids stand for; null or no ids give no bytes."""
    vocabulary = _shared(read_vocabulary(vocabulary_path))

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        token = vocabulary.value.__getitem__
        at, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        return pa.array([b"".join(map(token, flat[s:e].tolist())) for s, e in zip(at[:-1], at[1:], strict=True)])

    return text(F.coalesce(ids, F.array().cast("array<int>")))


def _shared(vocabulary: list[bytes]):
    """A copy for the executors, which may not see the file."""
    return SparkSession.active().sparkContext.broadcast(vocabulary)


def tokenized(
    docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, token ids, their ``decoded`` bytes and a digest of the text of each document.

    Rows stay as they are: repeated and null ids too. The file defaults to the
    multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    ids = docs.select(F.col(f"`{id_col}`").alias(id_col), F.sha2(text, 256).alias("text_sha256"), encoded(text, path).alias("ids"))
    return ids.withColumn("decoded", decoded(F.col("ids"), path))


def verified_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Id, token count and token ids of each document, and whether they decode to its exact text."""
    exact = (F.sha2("decoded", 256) == F.col("text_sha256")).alias("exact")
    return tokenized(docs, vocabulary_path).select("doc_id", F.size("ids").alias("n_tokens"), "ids", exact)


def token_digests(tokens: DataFrame) -> DataFrame:
    """Tokenized documents by count and digest: of the decimal ids joined by commas, and of the decoded bytes."""
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    return token_digests(tokenized(table(spark, folder, "documents")))
