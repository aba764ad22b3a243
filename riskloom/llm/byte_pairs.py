"""Byte-level BPE by tree reduction: halves are encoded apart and joined by mending the seam.

A text is halved until the parts are short; those are encoded as they are. To join two
neighbours, a window around the seam is encoded anew and grows until both of its edges are places
where a visible character is followed by a space. No match of the split pattern spans such a
place and none looks past it, so the tokens outside the window are those of the whole text.
Joining is associative, so parts may be joined in any order. Decoding concatenates up the tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from riskloom.llm.storage import table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 16_384
LEAF_TOKENS = 65_536
FIRST_WINDOW = 64
PART_ROWS = 64
SETTLED = re.compile(r"(?<=\S)(?= )")


class TreeEncoder:
    """Encodes and decodes with the token ranks of one file."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        table_ = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.leaf = tiktoken.Encoding("byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=table_, special_tokens={})
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        return self.encode_part(text, 0, len(text))

    def encode_part(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.leaf.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        left = self.encode_part(text, start, middle)
        return self.join(text, start, middle, end, left, self.encode_part(text, middle, end))

    def join(self, text: str, start: int, seam: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of text[start:end] from those of its two parts."""
        window = FIRST_WINDOW
        while True:
            low, high = max(start, seam - window), min(end, seam + window)
            before = [m.start() for m in SETTLED.finditer(text, low, seam) if m.start() > low]
            after = SETTLED.search(text, seam + 1, high)
            first = before[-1] if before else start if low == start else None
            last = after.start() if after else end if high == end else None
            if first is not None and last is not None:
                break
            window *= 2
        kept = self.tokens_within(reversed(left), len(text[first:seam].encode()))
        dropped = self.tokens_within(right, len(text[seam:last].encode()))
        return left[:len(left) - kept] + self.leaf.encode_ordinary(text[first:last]) + right[dropped:]

    def tokens_within(self, tokens, n_bytes: int) -> int:
        """How many of ``tokens`` make up exactly ``n_bytes``."""
        count = 0
        for token in tokens:
            if n_bytes <= 0:
                break
            n_bytes -= len(self.leaf.decode_single_token_bytes(token))
            count += 1
        return count

    def decode(self, tokens: list[int]) -> bytes:
        if len(tokens) <= LEAF_TOKENS:
            return self.leaf.decode_bytes(tokens)
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


@cache
def encoder(ranks: bytes, leaf_chars: int) -> TreeEncoder:
    """One encoder per Python worker: building the rank table takes longer than most batches."""
    return TreeEncoder(ranks, leaf_chars)


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small parts of batches, so that a worker holds the results of few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(at, PART_ROWS)


def read_ranks(spark: SparkSession, ranks_path: str) -> Broadcast:
    """The rank file, read on the driver for all tasks: its size does not depend on the data."""
    with open(ranks_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def with_tokens(docs: DataFrame, ranks_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``docs`` with ``tokens``, the ids of column ``text``, in that column's place.

    NULL and empty texts have no tokens. Other columns are kept; one called tokens is replaced.
    """
    ranks = read_ranks(docs.sparkSession, ranks_path)
    kept = docs.drop("tokens").select(*[name for name in docs.columns if name not in ("text", "tokens")], "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = encoder(ranks.value, leaf_chars)
        for part in in_parts(batches):
            ids = [np.array(tree.encode(text or ""), np.int32) for text in part["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], tokens], [*part.schema.names[:-1], "tokens"])

    schema = StructType([*kept.schema.fields[:-1], StructField("tokens", ArrayType(IntegerType()))])
    return kept.mapInArrow(encode, schema)


def with_decoded(coded: DataFrame, ranks_path: str) -> DataFrame:
    """``coded`` with ``decoded``, the bytes that its ``tokens`` stand for; none if these are NULL."""
    ranks = read_ranks(coded.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = encoder(ranks.value, LEAF_CHARS)
        for part in in_parts(batches):
            found = pa.array([tree.decode(tokens or []) for tokens in part["tokens"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "decoded"])

    return coded.mapInArrow(decode, StructType([*coded.schema.fields, StructField("decoded", BinaryType())]))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each text, encoded and decoded again."""
    both = with_decoded(with_tokens(docs.select("doc_id", "text"), ranks_path), ranks_path)
    return both.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the bytes they decode to."""
    return encoding_digests(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
