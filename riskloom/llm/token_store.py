"""Token ids packed at fixed width: each id takes the fewest bits that the vocabulary needs.

A store is a folder of Parquet files whose rows are blocks. A block packs whole documents, in
ascending doc_id order, and lists where each of them ends, so one document can be read without
unpacking the others: an id's bit offset is its number times the width. Blocks count tokens from
the start of their shard; the shard table, one row per writing task, holds where shards start.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from riskloom.llm.storage import table
from riskloom.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
BLOCK_TOKENS = 262_144
MEMO_PIECES = 600_000
SETTLED = re.compile(r"(?<=\S)(?= )")
WORD_AND_MARKS = re.compile(r"( ?[^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")
BLOCK_SCHEMA = ("shard int, first_token long, n_tokens int, first_doc long, last_doc long, "
                "doc_ids array<long>, doc_ends array<int>, packed binary")


def bits_for(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids number ``start`` to ``stop`` of a packed block, without reading the others."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", stop - start, start * width // 8).astype(np.uint32)
    first = start * width // 8
    part = np.frombuffer(packed, np.uint8, (stop * width + 7) // 8 - first, first)
    bits = np.unpackbits(part, bitorder="little")[start * width - first * 8:][:(stop - start) * width]
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, :width] = bits.reshape(-1, width)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4")[:, 0]


class UnsettledWord(Exception):
    """A word between two spaces that is empty or ends in white space, so the split pattern may join it with what follows."""


class WordIds(dict):
    """The ids of each word with a space before it, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise UnsettledWord
        ids = self[word] = self.encode(" " + word)
        return ids


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Texts are cut where a visible character is followed by a space. No match of the tokenizer's
    split pattern spans such a place, so the ids of the pieces, in order, are those of the text.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [byte for byte in range(256) if byte not in set(kept)]
        self.letters = {byte: 256 + place for place, byte in enumerate(moved)}
        self.space = chr(self.letters[32])
        self.memo = WordIds(self.piece)

    def encode(self, text: str) -> bytes:
        """Ids as unsigned 32-bit integers, lowest byte first."""
        first, *rest = text.split(" ")
        if len(self.memo) > MEMO_PIECES:
            self.memo.clear()
        if not first[-1:].isspace():
            try:
                return self.piece(first) + b"".join(map(self.memo.__getitem__, rest))
            except UnsettledWord:
                pass
        return b"".join([self.memo[piece[1:]] if piece.rfind(" ") == 0 and not piece[-1].isspace() else self.piece(piece)
                         for piece in SETTLED.split(text)])

    def piece(self, piece: str) -> bytes:
        """Ids of a piece that no match of the split pattern leaves or enters."""
        bare = piece[1:] if piece[:1] == " " else piece
        if bare.isalpha() and (bare.isascii() or max(bare) < "ɐ"):
            if bare.isascii():  # these letters stand for themselves
                spelt = piece if bare is piece else self.space + bare
            else:
                spelt = piece.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(spelt)]
        elif marked := WORD_AND_MARKS.fullmatch(piece):
            word = self.memo.get(marked[1][1:]) if piece[0] == " " else None
            return (word or self.piece(marked[1])) + self.marks(marked[2])
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    @lru_cache(10_000)
    def marks(self, marks: str) -> bytes:
        return np.array(self.tokenizer.encode(marks, add_special_tokens=False).ids, "<u4").tobytes()


@cache
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """One encoder per Python worker, so that its memo outlives a task."""
    return PieceEncoder(vocabulary)


def write_tokens(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = 0,
                 block_tokens: int = BLOCK_TOKENS) -> int:
    """Encode ``docs`` (doc_id, text) into a new store at ``path``; returns the bits per id.

    Each document ends with ``end_id``, NULL and empty texts hold nothing else. Rows without a
    doc_id come first; rows that share one stay side by side. Documents are dealt by ranges of
    doc_id, so shards follow one another in that order, whatever the number of tasks.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        text = file.read()
    vocabulary = spark.sparkContext.broadcast(text)
    width = bits_for(max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1))
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = piece_encoder(vocabulary.value), TaskContext.get().partitionId()
        first, size, ids, names, ends = 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            known = [name for name in names if name is not None]
            row = {"shard": shard, "first_token": first, "n_tokens": size, "first_doc": min(known, default=None),
                   "last_doc": max(known, default=None), "doc_ids": names, "doc_ends": ends,
                   "packed": pack(np.frombuffer(b"".join(ids), "<u4"), width)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int32()),
                ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("doc_ends", pa.list_(pa.int32())), ("packed", pa.binary())]))

        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append((encoder.encode(text) if text else b"") + end)
                size += len(ids[-1]) // 4
                names.append(name)
                ends.append(size)
                if size >= block_tokens:
                    yield block()
                    first, size, ids, names, ends = first + size, 0, [], [], []
        if names:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    whole = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per writing task
    (spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
     .select("shard", F.coalesce(F.sum("tokens").over(whole), F.lit(0)).alias("shard_start"))
     .write.parquet(f"{path}/shards"))
    return width


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of a store with ``start``, the number of ids in all blocks before each."""
    shards = spark.read.parquet(f"{path}/shards")
    return (spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").join(F.broadcast(shards), "shard")
            .withColumn("start", F.col("shard_start") + F.col("first_token")).drop("shard", "shard_start", "first_token"))


def read_document(spark: SparkSession, path: str, width: int, doc_id: int) -> np.ndarray:
    """The ids of one document: only blocks whose doc_id range holds it are read."""
    found = (read_tokens(spark, path).where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)
                                            & F.array_contains("doc_ids", doc_id)).first())
    if found is None:
        raise KeyError(doc_id)
    at = found["doc_ids"].index(doc_id)
    return unpack(found["packed"], width, found["doc_ends"][at - 1] if at else 0, found["doc_ends"][at])


def document_checksums(store: DataFrame, width: int) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the blocks of a store."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, names, ends, packed in zip(*(batch[c].to_pylist()
                                                    for c in ("start", "doc_ids", "doc_ends", "packed"))):
                starts = [0, *ends[:-1]]
                crcs = [zlib.crc32(unpack(packed, width, a, b).astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array([start + a for a in starts], pa.int64()),
                     pa.array([b - a for a, b in zip(starts, ends)], pa.int64()), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return store.select("start", "doc_ids", "doc_ends", "packed").mapInArrow(
        sums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from a packed store: where its ids start, their number and checksum."""
    path = scratch_path(spark, "token-store")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    width = write_tokens(table(spark, folder, "documents"), path, vocabulary)
    return document_checksums(read_tokens(spark, path), width)
