"""SimHash near-duplicates: 64-bit fingerprints that differ in a few bits belong together.

Pairs are found by meeting in the middle. Two fingerprints within ``max_bits`` differ in at most
half as many bits in their upper or in their lower 32 bits. For each half, one side of the pair
emits every variant within half of that radius, the other side those within what is left; equal
variants meet in the shuffle, and whole fingerprints are compared there. With three bits that is
one variant against 33 a half, where balls around whole fingerprints would take 2,081 rows each.
Equal fingerprints count once, so copies never multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.storage import stored, table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    set_bits = np.zeros(64, np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(HASHES_AT_ONCE, count - start))
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle_words: int) -> Column:
    """The fingerprint as a signed bigint; NULL texts and texts without words have fingerprint 0."""

    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = [fingerprint(text, shingle_words) for text in texts]
            yield pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def flip_masks(width: int, radius: int) -> list[int]:
    """Every pattern of at most ``radius`` set bits among ``width``."""
    return [sum(1 << bit for bit in chosen) for size in range(radius + 1)
            for chosen in combinations(range(width), size)]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): pairs of different fingerprints within ``max_bits``; ``prints`` (fingerprint) is distinct."""
    radius = max_bits // 2
    halves = F.array(F.struct(F.lit(0).alias("half"), F.expr("fingerprint & 4294967295").alias("part")),
                     F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("part")))
    parts = prints.select("fingerprint", F.inline(halves))

    def ball(name: str, size: int) -> DataFrame:
        masks = F.array(*[F.lit(mask).cast("long") for mask in flip_masks(32, size)])
        variants = parts.select(F.col("fingerprint").alias(name), "half", "part", F.explode(masks).alias("mask"))
        return variants.select(name, "half", F.col("part").bitwiseXOR(F.col("mask")).alias("variant"))

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark takes the size of the variants for that of the fingerprints and would broadcast them, so both sides are shuffled.
    met = ball("a", radius // 2).join(ball("b", radius - radius // 2).hint("merge"), ["half", "variant"])
    return met.where((F.col("a") != F.col("b")) & near).select(F.least("a", "b").alias("a"),
                                                              F.greatest("a", "b").alias("b")).distinct()


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links of at most ``max_bits`` differing bits reach.
    Rows without an id are left out: nothing could refer to them. Repeated ids are linked by
    their texts like any others and keep one row per input row.
    """
    prints = stored(docs.where("doc_id is not null")
                    .select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "simhash-prints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    pairs = close_pairs(first.select("fingerprint"), max_bits)
    links = (pairs.join(first.select(F.col("fingerprint").alias("a"), F.col("first").alias("first_a")), "a")
             .join(first.select(F.col("fingerprint").alias("b"), F.col("first").alias("first_b")), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    linked = connected_components(links)
    owners = (first.join(linked, first["first"] == linked["node"], "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return prints.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest doc_id it is linked to."""
    found = simhash_components(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
