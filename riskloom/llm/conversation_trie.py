"""The prefix trie of conversations: which openings they share, and what caching these would save.

A node is a distinct sequence of first turns. Totals over whole subtrees come from a rollup in
bands of BAND turns: a node hands its figures only to its ancestors inside its band. The nodes at
band borders form a smaller trie of their own, rolled up in the same way, and their completed
totals then go to the ancestors in the band above. A row is thus copied at most BAND times, and
the number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskloom.llm.storage import stored

BAND = 8
#: Long conversations are numbered in parts of so many turns, so that one never fills a task.
PART_TURNS = 1024
#: Ids are joined to text in groups of so many consecutive ids.
ID_BLOCK = 4096
WORD = r"[^ \t-\r]+"
FIGURES = ("n_leaves", "saved_tokens")
NODE = "struct<a:bigint,b:bigint>"


def with_earlier(rows: DataFrame, combine: Callable[[str], Column], *names: str) -> DataFrame:
    """Add ``<name>_before``: a column combined over all earlier parts of a row's conversation, NULL if none."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[combine(name).alias(name) for name in names])
    before = parts.select("conv_id", "part", *[combine(name).over(earlier).alias(f"{name}_before") for name in names])
    return rows.join(before.where(F.col(f"{names[0]}_before").isNotNull()), ["conv_id", "part"], "left")


def numbered(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``depth`` 1, 2, ... by turn, NULL first; ties by role, then text.

    NULL roles and texts become empty. Turns without a conversation are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1 << 62)).alias("part"), F.lit(1).alias("turns"))
    inside = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return with_earlier(rows, F.sum, "turns").select(
        "conv_id", "turn", "role", "text", (F.coalesce("turns_before", F.lit(0)) + F.row_number().over(inside)).alias("depth"))


def prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, node, words): every conversation's path through the trie, from depth 0.

    ``node`` names a prefix by two 64-bit hashes over all turns in it and their places.
    """
    both = F.struct("role", "text")
    hashed = stored(numbered(turns).select(
        "conv_id", "depth", F.xxhash64(F.col("depth"), both).alias("a"), F.xxhash64(F.lit("b"), F.col("depth"), both).alias("b"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), F.floor(F.col("depth") / PART_TURNS).alias("part")),
        "trie-turns")
    upto = Window.partitionBy("conv_id", "part").orderBy("depth")
    joined = with_earlier(hashed, F.bit_xor, "a", "b")
    keys = [F.bit_xor(name).over(upto).bitwiseXOR(F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name in "ab"]
    ids = hashed.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))
    roots = ids.distinct().select("conv_id", *[F.lit(0).cast("long").alias(name) for name in ("depth", "a", "b", "words")])
    return stored(joined.select("conv_id", "depth", *keys, "words").unionByName(roots)
                  .select("conv_id", "depth", F.struct("a", "b").alias("node"), "words"), "trie-prefixes")


def banded(rows: DataFrame, step: int) -> DataFrame:
    """(node, above, conv_id, n_convs, depth, words) for each distinct node below the root, of every ``step``-th depth.

    ``above`` has the node's ancestors in its band, from the node on the band's upper border to its parent.
    """
    # A border node ends one band and starts the next.
    bands = F.array_distinct(F.array(F.expr(f"greatest(place - 1, 0) div {BAND}"), F.expr(f"place div {BAND}")))
    chains = (rows.where(F.col("depth") % step == 0).withColumn("place", F.expr(f"depth div {step}"))
              .select("conv_id", "depth", "node", "words", F.explode(bands).alias("band"))
              .groupBy("conv_id", "band").agg(F.sort_array(F.collect_list(F.struct("depth", "node", "words"))).alias("chain")))
    each = chains.select("conv_id", "chain", F.explode(F.sequence(F.lit(1), F.size("chain"))).alias("at")).where("at > 1")
    return each.select("conv_id", F.element_at("chain", F.col("at")).alias("own"),
                       F.expr("slice(chain.node, 1, at - 1)").alias("above")).groupBy("own", "above").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select(
        "own.node", "above", "conv_id", "n_convs", "own.depth", "own.words")


def handed_up(nodes: DataFrame, ancestors: str | Column) -> DataFrame:
    """Sums of FIGURES by ancestor, each node's going to all of ``ancestors``."""
    return nodes.select(F.explode(ancestors).alias("node"), *FIGURES).groupBy("node").agg(
        *[F.sum(name).alias(name) for name in FIGURES])


def below(rows: DataFrame, nodes: DataFrame, step: int, deepest: int) -> DataFrame:
    """(node, *FIGURES): the sums of FIGURES over all nodes strictly below each node that has any.

    ``nodes`` (node, above, *FIGURES) are those at every ``step``-th depth.
    """
    inside = handed_up(nodes, "above")
    if deepest // step <= BAND:
        return inside
    # What a border node has below it in its band is its own figure in the trie of border nodes.
    border = stored(banded(rows, step * BAND).join(inside, "node", "left").select(
        "node", "above", *[F.coalesce(name, F.lit(0)).alias(name) for name in FIGURES]), "trie-borders")
    deeper = stored(below(rows, border, step * BAND, deepest), "trie-borders")
    complete = border.select("node", *FIGURES).unionByName(deeper).groupBy("node").agg(
        *[F.sum(name).alias(name) for name in FIGURES])
    # The first of the ancestors is a border node itself and has these totals already.
    passed = handed_up(complete.join(nodes.select("node", "above"), "node"), F.expr("slice(above, 2, size(above))"))
    return inside.unionByName(deeper).unionByName(passed).groupBy("node").agg(*[F.sum(name).alias(name) for name in FIGURES])


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from ``ends`` (conv_id, node): the SHA-256 of each node's ids, ascending, comma-joined.

    Blocks of ids become text in parallel. The blocks of a node then pass one hasher in order,
    so that a node where very many conversations end is never held in memory.
    """
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda each: each.cast("string")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, str]]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        for (a, b), group in groupby(rows, lambda row: row[:2]):
            digest = sha256(next(group)[2].encode())
            for _, _, ids in group:
                digest.update(b"," + ids.encode())
            yield a, b, digest.hexdigest()

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(digests(batches), ID_BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["a", "b", "ends_sha256"])

    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node.a", "node.b", "ids")
    return ordered.mapInArrow(in_batches, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is named by ``conv_id``, its smallest member, and ``depth``. ``n_convs`` counts its members,
    ``n_children`` its child nodes, ``n_leaves`` the childless nodes of its subtree (itself included).
    ``saved_tokens`` is how many words of the subtree's turns need no second processing if every
    shared prefix is kept. ``ends_sha256`` identifies the conversations that end at the node.

    Turns are ordered by turn, NULL first, ties by role and text; repeated rows are turns of their own.
    NULL roles and texts count as empty, and turns without conv_id are left out. ``conversations``
    (conv_id) may name further ones without turns. Without any conversation there is no node.
    """
    rows = prefixes(turns, conversations)
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    root = rows.where("depth = 0").groupBy("node", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(banded(rows, 1).unionByName(root.withColumn("above", F.array().cast(f"array<{NODE}>"))), "trie-nodes")
    nodes = nodes.withColumn("parent", F.get("above", F.size("above") - 1))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "trie-nodes")
    totals = below(rows, nodes, 1, deepest).select("node", *[F.col(name).alias(f"{name}_below") for name in FIGURES])
    ends = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node", "left").join(id_digests(ends), "node", "left").join(owners, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        *[(F.col(name) + F.coalesce(f"{name}_below", F.lit(0))).alias(name) for name in FIGURES],
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
