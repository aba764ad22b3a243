"""Quality rules as a ledger: each rule is evaluated once, and policies only read its bits.

The ledger has a row for each document with what was measured and a bit for each failed rule. A
policy is a set of rules, so a new version needs no second look at the texts, and what each rule
of it costs follows from counts of equal bit patterns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.storage import table

SPACE = r"[ \t-\r]+"
WINDOW_WORDS = 3

#: Rules by bit number. Each is true for documents that fail it.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 30 * word_chars",
}
BASE = ("few_words", "repeated_words")
#: Versions are never changed, only added.
POLICIES = {"base": BASE, "2026-01": tuple(RULES)}


def mask_of(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the counts that rules read; NULL texts count as empty.

    Repeated word windows are found inside each row: their hashes are sorted, equal neighbours
    mark the places, and the words that these cover are counted. Texts without equal hashes,
    which are most, skip the sorting.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"))
    windows = F.size("words") - (WINDOW_WORDS - 1)
    hashes = F.when(windows > 0, F.transform(F.sequence(F.lit(0), windows - 1), lambda at: F.xxhash64(
        *[F.get("words", at + step) for step in range(WINDOW_WORDS)]))).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        lines.alias("lines"), hashes.alias("hashes"))
    placed = counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"),
               F.sort_array(F.transform("hashes", lambda value, at: F.struct(value.alias("hash"), at.alias("at")))))
        .alias("places"))

    def same(place: Column, other: Column) -> Column:
        return F.coalesce(F.get("places", other)["hash"] == place["hash"], F.lit(False))

    repeated = F.sort_array(F.transform(
        F.filter("places", lambda place, at: same(place, at - 1) | same(place, at + 1)), lambda place: place["at"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")),
        lambda sum_, at: F.struct(at.alias("last"), (sum_["words"] + F.least(F.lit(WINDOW_WORDS), at - sum_["last"])).alias("words")),
        lambda sum_: sum_["words"])
    return placed.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals",
                         F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements of each document and ``failed``, whose bit n is set if rule n of RULES fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    return measure(docs).withColumn("failed", reduce(Column.bitwiseOR, bits))


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Documents are counted by bit pattern first; there are at most 2^rules patterns.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))).alias("failed")).agg(
        F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask_of((rule,))).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    each = patterns.select("failed", "n", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("fail"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("fail_only_this"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, whether it fails the base rules, and whether it is kept."""
    ledger = rule_ledger(table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails("base").alias("base_failed"), (~fails("2026-01")).alias("kept"), "failed")
