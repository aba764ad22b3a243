"""The seven ledger quality rules, evaluated in one scan.

Rules, in order: 1 NULL user_id, 2 NULL risk_score, 3 NULL amount (check ``completeness``);
4 negative amount, 5 risk_score outside [0, 1], 6 status other than the allowed values
(check ``validity``); 7 rows beyond distinct transaction ids (check ``uniqueness``). NULLs break
none of the validity rules, so a NULL status is valid. All seven counts come from a single
aggregate; check results, verdicts and issue lists are projections of that one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses a ledger row may carry (exact text).
VALID_STATUSES = ("approved", "flagged", "blocked")

# (rule_no, check, column name of the count, message text after "Found n ").
RULES = (
    (1, "completeness", "null_user_id", "transactions with NULL user_id"),
    (2, "completeness", "null_risk_score", "transactions with NULL risk_score"),
    (3, "completeness", "null_amount", "transactions with NULL amount"),
    (4, "validity", "negative_amount", "transactions with negative amounts"),
    (5, "validity", "score_out_of_range", "transactions with risk_score outside 0-1 range"),
    (6, "validity", "invalid_status", "transactions with invalid status"),
    (7, "uniqueness", "surplus_rows", "duplicate transaction IDs"),
)
CHECKS = ("completeness", "validity", "uniqueness")


def rule_count_exprs(statuses: Sequence[str] = VALID_STATUSES) -> list[Column]:
    """The seven counts as aggregate expressions (usable in batch and streaming aggregates)."""
    return [
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("risk_score").isNull()).alias("null_risk_score"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).alias("score_out_of_range"),
        F.count_if(~F.col("status").isin(*statuses)).alias("invalid_status"),
    ]


def rule_counts(ledger: DataFrame, statuses: Sequence[str] = VALID_STATUSES) -> DataFrame:
    """One row with the seven violation counts."""
    return ledger.agg(*rule_count_exprs(statuses),
                      (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("surplus_rows"))


def _message(count_col: str, text: str) -> Column:
    n = F.col(count_col)
    return F.when(n > 0, F.concat(F.lit("Found "), n.cast("string"), F.lit(" " + text)))


def check_result(counts: DataFrame, check: str) -> DataFrame:
    """``(check_name, passed, issues)`` for one check from the one-row counts."""
    rules = [r for r in RULES if r[1] == check]
    passed = F.lit(True)
    for _, _, col, _ in rules:
        passed = passed & (F.col(col) == 0)
    issues = F.filter(F.array(*[_message(col, text) for _, _, col, text in rules]),
                      lambda m: m.isNotNull())
    return counts.select(F.lit(check).alias("check_name"), passed.alias("passed"), issues.alias("issues"))


def rules_long(counts: DataFrame) -> DataFrame:
    """One row per rule: rule_no, check_name, violations, passed, message."""
    args = ", ".join(f"{no}, '{check}', cast(`{col}` as bigint), "
                     f"case when `{col}` > 0 then concat('Found ', cast(`{col}` as string), ' {text}') end"
                     for no, check, col, text in RULES)
    long = counts.selectExpr(f"stack({len(RULES)}, {args}) as (rule_no, check_name, violations, message)")
    return long.select(F.col("rule_no").cast("int").alias("rule_no"), "check_name", "violations",
                       (F.col("violations") == 0).alias("passed"), "message")


def gate_verdict(counts: DataFrame) -> DataFrame:
    """``quality_passed`` when every rule passes, else ``quality_failed``; counts failed rules."""
    failed = sum((F.col(col) > 0).cast("int") for _, _, col, _ in RULES)
    return counts.select(F.when(failed == 0, F.lit("quality_passed")).otherwise(F.lit("quality_failed"))
                         .alias("verdict"), failed.cast("int").alias("failed_rules"))


def issue_list(counts: DataFrame) -> DataFrame:
    """Failure messages numbered from 1 in rule order; no rows when everything passes."""
    msgs = F.filter(F.array(*[_message(col, text) for _, _, col, text in RULES]), lambda m: m.isNotNull())
    return counts.select(F.posexplode(msgs).alias("pos", "message")).select(
        (F.col("pos") + 1).cast("int").alias("issue_no"), "message")
