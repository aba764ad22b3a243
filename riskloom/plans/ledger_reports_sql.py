"""Reference SQL (DuckDB dialect) stating what the ledger and sales queries return."""

from riskloom.plans.card_reports_sql import half_up_2dp

_LEDGER_CTE = "WITH l AS (SELECT DISTINCT * FROM ledger_rows)\n"

AMOUNT_ROUTING_SQL = _LEDGER_CTE + """
SELECT seq, transaction_id, amount,
       CASE WHEN amount IS NULL THEN NULL WHEN amount < 1000 THEN 'auto_approve'
            WHEN amount < 10000 THEN 'manual_review' ELSE 'enhanced_verification' END AS decision
FROM l"""

_RULE_COUNTS = """
c AS (SELECT count(*) FILTER (WHERE user_id IS NULL) AS a1, count(*) FILTER (WHERE risk_score IS NULL) AS a2,
             count(*) FILTER (WHERE amount IS NULL) AS a3, count(*) FILTER (WHERE amount < 0) AS a4,
             count(*) FILTER (WHERE risk_score < 0 OR risk_score > 1) AS a5,
             count(*) FILTER (WHERE status NOT IN ('approved', 'flagged', 'blocked')) AS a6,
             count(*) - count(DISTINCT transaction_id) AS a7 FROM {src}),
rules AS (
  SELECT 1 AS rule_no, 'completeness' AS check_name, a1 AS v, 'transactions with NULL user_id' AS txt FROM c
  UNION ALL SELECT 2, 'completeness', a2, 'transactions with NULL risk_score' FROM c
  UNION ALL SELECT 3, 'completeness', a3, 'transactions with NULL amount' FROM c
  UNION ALL SELECT 4, 'validity', a4, 'transactions with negative amounts' FROM c
  UNION ALL SELECT 5, 'validity', a5, 'transactions with risk_score outside 0-1 range' FROM c
  UNION ALL SELECT 6, 'validity', a6, 'transactions with invalid status' FROM c
  UNION ALL SELECT 7, 'uniqueness', a7, 'duplicate transaction IDs' FROM c),
msgs AS (SELECT *, CASE WHEN v > 0 THEN 'Found ' || CAST(v AS VARCHAR) || ' ' || txt END AS message FROM rules)
"""


def _check_sql(check: str) -> str:
    return ("WITH " + _RULE_COUNTS.format(src="ledger_rows") +
            f"""SELECT '{check}' AS check_name, bool_and(v = 0) AS passed,
       coalesce(list(message ORDER BY rule_no) FILTER (WHERE message IS NOT NULL), []) AS issues
FROM msgs WHERE check_name = '{check}'""")


DQ_COMPLETENESS_SQL = _check_sql("completeness")
DQ_VALIDITY_SQL = _check_sql("validity")
DQ_UNIQUENESS_SQL = _check_sql("uniqueness")
DQ_GATE_VERDICT_SQL = "WITH " + _RULE_COUNTS.format(src="ledger_rows") + """
SELECT CASE WHEN count(*) FILTER (WHERE v > 0) = 0 THEN 'quality_passed' ELSE 'quality_failed' END AS verdict,
       CAST(count(*) FILTER (WHERE v > 0) AS INTEGER) AS failed_rules FROM msgs"""
DQ_ISSUE_LIST_SQL = "WITH " + _RULE_COUNTS.format(src="ledger_rows") + """
SELECT CAST(row_number() OVER (ORDER BY rule_no) AS INTEGER) AS issue_no, message FROM msgs WHERE v > 0"""
QUALITY_GATE_SQL = ("WITH loaded AS (SELECT * FROM ledger_rows QUALIFY row_number() OVER "
                    "(PARTITION BY transaction_id ORDER BY seq) = 1), " + _RULE_COUNTS.format(src="loaded") + """
SELECT CAST(rule_no AS INTEGER) AS rule_no, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed, message
FROM msgs ORDER BY rule_no""")
LEDGER_CONSTRAINT_VIOLATIONS_SQL = """
SELECT "constraint", CAST(n AS BIGINT) AS n_violations FROM (
  SELECT 'transaction_id_unique' AS "constraint", count(*) - count(DISTINCT transaction_id) AS n, 1 AS o FROM ledger_rows
  UNION ALL SELECT 'transaction_id_not_null', count(*) FILTER (WHERE transaction_id IS NULL), 2 FROM ledger_rows
  UNION ALL SELECT 'user_id_not_null', count(*) FILTER (WHERE user_id IS NULL), 3 FROM ledger_rows
  UNION ALL SELECT 'amount_not_null', count(*) FILTER (WHERE amount IS NULL), 4 FROM ledger_rows
  UNION ALL SELECT 'transaction_id_length', count(*) FILTER (WHERE length(transaction_id) > 50), 5 FROM ledger_rows
  UNION ALL SELECT 'user_id_length', count(*) FILTER (WHERE length(user_id) > 50), 6 FROM ledger_rows
  UNION ALL SELECT 'merchant_id_length', count(*) FILTER (WHERE length(merchant_id) > 50), 7 FROM ledger_rows
  UNION ALL SELECT 'status_length', count(*) FILTER (WHERE length(status) > 20), 8 FROM ledger_rows) ORDER BY o"""
LEDGER_INSERT_IF_ABSENT_SQL = """
SELECT transaction_id, seq, user_id, amount, merchant_id, risk_score, status, created_at FROM ledger_rows
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1"""
LEDGER_SURROGATE_IDS_SQL = _LEDGER_CTE + """
SELECT row_number() OVER (ORDER BY seq) AS id, seq, transaction_id, TIMESTAMP '2026-04-01 00:00:00' AS loaded_at FROM l"""
LEDGER_LOAD_SQL = _LEDGER_CTE + """
, ok AS (SELECT * FROM l WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
         AND length(transaction_id) <= 50 AND length(user_id) <= 50 AND coalesce(length(status), 0) <= 20),
stored AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1)
SELECT row_number() OVER (ORDER BY seq) AS id, transaction_id, user_id, amount, merchant_id, risk_score, status,
       TIMESTAMP '2026-04-01 00:00:00' AS created_at FROM stored"""
LEDGER_STATUS_BREAKDOWN_SQL = _LEDGER_CTE + """
, c AS (SELECT status, count(*) AS cnt, sum(CAST(risk_score * 100 AS BIGINT)) AS s, count(risk_score) AS n
        FROM l GROUP BY status)
SELECT status, CAST(cnt AS BIGINT) AS "count", """ + half_up_2dp("s", "n") + """ AS avg_risk FROM c"""
LEDGER_HIGH_RISK_LISTING_SQL = _LEDGER_CTE + """
SELECT row_number() OVER (ORDER BY risk_score DESC, seq) AS rank, seq, transaction_id, amount, risk_score, status
FROM l WHERE risk_score > 0.8"""
LEDGER_HIGH_VALUE_LISTING_SQL = _LEDGER_CTE + """
SELECT row_number() OVER (ORDER BY amount DESC, seq) AS rank, seq, transaction_id, amount, user_id, risk_score
FROM l WHERE amount > 5000"""

_SALES_CTE = """
WITH s AS (SELECT DISTINCT * FROM sales_rows),
c AS (SELECT *, CASE WHEN product IS NULL THEN 'null_product' WHEN product = '' THEN 'empty_product'
                     WHEN amount IS NULL THEN 'null_amount' END AS reason FROM s)
"""
SALES_CLEAN_SPLIT_SQL = _SALES_CTE + "SELECT line_id, reason IS NULL AS kept, reason FROM c"
SALES_LINE_REVENUE_SQL = _SALES_CTE + """
SELECT line_id, product, amount, quantity, CAST(amount AS BIGINT) * CAST(quantity AS BIGINT) AS total_revenue
FROM c WHERE reason IS NULL"""
SALES_ETL_SQL = _SALES_CTE + """
SELECT CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_rows,
       CAST(coalesce(sum(CAST(amount AS BIGINT) * CAST(quantity AS BIGINT)) FILTER (WHERE reason IS NULL), 0) AS BIGINT)
         AS total_revenue FROM c"""

LEDGER_LOAD_REJECTS_SQL = _LEDGER_CTE + """
, c AS (SELECT *, CASE WHEN transaction_id IS NULL THEN 'transaction_id_not_null'
                       WHEN user_id IS NULL THEN 'user_id_not_null' WHEN amount IS NULL THEN 'amount_not_null'
                       WHEN length(transaction_id) > 50 THEN 'transaction_id_length'
                       WHEN length(user_id) > 50 THEN 'user_id_length'
                       WHEN length(status) > 20 THEN 'status_length' END AS broken FROM l),
ok AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq) AS rn FROM c WHERE broken IS NULL)
SELECT seq, transaction_id, user_id, amount, status, broken AS rejected_rule FROM c WHERE broken IS NOT NULL
UNION ALL SELECT seq, transaction_id, user_id, amount, status, 'transaction_id_unique' FROM ok WHERE rn > 1"""

LEDGER_RULE_TOTALS_SQL = "WITH " + _RULE_COUNTS.format(src="ledger_rows") + """
SELECT CAST(rule_no AS INTEGER) AS rule_no, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM msgs"""

LEDGER_APPEND_SQL = """
WITH one AS (SELECT DISTINCT ON (seq) *, CASE WHEN created_at < TIMESTAMP '2026-02-15' THEN 1 ELSE 2 END AS load
             FROM ledger_rows ORDER BY seq),
won AS (SELECT * FROM one
        WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
          AND length(transaction_id) <= 50 AND length(user_id) <= 50 AND coalesce(length(status), 0) <= 20
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load, seq) = 1)
SELECT row_number() OVER (ORDER BY load, seq) AS id, transaction_id, user_id, amount, merchant_id, risk_score, status,
       CASE load WHEN 1 THEN TIMESTAMP '2026-02-15' ELSE TIMESTAMP '2026-04-15' END AS created_at
FROM won
"""
