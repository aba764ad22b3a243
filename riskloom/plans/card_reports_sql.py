"""Reference SQL (DuckDB dialect) stating what the card-transaction queries return.

Each statement runs over views named like the tables (``card_txns`` ...). Tests compare the
Spark queries with these statements; they are independent, plain-SQL restatements of the
rules, not the implementation.
"""

# Records (one per seq) with exact hundredths and the flagship flags.
_TIERED_CTE = """
WITH r AS (SELECT DISTINCT * FROM card_txns),
s AS (
  SELECT *, amount / 100 + CASE WHEN merchant IN ('Apple', 'Amazon') THEN 10 ELSE 5 END AS risk_score,
         CAST(amount AS BIGINT) + 100 * CASE WHEN merchant IN ('Apple', 'Amazon') THEN 10 ELSE 5 END AS cents,
         count(*) OVER (PARTITION BY batch_id, merchant) AS merchant_batch_count
  FROM r),
t AS (
  SELECT *, CASE WHEN risk_score IS NULL THEN NULL WHEN risk_score > 50 THEN 'HIGH'
                 WHEN risk_score > 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
         merchant_batch_count > 3 AS velocity_flag,
         coalesce(merchant IN ('Shell', 'Starbucks'), false) AS merchant_blacklisted
  FROM s),
tiered AS (SELECT *, velocity_flag OR merchant_blacklisted AS final_fraud_flag FROM t)
"""


def half_up_2dp(s: str, n: str) -> str:
    """SQL for sum-of-hundredths ``s`` over ``n`` values, half-up to 2 decimals."""
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(38,0))"
            f" / 100 AS DECIMAL(10,2)) END")


TIERED_FRAUD_SQL = _TIERED_CTE + """
SELECT seq, batch_id, transaction_id, amount, merchant, "timestamp", risk_score, risk_tier,
       velocity_flag, merchant_blacklisted, final_fraud_flag FROM tiered
"""

RISK_SCORES_SQL = _TIERED_CTE + "SELECT seq, transaction_id, risk_score FROM tiered"
RISK_TIERS_SQL = _TIERED_CTE + "SELECT seq, risk_score, risk_tier FROM tiered"
HIGH_RISK_FLAGS_SQL = _TIERED_CTE + """
SELECT seq, transaction_id, risk_score, coalesce(risk_score > 40, false) AS is_high_risk FROM tiered"""
VELOCITY_FLAGS_SQL = _TIERED_CTE + """
SELECT seq, batch_id, merchant, merchant_batch_count, velocity_flag FROM tiered"""
BLACKLIST_FLAGS_SQL = _TIERED_CTE + "SELECT seq, merchant, merchant_blacklisted FROM tiered"
REGISTRY_BLACKLIST_FLAGS_SQL = """
WITH r AS (SELECT DISTINCT seq, merchant FROM card_txns),
g AS (SELECT merchant, bool_or(blacklisted) AS bl FROM merchant_registry GROUP BY merchant)
SELECT r.seq, r.merchant, g.merchant IS NOT NULL AS in_registry, coalesce(g.bl, false) AS merchant_blacklisted
FROM r LEFT JOIN g ON r.merchant = g.merchant
"""
COMBINED_FRAUD_FLAGS_SQL = _TIERED_CTE + """
SELECT seq, velocity_flag, merchant_blacklisted, final_fraud_flag FROM tiered"""
AMOUNT_THRESHOLD_FLAGS_SQL = _TIERED_CTE + """
SELECT seq, transaction_id, amount, amount > 5000 AS is_fraud FROM tiered"""
FRAUD_ALERTS_SQL = _TIERED_CTE + """
SELECT seq, transaction_id, amount, 'fraud-team@example.com' AS recipient,
       'Fraud alert: transaction ' || transaction_id || ' amount ' || CAST(amount AS VARCHAR) AS message
FROM tiered WHERE amount > 5000"""
BATCH_RISK_ROUTES_SQL = _TIERED_CTE + """
SELECT batch_id, count(*) AS n,
       CAST(sum(cents) AS DOUBLE) / count(cents) / 100 AS mean_score,
       CASE WHEN count(cents) = 0 THEN NULL
            WHEN sum(cents) > 5000 * count(cents) THEN 'high'
            WHEN sum(cents) > 2500 * count(cents) THEN 'medium' ELSE 'low' END AS route
FROM tiered GROUP BY batch_id"""
TIER_SUMMARY_SQL = _TIERED_CTE + """
, tiers(risk_tier, ord) AS (VALUES ('HIGH', 1), ('MEDIUM', 2), ('LOW', 3)),
g AS (SELECT risk_tier, count(*) AS total, count(*) FILTER (WHERE final_fraud_flag) AS flagged,
             sum(cents) AS s, count(cents) AS n
      FROM tiered WHERE risk_tier IS NOT NULL GROUP BY risk_tier)
SELECT tiers.risk_tier, CAST(coalesce(total, 0) AS BIGINT) AS total,
       CAST(coalesce(flagged, 0) AS BIGINT) AS flagged, """ + half_up_2dp("s", "n") + """ AS avg_risk
FROM tiers LEFT JOIN g USING (risk_tier) ORDER BY ord"""
CONSOLIDATED_CHECK_COUNTS_SQL = _TIERED_CTE + """
SELECT CAST(count(*) FILTER (WHERE velocity_flag) AS BIGINT) AS velocity_count,
       CAST(count(*) FILTER (WHERE merchant_blacklisted) AS BIGINT) AS blacklist_count,
       CAST(count(*) FILTER (WHERE velocity_flag) + count(*) FILTER (WHERE merchant_blacklisted) AS BIGINT) AS total_flagged,
       CAST(count(*) FILTER (WHERE risk_tier = 'HIGH') AS BIGINT) AS high_risk_count
FROM tiered"""
CHECK_OUTCOME_ROLLUP_SQL = _TIERED_CTE + """
, c AS (SELECT seq, CAST((NOT velocity_flag)::INT + (NOT merchant_blacklisted)::INT
                        + (NOT coalesce(amount > 5000, false))::INT AS INTEGER) AS checks_passed FROM tiered)
SELECT seq, checks_passed, checks_passed > 0 AS any_passed, checks_passed < 3 AS any_failed FROM c"""
CHECK_RESULTS_LONG_SQL = _TIERED_CTE + """
SELECT seq, 'velocity' AS "check" FROM tiered WHERE velocity_flag
UNION ALL SELECT seq, 'blacklist' FROM tiered WHERE merchant_blacklisted
UNION ALL SELECT seq, 'amount' FROM tiered WHERE amount > 5000"""
CROSS_SOURCE_KPIS_SQL = _TIERED_CTE + """
, g AS (SELECT count(*) AS total_transactions, count(*) FILTER (WHERE final_fraud_flag) AS flagged,
               count(DISTINCT user_id) AS active_users FROM tiered)
SELECT CAST(total_transactions AS BIGINT) AS total_transactions, CAST(flagged AS BIGINT) AS flagged,
       CASE WHEN total_transactions > 0 THEN flagged / total_transactions * 100 END AS fraud_rate,
       CAST(active_users AS BIGINT) AS active_users,
       CASE WHEN active_users > 0 THEN total_transactions / active_users END AS transactions_per_user
FROM g"""
MERCHANT_EXPECTED_FRAUD_SQL = _TIERED_CTE + """
SELECT merchant, false AS is_total, count(*) AS txn_count, count(*) * 0.05 AS expected_fraud
FROM tiered GROUP BY merchant
UNION ALL SELECT NULL, true, count(*), count(*) * 0.05 FROM tiered"""
MERCHANT_VELOCITY_HOTSPOTS_SQL = _TIERED_CTE + """
, b AS (SELECT merchant, batch_id, count(*) AS n FROM tiered GROUP BY merchant, batch_id)
SELECT merchant, CAST(sum(n) AS BIGINT) AS records, count(*) AS batches,
       count(*) FILTER (WHERE n > 3) AS velocity_batches,
       CAST(coalesce(sum(n) FILTER (WHERE n > 3), 0) AS DOUBLE) / sum(n) AS flagged_share
FROM b GROUP BY merchant"""
USER_TRANSACTION_PROFILE_SQL = _TIERED_CTE + """
SELECT user_id, count(*) AS records, CAST(sum(amount) AS BIGINT) AS amount_sum,
       count(*) FILTER (WHERE risk_score > 40) AS high_risk,
       count(*) FILTER (WHERE final_fraud_flag) AS flagged,
       min(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS first_event,
       max(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS last_event
FROM tiered GROUP BY user_id"""
EVENT_TIME_PARSE_SQL = """
WITH r AS (SELECT DISTINCT seq, "timestamp", landed_at FROM card_txns),
p AS (SELECT seq, landed_at, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_ts FROM r)
SELECT seq, event_ts, CAST(event_ts AS DATE) AS event_date, dayname(event_ts) AS weekday,
       CAST(hour(event_ts) AS INTEGER) AS hour,
       CAST(floor((epoch_us(landed_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM p"""
TXN_CONSTRAINT_VIOLATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM card_txns)
SELECT "constraint", CAST(n AS BIGINT) AS n_violations FROM (
  SELECT 'transaction_id_unique' AS "constraint", count(*) - count(DISTINCT transaction_id) AS n, 1 AS o FROM r
  UNION ALL SELECT 'transaction_id_length', count(*) FILTER (WHERE length(transaction_id) > 50), 2 FROM r
  UNION ALL SELECT 'merchant_length', count(*) FILTER (WHERE length(merchant) > 100), 3 FROM r
  UNION ALL SELECT 'timestamp_length', count(*) FILTER (WHERE length("timestamp") > 50), 4 FROM r
  UNION ALL SELECT 'timestamp_format', count(*) FILTER (WHERE "timestamp" IS NOT NULL
        AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NULL), 5 FROM r
  UNION ALL SELECT 'amount_not_null', count(*) FILTER (WHERE amount IS NULL), 6 FROM r) ORDER BY o"""
DEDUPE_REDELIVERIES_SQL = """
SELECT transaction_id, batch_id, seq, amount, merchant, user_id, "timestamp", landed_at, count(*) AS copies
FROM card_txns GROUP BY ALL"""
LATEST_TRANSACTION_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM card_txns)
SELECT transaction_id, seq, batch_id, amount, merchant, user_id, "timestamp", landed_at,
       count(*) OVER (PARTITION BY transaction_id) AS versions
FROM r QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1"""
ALERT_THRESHOLD_CALIBRATION_SQL = """
WITH r AS (SELECT DISTINCT seq, amount FROM card_txns WHERE amount IS NOT NULL),
n AS (SELECT count(*) AS n, CAST(floor(count(*) * 0.05) AS BIGINT) AS k FROM r),
o AS (SELECT amount, row_number() OVER (ORDER BY amount DESC) AS rn FROM r),
t AS (SELECT CAST(greatest(coalesce((SELECT amount FROM o, n WHERE rn = n.k + 1), 0), 0) AS BIGINT) AS threshold)
SELECT threshold, CAST((SELECT count(*) FROM r WHERE amount > threshold) AS BIGINT) AS alerts,
       CASE WHEN (SELECT n FROM n) > 0 THEN (SELECT count(*) FROM r WHERE amount > threshold) / (SELECT n FROM n) END AS share
FROM t"""
HIGH_RISK_HISTORY_SQL = _TIERED_CTE + """
SELECT transaction_id, amount, merchant, "timestamp", risk_score, true AS is_high_risk
FROM tiered WHERE risk_score > 40
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1"""
HIGH_RISK_HISTORY_SUMMARY_SQL = _TIERED_CTE + """
, h AS (SELECT transaction_id, cents FROM tiered WHERE risk_score > 40
       QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1)
SELECT CAST(count(*) AS BIGINT) AS total_cnt, """ + half_up_2dp("sum(cents)", "count(cents)") + """ AS avg_risk,
       CAST(CAST(max(cents) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS max_risk FROM h"""

# Per-batch figures shared by the partner queries.
_BATCH_CTE = _TIERED_CTE + """
, bf AS (SELECT batch_id, min(landed_at) AS first_landed, count(*) AS records,
                count(*) FILTER (WHERE risk_score > 50) AS high_risk FROM tiered GROUP BY batch_id)
"""
PARTNER_FALLBACK_SQL = _BATCH_CTE + """
, ok AS (SELECT p.* FROM partner_reports p JOIN bf USING (batch_id)
         WHERE p.received_at <= bf.first_landed + INTERVAL 120 SECOND),
pick AS (SELECT batch_id, transactions, high_risk, true AS hit FROM ok
         QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY received_at DESC, report_id DESC) = 1)
SELECT bf.batch_id, CASE WHEN pick.hit THEN 'external' ELSE 'internal' END AS source,
       CAST(CASE WHEN pick.hit THEN pick.transactions ELSE bf.records END AS BIGINT) AS transactions,
       CAST(CASE WHEN pick.hit THEN pick.high_risk ELSE bf.high_risk END AS BIGINT) AS high_risk
FROM bf LEFT JOIN pick USING (batch_id)"""
BATCH_RECONCILIATION_SQL = _BATCH_CTE + """
SELECT p.report_id, p.batch_id, CAST(bf.records AS BIGINT) AS records, CAST(bf.high_risk AS BIGINT) AS high_risk,
       p.transactions AS reported_transactions, p.high_risk AS reported_high_risk,
       p.transactions - bf.records AS diff_records, p.high_risk - bf.high_risk AS diff_high_risk,
       p.received_at > bf.first_landed + INTERVAL 120 SECOND AS late
FROM partner_reports p JOIN bf USING (batch_id)"""

# Latest fraud report per transaction: latest reported_at, then confirmed, then smaller reason.
_LATEST_REPORT_CTE = """
WITH fr AS (SELECT *, row_number() OVER (PARTITION BY transaction_id
                 ORDER BY reported_at DESC, confirmed DESC, reason ASC) AS rn,
                 count(*) OVER (PARTITION BY transaction_id) AS reports FROM fraud_reports),
latest AS (SELECT transaction_id, confirmed, reason, reported_at, reports FROM fr WHERE rn = 1)
"""
FRAUD_REPORT_LATEST_SQL = _LATEST_REPORT_CTE + "SELECT * FROM latest"
MERCHANT_FRAUD_SCORECARD_SQL = _TIERED_CTE.replace("WITH r AS", "WITH fr AS (SELECT *, row_number() OVER "
    "(PARTITION BY transaction_id ORDER BY reported_at DESC, confirmed DESC, reason ASC) AS rn FROM fraud_reports),"
    " latest AS (SELECT transaction_id, confirmed FROM fr WHERE rn = 1), r AS") + """
, m AS (SELECT merchant, count(*) AS records, CAST(sum(amount) AS BIGINT) AS amount_sum,
               CAST(sum(cents) AS DOUBLE) / count(cents) / 100 AS avg_score,
               count(*) FILTER (WHERE velocity_flag) AS velocity_records FROM tiered GROUP BY merchant),
p AS (SELECT DISTINCT merchant, transaction_id FROM tiered),
rep AS (SELECT p.merchant, count(*) AS reported, count(*) FILTER (WHERE latest.confirmed) AS confirmed
        FROM p JOIN latest USING (transaction_id) GROUP BY p.merchant),
reg AS (SELECT merchant, bool_or(blacklisted) AS registry_blacklisted FROM merchant_registry GROUP BY merchant)
SELECT m.merchant, m.records, m.amount_sum, m.avg_score, m.velocity_records, reg.registry_blacklisted,
       CAST(coalesce(rep.reported, 0) AS BIGINT) AS reported, CAST(coalesce(rep.confirmed, 0) AS BIGINT) AS confirmed
FROM m LEFT JOIN reg ON m.merchant = reg.merchant
LEFT JOIN rep ON m.merchant IS NOT DISTINCT FROM rep.merchant"""
FRAUD_RULE_PRECISION_SQL = _TIERED_CTE.replace("WITH r AS", "WITH fr AS (SELECT *, row_number() OVER "
    "(PARTITION BY transaction_id ORDER BY reported_at DESC, confirmed DESC, reason ASC) AS rn FROM fraud_reports),"
    " latest AS (SELECT transaction_id, confirmed FROM fr WHERE rn = 1), r AS") + """
, lr AS (SELECT * FROM tiered QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1),
l AS (SELECT lr.*, latest.confirmed FROM lr JOIN latest USING (transaction_id)),
f AS (SELECT 'velocity' AS rule, velocity_flag AS hit, confirmed, 1 AS o FROM l
      UNION ALL SELECT 'blacklist', merchant_blacklisted, confirmed, 2 FROM l
      UNION ALL SELECT 'final', final_fraud_flag, confirmed, 3 FROM l
      UNION ALL SELECT 'high_tier', coalesce(risk_tier = 'HIGH', false), confirmed, 4 FROM l
      UNION ALL SELECT 'amount_over_5000', coalesce(amount > 5000, false), confirmed, 5 FROM l),
g AS (SELECT rule, min(o) AS o, count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit AND confirmed) AS true_pos,
             count(*) FILTER (WHERE confirmed) AS pos FROM f GROUP BY rule)
SELECT rule, CAST(flagged AS BIGINT) AS flagged, CAST(true_pos AS BIGINT) AS true_pos,
       CASE WHEN flagged > 0 THEN true_pos / flagged END AS precision,
       CASE WHEN pos > 0 THEN true_pos / pos END AS recall FROM g ORDER BY o"""

LATE_PARTNER_REPORTS_SQL = _BATCH_CTE + """
SELECT p.batch_id, p.report_id, p.transactions, p.high_risk, p.received_at
FROM partner_reports p JOIN bf USING (batch_id)
WHERE p.received_at > bf.first_landed + INTERVAL 120 SECOND"""

MERCHANT_HOURLY_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, merchant, amount, "timestamp" FROM card_txns),
e AS (SELECT merchant, amount, date_trunc('hour', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS window_start FROM r)
SELECT merchant, CAST(window_start AS TIMESTAMP) AS window_start, count(*) AS records,
       CAST(sum(amount) AS BIGINT) AS amount_sum
FROM e WHERE window_start IS NOT NULL GROUP BY merchant, window_start"""
