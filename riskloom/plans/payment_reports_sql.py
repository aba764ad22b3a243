"""Reference SQL (DuckDB dialect) stating what the payment, merchant and shift queries return."""

from riskloom.plans.user_risk_sql import _OBJECTS_CTE

_PAID_CTE = r"""
WITH paid AS (
  SELECT transaction_id, p.user_id, p.merchant, p.amount, p.event_ts, coalesce(p.event_ts, landed) AS paid_at
  FROM (SELECT transaction_id, min(landed_at) AS landed, arg_max(struct_pack(user_id := user_id, merchant := merchant, amount := amount,
          event_ts := CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                           THEN TRY_CAST("timestamp" AS TIMESTAMP) END), seq) AS p
        FROM card_txns GROUP BY transaction_id))
"""

USER_TRANSACTION_BURSTS_SQL = _PAID_CTE + """
, marked AS (
  SELECT *, coalesce(date_diff('second', lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts), event_ts) > 600, true) AS starts
  FROM paid WHERE event_ts IS NOT NULL),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT user_id, min(event_ts) AS burst_start, max(event_ts) AS burst_end, count(*) AS transactions,
       count(DISTINCT merchant) AS merchants, sum(amount)::BIGINT AS amount_sum
FROM numbered GROUP BY user_id, burst HAVING count(*) > 3"""

MERCHANT_NAME_MATCHING_SQL = r"""
WITH names AS (SELECT merchant, count(DISTINCT seq) AS records,
                      lower(trim(regexp_replace(merchant, '[ \t\n\r]+', ' ', 'g'), ' ')) AS folded
               FROM card_txns WHERE merchant IS NOT NULL GROUP BY merchant),
registry AS (SELECT merchant, bool_or(blacklisted) AS blacklisted,
                    lower(trim(regexp_replace(merchant, '[ \t\n\r]+', ' ', 'g'), ' ')) AS folded
             FROM merchant_registry WHERE merchant IS NOT NULL GROUP BY merchant),
matched AS (SELECT n.merchant, n.records, r.merchant AS registry_merchant, r.blacklisted, n.merchant = r.merchant AS same
            FROM names n LEFT JOIN registry r ON n.folded = r.folded
            QUALIFY row_number() OVER (PARTITION BY n.merchant ORDER BY n.merchant = r.merchant DESC, r.merchant) = 1)
SELECT merchant, records, CASE WHEN same THEN 'exact' WHEN same IS NULL THEN 'none' ELSE 'folded' END AS match,
       registry_merchant, blacklisted FROM matched"""

KNOWN_AT_PAYMENT_SQL = _PAID_CTE + """
, moments AS (SELECT transaction_id, reported_at, bool_or(confirmed) AS known FROM fraud_reports GROUP BY ALL),
spans AS (SELECT *, lead(reported_at) OVER (PARTITION BY transaction_id ORDER BY reported_at) AS until FROM moments),
frauds AS (SELECT p.merchant, p.user_id, s.reported_at, s.until FROM spans s JOIN paid p USING (transaction_id) WHERE known)
SELECT transaction_id, paid_at,
       EXISTS (SELECT 1 FROM merchant_registry r WHERE r.merchant = p.merchant AND r.blacklisted
               AND (r.listed_at IS NULL OR r.listed_at <= p.paid_at)) AS merchant_blacklisted,
       (SELECT count(*) FROM frauds f WHERE f.merchant = p.merchant AND f.reported_at <= p.paid_at
        AND (f.until IS NULL OR f.until > p.paid_at)) AS merchant_frauds,
       (SELECT count(*) FROM frauds f WHERE f.user_id = p.user_id AND f.reported_at <= p.paid_at
        AND (f.until IS NULL OR f.until > p.paid_at)) AS user_frauds
FROM paid p"""

USER_PROFILE_HISTORY_SQL = _OBJECTS_CTE + """
, compared AS (
  SELECT *, lag(struct_pack(u := username, e := email, c := company)) OVER w AS before, row_number() OVER w AS sighting
  FROM ufields WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY fetched_at, response_id, position)),
versions AS (SELECT * FROM compared
             WHERE sighting = 1 OR before IS DISTINCT FROM struct_pack(u := username, e := email, c := company))
SELECT id, row_number() OVER w::INT AS version, username, email, company, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY id ORDER BY sighting)"""

LEDGER_SHIFT_REPORT_SQL = """
WITH rows AS (SELECT DISTINCT seq, created_at::DATE AS day, amount, risk_score FROM ledger_rows),
vals AS (SELECT day, 'amount' AS measure, amount::DOUBLE AS value FROM rows
         UNION ALL SELECT day, 'risk_score', risk_score::DOUBLE FROM rows),
deliveries AS (SELECT DISTINCT day AS delivery, measure FROM vals),
sides AS (SELECT d.delivery, d.measure, v.value, v.day = d.delivery AS own
          FROM deliveries d JOIN vals v ON v.measure = d.measure AND v.day BETWEEN d.delivery - 7 AND d.delivery AND v.value IS NOT NULL),
totals AS (SELECT d.delivery, d.measure, count(*) FILTER (WHERE own) AS n, count(*) FILTER (WHERE NOT own) AS n_before
           FROM deliveries d LEFT JOIN sides s ON s.delivery = d.delivery AND s.measure = d.measure GROUP BY ALL),
running AS (SELECT delivery, measure, count(*) FILTER (WHERE own) OVER w AS own_upto, count(*) FILTER (WHERE NOT own) OVER w AS before_upto
            FROM sides WINDOW w AS (PARTITION BY delivery, measure ORDER BY value)),
found AS (SELECT t.delivery, t.measure, n, n_before,
                 max(CASE WHEN n > 0 AND n_before > 0 THEN abs(own_upto / n - before_upto / n_before) END) AS distance
          FROM totals t LEFT JOIN running r ON r.delivery = t.delivery AND r.measure = t.measure GROUP BY ALL)
SELECT delivery, measure, n, n_before, distance, distance > 1.63 * sqrt((n + n_before) / (n::DOUBLE * n_before)) AS shifted FROM found"""
