"""Reference SQL (DuckDB dialect) stating what the API and user-risk queries return."""

from riskloom.plans.card_reports_sql import half_up_2dp

_OBJECTS_CTE = """
WITH resp AS (
  SELECT *, body IS NULL OR body = '' AS is_empty,
         CASE WHEN body IS NULL OR body = '' OR NOT json_valid(body) THEN false
              WHEN json_type(body) <> 'ARRAY' THEN false
              ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                         lambda x: json_type(x) = 'OBJECT')), true) END AS is_parsed
  FROM api_responses),
objs AS (
  SELECT response_id, endpoint, fetched_at, CAST(g.i AS INTEGER) AS position,
         json_extract(body, '$[' || CAST(g.i AS VARCHAR) || ']') AS o
  FROM resp, generate_series(0, CAST(CASE WHEN status_code = 200 AND is_parsed THEN json_array_length(body) ELSE 0 END AS BIGINT) - 1) g(i)
  WHERE status_code = 200 AND is_parsed),
ufields AS (
  SELECT TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) AS id, fetched_at, response_id, position,
         json_extract_string(o, '$.name') AS name,
         CASE WHEN json_extract(o, '$.username') IS NULL THEN 'unknown' ELSE json_extract_string(o, '$.username') END AS username,
         CASE WHEN json_extract(o, '$.email') IS NULL THEN 'unknown' ELSE json_extract_string(o, '$.email') END AS email,
         CASE WHEN json_extract(o, '$.company') IS NULL THEN 'missing'
              WHEN json_type(json_extract(o, '$.company')) = 'NULL' THEN 'null' ELSE 'present' END AS company_state,
         CASE WHEN json_extract(o, '$.company') IS NULL THEN 'Unknown'
              WHEN json_type(json_extract(o, '$.company')) = 'NULL' THEN NULL
              WHEN json_extract(o, '$.company.name') IS NULL THEN 'Unknown'
              ELSE json_extract_string(o, '$.company.name') END AS company
  FROM objs WHERE endpoint = '/users'),
users AS (
  SELECT * FROM ufields WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, position) = 1),
posts AS (
  SELECT TRY_CAST(json_extract_string(o, '$.userId') AS BIGINT) AS owner_id,
         TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) AS post_id
  FROM objs WHERE endpoint = '/posts'),
counts AS (SELECT owner_id, count(DISTINCT post_id) AS posts FROM posts GROUP BY owner_id),
active AS (SELECT users.*, CAST(coalesce(counts.posts, 0) AS BIGINT) AS activity_count
           FROM users LEFT JOIN counts ON users.id = counts.owner_id)
"""

API_JSON_RECORDS_SQL = _OBJECTS_CTE + """
SELECT response_id, endpoint, position, TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) AS obj_id,
       CASE WHEN endpoint = '/posts' THEN TRY_CAST(json_extract_string(o, '$.userId') AS BIGINT) END AS owner_id
FROM objs"""
API_RESPONSE_HEALTH_SQL = _OBJECTS_CTE + """
SELECT endpoint, status_code, count(*) AS responses, count(*) FILTER (WHERE is_empty) AS empty,
       count(*) FILTER (WHERE is_parsed) AS parsed, count(*) FILTER (WHERE NOT is_empty AND NOT is_parsed) AS broken,
       CAST(coalesce(sum(CASE WHEN is_parsed THEN json_array_length(body) ELSE 0 END), 0) AS BIGINT) AS objects
FROM resp GROUP BY endpoint, status_code"""
POST_ACTIVITY_COUNTS_SQL = _OBJECTS_CTE + "SELECT owner_id, CAST(posts AS BIGINT) AS posts FROM counts"
USER_ACTIVITY_JOIN_SQL = _OBJECTS_CTE + "SELECT id, activity_count FROM active"
SUSPICIOUS_USERS_SQL = _OBJECTS_CTE + """
SELECT id, name, least(activity_count / 20.0, 0.99)::DOUBLE AS risk_score,
       CAST(activity_count AS VARCHAR) || ' posts (high activity)' AS reason
FROM active WHERE least(activity_count / 20.0, 0.99) > 0.5"""
FIRST_N_USERS_SQL = _OBJECTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY fetched_at, response_id, position) AS INTEGER) AS ord, id, name
FROM users ORDER BY fetched_at, response_id, position LIMIT 5"""
USER_COMPANY_FIELDS_SQL = _OBJECTS_CTE + "SELECT id, company_state, company, username, email FROM users"
ACTIVITY_SUMMARY_SQL = _OBJECTS_CTE + """
SELECT (SELECT count(*) FROM active) AS total_users,
       (SELECT count(DISTINCT post_id) FROM posts) AS total_posts,
       (SELECT count(*) FROM active WHERE least(activity_count / 20.0, 0.99) > 0.5) AS suspicious_users"""

# Exact user risk in units of 1/1500: posts / 15 and two-decimal behaviour are both whole units.
_RISK_CTE = _OBJECTS_CTE + """
, sig AS (SELECT user_id, arg_max(behavioral_risk, observed_at) AS b FROM user_signals
          WHERE behavioral_risk IS NOT NULL GROUP BY user_id),
units AS (SELECT active.*, least(least(activity_count * 100, 900)
                 + CAST(round(coalesce(sig.b, 0) * 100) AS BIGINT) * 15, 1485) AS t
          FROM active LEFT JOIN sig ON active.id = sig.user_id),
risk AS (
  SELECT 'API_USER_' || CAST(id AS VARCHAR) AS user_id, username, email, CAST(activity_count AS INTEGER) AS activity_count,
         CAST(CAST((200 * t + 1500) // 3000 AS DECIMAL(10,0)) / 100 AS DECIMAL(3,2)) AS risk_score,
         CASE WHEN t >= 1200 THEN 'blocked' WHEN t >= 750 THEN 'flagged' ELSE 'approved' END AS status,
         company, TIMESTAMP '2026-04-01 00:00:00' AS created_at, TIMESTAMP '2026-04-01 00:00:00' AS updated_at
  FROM units)
"""
USER_RISK_SQL = _RISK_CTE + "SELECT * FROM risk"
USER_RISK_STATUS_REPORT_SQL = _RISK_CTE + """
, g AS (SELECT status, count(*) AS cnt, sum(CAST(risk_score * 100 AS BIGINT)) AS s, count(risk_score) AS n,
               min(risk_score) AS min_risk, max(risk_score) AS max_risk FROM risk GROUP BY status),
h AS (SELECT status, cnt, """ + half_up_2dp("s", "n") + """ AS avg_risk, min_risk, max_risk FROM g)
SELECT CAST(row_number() OVER (ORDER BY avg_risk DESC NULLS LAST, status) AS INTEGER) AS ord, status,
       CAST(cnt AS BIGINT) AS "count", avg_risk, min_risk, max_risk FROM h"""
USER_TOTALS_SQL = _RISK_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total, """ + half_up_2dp("sum(CAST(risk_score * 100 AS BIGINT))", "count(risk_score)") + """ AS avg_risk
FROM risk"""
TOP_RISKY_USERS_SQL = _RISK_CTE + """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, user_id) AS INTEGER) AS rank, user_id, username, email,
       risk_score, status, activity_count
FROM risk WHERE risk_score > 0.7 ORDER BY risk_score DESC, user_id LIMIT 10"""


def _run_sql(cutoff: str | None, run_ts: str) -> str:
    """One user-risk run over the rows fetched / observed up to ``cutoff`` (all when None)."""
    body = _RISK_CTE + "SELECT * FROM risk"
    body = body.replace("TIMESTAMP '2026-04-01 00:00:00'", f"TIMESTAMP '{run_ts}'")
    if cutoff:
        body = body.replace("FROM api_responses", f"FROM (SELECT * FROM api_responses WHERE fetched_at <= TIMESTAMP '{cutoff}')")
        body = body.replace("FROM user_signals", f"FROM (SELECT * FROM user_signals WHERE observed_at <= TIMESTAMP '{cutoff}')")
    return body


USER_RISK_INCREMENTAL_MERGE_SQL = f"""
WITH r1 AS ({_run_sql('2026-02-15 00:00:00', '2026-04-01 00:00:00')}),
r2 AS ({_run_sql(None, '2026-04-02 00:00:00')})
SELECT coalesce(r1.user_id, r2.user_id) AS user_id,
       CASE WHEN r1.user_id IS NOT NULL THEN r1.username ELSE r2.username END AS username,
       CASE WHEN r1.user_id IS NOT NULL THEN r1.email ELSE r2.email END AS email,
       CASE WHEN r2.user_id IS NOT NULL THEN r2.activity_count ELSE r1.activity_count END AS activity_count,
       CASE WHEN r2.user_id IS NOT NULL THEN r2.risk_score ELSE r1.risk_score END AS risk_score,
       CASE WHEN r2.user_id IS NOT NULL THEN r2.status ELSE r1.status END AS status,
       CASE WHEN r1.user_id IS NOT NULL THEN r1.company ELSE r2.company END AS company,
       CASE WHEN r1.user_id IS NOT NULL THEN r1.created_at ELSE r2.created_at END AS created_at,
       CASE WHEN r2.user_id IS NOT NULL THEN r2.updated_at ELSE r1.updated_at END AS updated_at
FROM r1 FULL OUTER JOIN r2 ON r1.user_id = r2.user_id
"""

API_QUARANTINE_SQL = _OBJECTS_CTE + """
SELECT response_id, endpoint, fetched_at, 'unparsable_body' AS reason
FROM resp WHERE status_code = 200 AND NOT is_empty AND NOT is_parsed"""
