"""Reference SQL (DuckDB dialect) stating what the staff and dropped-file CSV queries return."""

# Fields of a CSV line: a comma is prefixed so every field is matched as ",<field>"; quoted
# fields are unquoted with doubled quotes collapsed, unquoted empty fields are NULL.
_FIELDS = """list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                   WHEN x = '' THEN NULL ELSE x END)"""

_STAFF_CTE = """
WITH f AS (SELECT file_name, line_no, landed_at, """ + _FIELDS + """ AS fl FROM staff_feed_lines WHERE line_no > 1),
p AS (
  SELECT file_name, line_no, landed_at, len(fl) AS n,
         CASE WHEN len(fl) = 5 THEN TRY_CAST(trim(fl[1]) AS DECIMAL(38,0)) END AS serial_number,
         CASE WHEN len(fl) = 5 THEN fl[2] END AS company_name,
         CASE WHEN len(fl) = 5 THEN fl[3] END AS employee_markme,
         CASE WHEN len(fl) = 5 THEN fl[4] END AS description,
         CASE WHEN len(fl) = 5 THEN TRY_CAST(trim(fl[5]) AS INTEGER) END AS "leave",
         len(fl) <> 5
           OR fl[1] IS NULL OR NOT regexp_full_match(fl[1], '\\s*[+-]?[0-9]+\\s*') OR TRY_CAST(trim(fl[1]) AS DECIMAL(38,0)) IS NULL
           OR (fl[5] IS NOT NULL AND (NOT regexp_full_match(fl[5], '\\s*[+-]?[0-9]+\\s*') OR TRY_CAST(trim(fl[5]) AS INTEGER) IS NULL))
           AS bad
  FROM f),
well_formed AS (SELECT file_name FROM staff_feed_lines GROUP BY file_name
                EXCEPT SELECT file_name FROM p WHERE bad)
"""

STAFF_CSV_TYPED_LOAD_SQL = _STAFF_CTE + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, serial_number, company_name, employee_markme, description, "leave"
FROM p WHERE file_name IN (SELECT file_name FROM well_formed)"""

STAFF_MASTER_SYNC_SQL = _STAFF_CTE + """
, conflicting AS (SELECT file_name FROM p WHERE NOT bad GROUP BY file_name, serial_number
                  HAVING count(DISTINCT (company_name, employee_markme, description, "leave")) > 1),
accepted AS (SELECT file_name FROM well_formed EXCEPT SELECT file_name FROM conflicting),
rows AS (SELECT DISTINCT file_name, landed_at, serial_number, company_name, employee_markme, description, "leave"
         FROM p WHERE file_name IN (SELECT file_name FROM accepted)),
last AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY landed_at DESC, file_name DESC) = 1),
first AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY landed_at, file_name) = 1)
SELECT coalesce(m.serial_number, last.serial_number) AS serial_number,
       CASE WHEN m.serial_number IS NOT NULL THEN m.company_name ELSE first.company_name END AS company_name,
       CASE WHEN last.serial_number IS NOT NULL THEN last.employee_markme ELSE m.employee_markme END AS employee_markme,
       CASE WHEN last.serial_number IS NOT NULL THEN last.description ELSE m.description END AS description,
       CASE WHEN last.serial_number IS NOT NULL THEN last."leave" ELSE m."leave" END AS "leave"
FROM staff_master m FULL OUTER JOIN last ON m.serial_number = last.serial_number
LEFT JOIN first ON first.serial_number = last.serial_number"""

_DROP_CTE = """
WITH h AS (SELECT file_name, """ + _FIELDS + """ AS hdr FROM drop_lines WHERE line_no = 1),
d AS (SELECT l.file_name, l.line_no, """ + _FIELDS.replace("line", "l.line") + """ AS fl, h.hdr
      FROM drop_lines l LEFT JOIN h USING (file_name) WHERE l.line_no > 1),
v AS (
  SELECT file_name, line_no, list_contains(hdr, 'amount') AS has_amount,
         CASE WHEN list_position(hdr, 'amount') > 0 THEN fl[list_position(hdr, 'amount')] END AS amount_txt,
         CASE WHEN list_position(hdr, 'transaction_id') > 0 THEN fl[list_position(hdr, 'transaction_id')] END AS transaction_id,
         CASE WHEN list_position(hdr, 'merchant') > 0 THEN fl[list_position(hdr, 'merchant')] END AS merchant,
         CASE WHEN list_position(hdr, 'timestamp') > 0 THEN fl[list_position(hdr, 'timestamp')] END AS "timestamp"
  FROM d),
t AS (
  SELECT *, NOT coalesce(has_amount, false)
              OR (amount_txt IS NOT NULL AND regexp_full_match(amount_txt, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')) AS amount_ok,
         CASE WHEN NOT coalesce(has_amount, false) THEN 0.0
              WHEN amount_txt IS NOT NULL AND regexp_full_match(amount_txt, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
              THEN CAST(trim(amount_txt) AS DOUBLE) END AS amount
  FROM v),
failed AS (SELECT DISTINCT file_name FROM t WHERE NOT amount_ok)
"""

DROP_CSV_SCAN_SQL = _DROP_CTE + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, transaction_id, amount, merchant, "timestamp"
FROM t WHERE file_name NOT IN (SELECT file_name FROM failed)"""

FILE_DROP_REPORT_SQL = _DROP_CTE + """
, files AS (SELECT DISTINCT file_name FROM drop_lines),
per AS (SELECT file_name, count(*) AS total, count(*) FILTER (WHERE amount > 5000) AS high_risk FROM t GROUP BY file_name)
SELECT files.file_name,
       CASE WHEN files.file_name IN (SELECT file_name FROM failed) THEN 'failed' ELSE 'ok' END AS status,
       CAST(CASE WHEN files.file_name IN (SELECT file_name FROM failed) THEN NULL ELSE coalesce(per.total, 0) END AS BIGINT) AS total,
       CAST(CASE WHEN files.file_name IN (SELECT file_name FROM failed) THEN NULL ELSE coalesce(per.high_risk, 0) END AS BIGINT) AS high_risk
FROM files LEFT JOIN per USING (file_name)"""
