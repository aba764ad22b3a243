"""Declared schemas of every dataset. Tables are never read with schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

CARD_TXNS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

LEDGER_ROWS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("risk_score", T.DecimalType(3, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

USER_SIGNALS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavioral_risk", T.DecimalType(3, 2)),
    T.StructField("observed_at", T.TimestampNTZType()),
])

STAFF_MASTER = T.StructType([
    T.StructField("serial_number", T.DecimalType(38, 0)),
    T.StructField("company_name", T.StringType()),
    T.StructField("employee_markme", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("leave", T.IntegerType()),
])

FILE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

PARTNER_REPORTS = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("high_risk", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

MERCHANT_REGISTRY = T.StructType([
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("blacklisted", T.BooleanType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])

FRAUD_REPORTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("confirmed", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

SALES_ROWS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("quantity", T.LongType()),
])

TABLES = {
    "card_txns": CARD_TXNS,
    "ledger_rows": LEDGER_ROWS,
    "api_responses": API_RESPONSES,
    "user_signals": USER_SIGNALS,
    "staff_master": STAFF_MASTER,
    "staff_feed_lines": FILE_LINES,
    "drop_lines": FILE_LINES,
    "partner_reports": PARTNER_REPORTS,
    "merchant_registry": MERCHANT_REGISTRY,
    "fraud_reports": FRAUD_REPORTS,
    "sales_rows": SALES_ROWS,
}
