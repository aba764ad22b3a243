"""Every query with a reference SQL statement matches DuckDB on the small and the dirty tables."""

import glob
import os
from functools import partial

import duckdb
import pytest

from riskloom.plans import card_reports as cr
from riskloom.plans import card_reports_sql as cs
from riskloom.plans import file_loads as fl
from riskloom.plans import file_loads_sql as fs
from riskloom.plans import fraud_reports as fr
from riskloom.plans import ledger_reports as lr
from riskloom.plans import ledger_reports_sql as ls
from riskloom.plans import payment_reports as pr
from riskloom.plans import payment_reports_sql as ps
from riskloom.plans import user_risk as ur
from riskloom.plans import user_risk_sql as us
from tests.helpers import sorted_rows

CASES = {
    "user_transaction_bursts": (pr.user_transaction_bursts, ps.USER_TRANSACTION_BURSTS_SQL),
    "merchant_name_matching": (pr.merchant_name_matching, ps.MERCHANT_NAME_MATCHING_SQL),
    "known_at_payment": (pr.known_at_payment, ps.KNOWN_AT_PAYMENT_SQL),
    "user_profile_history": (ur.user_profile_history, ps.USER_PROFILE_HISTORY_SQL),
    "ledger_shift_report": (lr.ledger_shift_report, ps.LEDGER_SHIFT_REPORT_SQL),
    "tiered": (cr.tiered_transactions, cs.TIERED_FRAUD_SQL),
    "risk_scores": (cr.risk_scores, cs.RISK_SCORES_SQL),
    "risk_tiers": (cr.risk_tiers, cs.RISK_TIERS_SQL),
    "high_risk_flags": (cr.high_risk_flags, cs.HIGH_RISK_FLAGS_SQL),
    "velocity_flags": (cr.velocity_flags, cs.VELOCITY_FLAGS_SQL),
    "blacklist_flags": (cr.blacklist_flags, cs.BLACKLIST_FLAGS_SQL),
    "registry_blacklist_flags": (cr.registry_blacklist_flags, cs.REGISTRY_BLACKLIST_FLAGS_SQL),
    "combined_fraud_flags": (cr.combined_fraud_flags, cs.COMBINED_FRAUD_FLAGS_SQL),
    "amount_threshold_flags": (cr.amount_threshold_flags, cs.AMOUNT_THRESHOLD_FLAGS_SQL),
    "fraud_alerts": (partial(cr.fraud_alerts, recipient="fraud-team@example.com"), cs.FRAUD_ALERTS_SQL),
    "batch_risk_routes": (cr.batch_risk_routes, cs.BATCH_RISK_ROUTES_SQL),
    "tier_summary": (cr.tier_summary, cs.TIER_SUMMARY_SQL),
    "consolidated_check_counts": (cr.consolidated_check_counts, cs.CONSOLIDATED_CHECK_COUNTS_SQL),
    "check_outcome_rollup": (cr.check_outcome_rollup, cs.CHECK_OUTCOME_ROLLUP_SQL),
    "check_results_long": (cr.check_results_long, cs.CHECK_RESULTS_LONG_SQL),
    "cross_source_kpis": (cr.cross_source_kpis, cs.CROSS_SOURCE_KPIS_SQL),
    "merchant_expected_fraud": (cr.merchant_expected_fraud, cs.MERCHANT_EXPECTED_FRAUD_SQL),
    "merchant_velocity_hotspots": (cr.merchant_velocity_hotspots, cs.MERCHANT_VELOCITY_HOTSPOTS_SQL),
    "user_transaction_profile": (cr.user_transaction_profile, cs.USER_TRANSACTION_PROFILE_SQL),
    "event_time_parse": (cr.event_time_parse, cs.EVENT_TIME_PARSE_SQL),
    "txn_constraint_violations": (cr.txn_constraint_violations, cs.TXN_CONSTRAINT_VIOLATIONS_SQL),
    "dedupe_redeliveries": (cr.dedupe_redeliveries, cs.DEDUPE_REDELIVERIES_SQL),
    "latest_transaction_versions": (cr.latest_transaction_versions, cs.LATEST_TRANSACTION_VERSIONS_SQL),
    "alert_threshold_calibration": (cr.alert_threshold_calibration, cs.ALERT_THRESHOLD_CALIBRATION_SQL),
    "high_risk_history": (fr.high_risk_history, cs.HIGH_RISK_HISTORY_SQL),
    "high_risk_history_summary": (fr.high_risk_history_summary, cs.HIGH_RISK_HISTORY_SUMMARY_SQL),
    "partner_fallback": (fr.partner_fallback_report, cs.PARTNER_FALLBACK_SQL),
    "batch_reconciliation": (fr.batch_reconciliation, cs.BATCH_RECONCILIATION_SQL),
    "fraud_report_latest": (fr.fraud_report_latest, cs.FRAUD_REPORT_LATEST_SQL),
    "merchant_fraud_scorecard": (fr.merchant_fraud_scorecard, cs.MERCHANT_FRAUD_SCORECARD_SQL),
    "fraud_rule_precision": (fr.fraud_rule_precision, cs.FRAUD_RULE_PRECISION_SQL),
    "amount_routing": (lr.amount_routing, ls.AMOUNT_ROUTING_SQL),
    "dq_completeness": (lr.dq_completeness, ls.DQ_COMPLETENESS_SQL),
    "dq_validity": (lr.dq_validity, ls.DQ_VALIDITY_SQL),
    "dq_uniqueness": (lr.dq_uniqueness, ls.DQ_UNIQUENESS_SQL),
    "dq_gate_verdict": (lr.dq_gate_verdict, ls.DQ_GATE_VERDICT_SQL),
    "dq_issue_list": (lr.dq_issue_list, ls.DQ_ISSUE_LIST_SQL),
    "quality_gate": (lr.quality_gate_rules, ls.QUALITY_GATE_SQL),
    "ledger_constraint_violations": (lr.ledger_constraint_violations, ls.LEDGER_CONSTRAINT_VIOLATIONS_SQL),
    "ledger_insert_if_absent": (lr.ledger_insert_if_absent, ls.LEDGER_INSERT_IF_ABSENT_SQL),
    "ledger_surrogate_ids": (lr.ledger_surrogate_ids, ls.LEDGER_SURROGATE_IDS_SQL),
    "ledger_appended": (lr.ledger_appended, ls.LEDGER_APPEND_SQL),
    "ledger_loaded": (lr.ledger_loaded, ls.LEDGER_LOAD_SQL),
    "ledger_status_breakdown": (lr.ledger_status_breakdown, ls.LEDGER_STATUS_BREAKDOWN_SQL),
    "ledger_high_risk_listing": (lr.ledger_high_risk_listing, ls.LEDGER_HIGH_RISK_LISTING_SQL),
    "ledger_high_value_listing": (lr.ledger_high_value_listing, ls.LEDGER_HIGH_VALUE_LISTING_SQL),
    "sales_clean_split": (lr.sales_clean_split, ls.SALES_CLEAN_SPLIT_SQL),
    "sales_line_revenue": (lr.sales_line_revenue, ls.SALES_LINE_REVENUE_SQL),
    "sales_totals": (lr.sales_totals, ls.SALES_ETL_SQL),
    "api_json_records": (ur.api_json_records, us.API_JSON_RECORDS_SQL),
    "api_response_health": (ur.api_response_health, us.API_RESPONSE_HEALTH_SQL),
    "post_activity_counts": (ur.post_activity_counts, us.POST_ACTIVITY_COUNTS_SQL),
    "user_activity_join": (ur.user_activity_join, us.USER_ACTIVITY_JOIN_SQL),
    "suspicious_users": (ur.suspicious_users, us.SUSPICIOUS_USERS_SQL),
    "first_n_users": (ur.first_n_users, us.FIRST_N_USERS_SQL),
    "user_company_fields": (ur.user_company_fields, us.USER_COMPANY_FIELDS_SQL),
    "activity_summary": (ur.activity_summary, us.ACTIVITY_SUMMARY_SQL),
    "user_risk": (ur.user_risk, us.USER_RISK_SQL),
    "user_risk_status_report": (ur.user_risk_status_report, us.USER_RISK_STATUS_REPORT_SQL),
    "user_totals": (ur.user_totals, us.USER_TOTALS_SQL),
    "top_risky_users": (ur.top_risky_users, us.TOP_RISKY_USERS_SQL),
    "user_risk_incremental_merge": (ur.user_risk_incremental_merge, us.USER_RISK_INCREMENTAL_MERGE_SQL),
    "staff_csv_typed_load": (fl.staff_csv_typed_load, fs.STAFF_CSV_TYPED_LOAD_SQL),
    "staff_master_sync": (fl.staff_master_synced, fs.STAFF_MASTER_SYNC_SQL),
    "drop_csv_scan": (fl.drop_csv_scan, fs.DROP_CSV_SCAN_SQL),
    "drop_file_report": (fl.drop_file_report, fs.FILE_DROP_REPORT_SQL),
    "api_quarantine": (ur.api_quarantine, us.API_QUARANTINE_SQL),
    "ledger_load_rejects": (lr.ledger_load_rejects, ls.LEDGER_LOAD_REJECTS_SQL),
    "late_partner_reports": (fr.late_partner_reports, cs.LATE_PARTNER_REPORTS_SQL),
}


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for p in glob.glob(f"{folder}/*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    if request.param == "odd":
        return os.path.join(os.path.dirname(data_root.rstrip("/")) if not os.path.isdir(
            os.path.join(data_root, "odd")) else data_root, "odd")
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    fn, sql = CASES[name]
    df = fn(spark, folder)
    rel = _duck(folder).sql(sql)
    assert df.columns == rel.columns
    assert sorted_rows(df.collect()) == sorted_rows(rel.fetchall())


def test_added_queries_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert set(lr.ledger_load_rejects(spark, folder).columns) >= {"seq", "rejected_rule"}
    stored = lr.ledger_loaded(spark, folder).count()
    rejected = lr.ledger_load_rejects(spark, folder).count()
    assert stored + rejected == lr.amount_routing(spark, folder).count()
    late = fr.late_partner_reports(spark, folder).count()
    recon = fr.batch_reconciliation(spark, folder).where("late").count()
    assert late == recon
    assert ur.api_quarantine(spark, folder).where("reason <> 'unparsable_body'").count() == 0
