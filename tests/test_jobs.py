"""Jobs that write outputs: replacement on rerun, empty tiers, gating."""

import datetime as dt

from pyspark.sql import functions as F

from riskloom.plans import jobs
from riskloom.sources.schemas import CARD_TXNS


def _land(spark, folder, rows):
    spark.createDataFrame(rows, CARD_TXNS).write.mode("overwrite").parquet(f"{folder}/card_txns.parquet")


def test_tiered_job_replaces_output_and_empties_tiers(spark, out_dir):
    t = dt.datetime(2026, 1, 1)
    # Made-up deliveries: the first holds a HIGH record, the second does not.
    first = [("T1", 1, 1, 9000, "Shell", "U", None, t), ("T2", 1, 2, 100, "Walmart", "U", None, t)]
    second = [("T3", 2, 3, 100, "Walmart", "U", None, t)]
    _land(spark, f"{out_dir}/in1", first)
    _land(spark, f"{out_dir}/in2", second)
    jobs.run_tiered_fraud(spark, f"{out_dir}/in1", f"{out_dir}/out")
    out = jobs.run_tiered_fraud(spark, f"{out_dir}/in2", f"{out_dir}/out")
    assert [r["seq"] for r in out["transactions"].collect()] == [3]
    high_csv = spark.read.option("header", True).csv(f"{out_dir}/out/csv/high")
    assert high_csv.count() == 0 and "seq" in high_csv.columns
    summary = {r["risk_tier"]: r["total"] for r in out["tier_summary"].collect()}
    assert summary == {"HIGH": 0, "MEDIUM": 0, "LOW": 1}


def test_high_risk_history_rerun_is_stable(spark, data_root, out_dir):
    folder = f"{data_root}/sf0.001"
    a = jobs.run_high_risk_history(spark, folder, out_dir)["history"].collect()
    b = jobs.run_high_risk_history(spark, folder, out_dir)["history"].collect()
    assert sorted(a) == sorted(b) and len(a) > 0


def test_quality_gate_blocks_processing_on_failure(spark, data_root, out_dir):
    spark.range(3).write.parquet(f"{out_dir}/processed")  # made-up rows of an earlier run
    out = jobs.run_quality_gate(spark, f"{data_root}/sf0.001", out_dir)
    assert out["verdict"].collect()[0]["verdict"] == "quality_failed"
    assert spark.read.parquet(f"{out_dir}/processed").count() == 0
    assert out["rules"].count() == 7


def test_amount_routing_writes_one_folder_per_queue(spark, data_root, out_dir):
    out = jobs.run_amount_routing(spark, f"{data_root}/sf0.001", out_dir)
    queues = {r["decision"] for r in out["queues"].select("decision").distinct().collect()}
    assert queues <= {"auto_approve", "manual_review", "enhanced_verification", "no_amount"}
    records = spark.read.parquet(f"{data_root}/sf0.001/ledger_rows.parquet").select("seq", "amount").distinct()
    assert out["queues"].count() == records.count()
    assert out["queues"].where("decision = 'no_amount'").count() == records.where("amount is null").count() > 0
    assert out["queues"].where(F.col("decision") == "auto_approve").where("amount >= 1000").count() == 0


def test_fraud_model_job_saves_model_and_auc(spark, data_root, out_dir):
    out = jobs.run_fraud_model(spark, f"{data_root}/sf0.01", out_dir)
    scores = out["scores"]
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.where("in_holdout").count() > 0
    auc = out["metrics"].collect()[0]["value"]
    held = scores.where("in_holdout").groupBy("label").count().collect()
    if len(held) == 2 and min(r["count"] for r in held) >= 100:
        assert auc >= 0.72
    assert auc is not None and auc > 0.6
    features = spark.read.json(f"{out_dir}/model_features").count()
    assert features > 5


def test_user_risk_job_keeps_ids_and_is_stable(spark, data_root, out_dir):
    first = {r["user_id"]: r["id"] for r in jobs.run_user_risk(spark, f"{data_root}/sf0.001", out_dir)["table"].collect()}
    assert sorted(first.values()) == list(range(1, len(first) + 1))
    second = jobs.run_user_risk(spark, f"{data_root}/sf0.001", out_dir)["table"]
    assert {r["user_id"]: r["id"] for r in second.collect()} == first


def test_staff_sync_rerun_changes_nothing(spark, data_root, out_dir):
    a = jobs.run_staff_master_sync(spark, f"{data_root}/sf0.001", out_dir)["master"].collect()
    b = jobs.run_staff_master_sync(spark, f"{data_root}/sf0.001", out_dir)["master"].collect()
    assert sorted(a) == sorted(b) and len(a) > 0
