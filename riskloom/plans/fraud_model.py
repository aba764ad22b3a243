"""A fraud classifier trained on confirmed fraud reports.

Examples are transaction ids with both a record and a report. Features come from the id's
latest record and its delivery batch; the label is the current report outcome (ties won by a
confirmation). One id in five, chosen by CRC-32 of the id, is held out for evaluation. Training
is Spark MLlib gradient-boosted trees, so it runs distributed over the examples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import timefmt
from riskloom.operators import fraud_labels as fl
from riskloom.operators import transactions as tx
from riskloom.sources.tables import read_table

NUMERIC_FEATURES = ("amount_value", "amount_missing", "risk_score_value", "tier_rank",
                    "merchant_batch_count", "velocity", "fixed_blacklist", "registry_blacklist",
                    "in_registry", "event_hour", "delay_seconds_value", "category_index")
HOLDOUT_MODULUS = 5


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id with its feature columns, none of which is NULL."""
    cards = read_table(spark, folder, "card_txns")
    rec = tx.with_registry_flags(tx.tiered_records(cards).drop("merchant_blacklisted"),
                                 read_table(spark, folder, "merchant_registry"))
    rec = rec.withColumnRenamed("merchant_blacklisted", "registry_blacklisted").withColumn(
        "fixed_blacklist", tx.scoring.blacklisted("merchant"))
    reg = read_table(spark, folder, "merchant_registry").select(
        F.col("merchant").alias("_rm"), F.col("category"))
    rec = rec.join(reg, rec["merchant"] == reg["_rm"], "left").drop("_rm")
    ev = timefmt.parse_event_time("timestamp")
    return fl.latest_record_per_id(rec).select(
        "transaction_id",
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount_value"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.col("risk_score"), F.lit(0.0)).alias("risk_score_value"),
        (F.when(F.col("risk_tier") == "HIGH", 2.0).when(F.col("risk_tier") == "MEDIUM", 1.0)
         .when(F.col("risk_tier") == "LOW", 0.0).otherwise(-1.0)).alias("tier_rank"),
        F.col("merchant_batch_count").cast("double").alias("merchant_batch_count"),
        F.col("velocity_flag").cast("double").alias("velocity"),
        F.col("fixed_blacklist").cast("double").alias("fixed_blacklist"),
        F.col("registry_blacklisted").cast("double").alias("registry_blacklist"),
        F.col("in_registry").cast("double").alias("in_registry"),
        F.coalesce(F.hour(ev).cast("double"), F.lit(-1.0)).alias("event_hour"),
        F.coalesce(timefmt.seconds_between(ev, F.col("landed_at")).cast("double"), F.lit(-1.0))
        .alias("delay_seconds_value"),
        F.coalesce(F.col("category"), F.lit("unknown")).alias("category"))


def labeled(features: DataFrame, reports: DataFrame) -> DataFrame:
    """The features of every reported transaction, with the outcome of its latest report and a hold-out mark."""
    outcomes = fl.latest_reports(reports).select(F.col("transaction_id").alias("_tid"), F.col("confirmed").alias("label_bool"))
    return features.join(outcomes, F.col("transaction_id").eqNullSafe(F.col("_tid"))).drop("_tid").withColumns({
        "label": F.col("label_bool").cast("double"),
        "in_holdout": F.pmod(F.crc32(F.col("transaction_id").cast("binary")), F.lit(HOLDOUT_MODULUS)) == 0})


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """One row per labeled transaction id with its feature columns, label and hold-out mark."""
    return labeled(transaction_features(spark, folder), read_table(spark, folder, "fraud_reports"))


def build_pipeline(max_iter: int = 10, max_depth: int = 4, seed: int = 7) -> Pipeline:
    indexer = StringIndexer(inputCol="category", outputCol="category_index", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                        seed=seed)
    return Pipeline(stages=[indexer, assembler, gbt])


def train(examples: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, DataFrame, float | None]:
    """Fit on the non-hold-out examples; return the model, every example scored, hold-out AUC.

    With ``model_path`` the fitted pipeline is saved there; its assembler stage records the
    feature list, which is also written beside it as ``<model_path>_features``.
    """
    spark = examples.sparkSession
    examples = materialize(examples)
    model = build_pipeline().fit(examples.where(~F.col("in_holdout")))
    if model_path:
        model.write().overwrite().save(model_path)
        spark.createDataFrame([(i, f) for i, f in enumerate(NUMERIC_FEATURES)], "position int, feature string") \
            .coalesce(1).write.mode("overwrite").json(model_path.rstrip("/") + "_features")
    scored = model.transform(examples).select(
        "transaction_id", "in_holdout", F.col("label_bool").alias("label"),
        vector_to_array("probability")[1].alias("score"))
    return model, scored, holdout_metrics(scored).first()["auc"]


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """One row: examples in and outside the hold-out, its class counts, and the area under its ROC curve.

    ``scored`` has in_holdout, label and score. Every distinct score is a point of the curve, so
    equal scores count half. The area is NULL if the hold-out lacks a class.
    """
    held = F.col("in_holdout")
    counts = scored.agg(F.count_if(~held).alias("train_rows"), F.count_if(held).alias("holdout_rows"),
                        F.count_if(held & F.col("label")).alias("holdout_confirmed"),
                        F.count_if(held & ~F.col("label")).alias("holdout_rejected")).first()
    auc = None
    if counts["holdout_confirmed"] and counts["holdout_rejected"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
            scored.where(held).select("score", F.col("label").cast("double").alias("label")))
    return scored.sparkSession.createDataFrame(
        [(*counts, auc)], "train_rows long, holdout_rows long, holdout_confirmed long, holdout_rejected long, auc double")


def materialize(examples: DataFrame) -> DataFrame:
    """Cut the examples' lineage once, since training passes over them many times.

    With a checkpoint folder configured the examples are checkpointed there (reliable storage,
    so an executor loss does not recompute the whole feature pipeline); otherwise they are
    persisted in memory and on disk.
    """
    spark = examples.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        from riskloom.session import checkpoint_root
        checkpoint_root(spark)
        return examples.checkpoint(eager=True)
    from pyspark import StorageLevel
    return examples.persist(StorageLevel.MEMORY_AND_DISK)


def fraud_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train, then score every example: transaction_id, in_holdout, label, score."""
    examples = materialize(training_examples(spark, folder))
    model = build_pipeline().fit(examples.where(~F.col("in_holdout")))
    out = model.transform(examples)
    return out.select("transaction_id", "in_holdout", F.col("label_bool").alias("label"),
                      vector_to_array("probability")[1].alias("score"))


def fraud_model_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """How well the classifier ranks reported transactions that it did not learn from."""
    return holdout_metrics(fraud_model_scores(spark, folder))


#: Reports up to this moment are known when unreported transactions are scored.
DEFAULT_CUTOFF = dt.datetime(2026, 3, 1)


def unreported_fraud_scores(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Score every transaction without a report by ``cutoff``, learning from the reports known then.

    score is the estimated share of frauds among such transactions, from 0 to 1. Without known
    reports of both outcomes, every transaction gets their share of frauds, or 0.5 with no report.
    """
    reports = read_table(spark, folder, "fraud_reports")
    known = reports.where(F.col("reported_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    features = materialize(transaction_features(spark, folder))
    examples = materialize(labeled(features, known))
    unreported = features.join(known.select("transaction_id"), "transaction_id", "left_anti")
    share = examples.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return unreported.select("transaction_id", F.lit(0.5 if share is None else share).alias("score"))
    model = build_pipeline().fit(examples)
    return model.transform(unreported).select("transaction_id", vector_to_array("probability")[1].alias("score"))
