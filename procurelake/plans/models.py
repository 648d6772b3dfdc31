"""Predictive models: which invoices get disputed, which deliveries arrive late.

Features are built with DataFrame aggregates and joins; models are Spark ML
pipelines (vector assembly and gradient-boosted trees), trained and scored on
the executors.  Vendor history enters as a smoothed rate computed from the
training labels only, so no label of a scored row leaks into its features.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.plans.analytics import receipt_orders
from procurelake.sources.readers import Sources

# Rows dated before this day train the models; the rest are scored.
SPLIT_DATE = _dt.date(2026, 1, 1)
# Pseudo-count that pulls a vendor with little history towards the overall rate.
RATE_SMOOTHING = 20.0


def smoothed_rate(train: DataFrame, key: str, label: str, name: str,
                  k: float = RATE_SMOOTHING) -> DataFrame:
    """Per ``key``: (positives + k * overall rate) / (rows + k), from training rows."""
    overall = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    return train.groupBy(key).agg(
        ((F.sum(F.col(label).cast("double")) + F.lit(k * overall))
         / (F.count(F.lit(1)) + F.lit(k))).alias(name))


def _fit_score(train: DataFrame, score: DataFrame, features: list[str], label: str,
               model_path: str | None, seed: int = 7) -> tuple[DataFrame, float, PipelineModel]:
    # Trees split on any value, so a missing feature becomes an out-of-range -1.
    train = train.fillna(-1.0, subset=features)
    score = score.fillna(-1.0, subset=features)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4,
                        stepSize=0.1, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(
        train.withColumn("label", F.col(label).cast("double")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(score.withColumn("label", F.col(label).cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    if model_path:
        # The scoring-set quality is stored beside the model it describes.
        (train.sparkSession.createDataFrame([(float(auc),)], "scoring_auc double")
         .coalesce(1).write.mode("overwrite").json(model_path.rstrip("/") + "_metrics"))
    scored = scored.withColumn("p", vector_to_array("probability")[1])
    return scored, auc, model


def invoice_features(s: Sources) -> DataFrame:
    """Per invoice: price deviation, quantity and reference mismatches, size, timing."""
    inv = s.clean("invoices")
    lines = s.clean("invoice_lines")
    pol = s.clean("purchase_order_lines").select(
        "po_line_id", F.col("po_id").alias("line_po_id"), F.col("item_id").alias("po_item_id"),
        F.col("quantity").alias("po_qty"), "agreed_unit_price")
    po = s.clean("purchase_orders").select(F.col("po_id").alias("line_po_id"),
                                           F.col("vendor_id").alias("po_vendor_id"))
    dev = F.try_divide(F.abs(F.col("invoiced_unit_price") - F.col("agreed_unit_price")),
                       F.col("agreed_unit_price"))
    per_line = (lines.join(pol, "po_line_id", "left").join(po, "line_po_id", "left")
                .select("invoice_id", F.col("item_id"), "po_item_id", "po_vendor_id",
                        dev.cast("double").alias("dev"),
                        F.try_divide(F.col("quantity_billed"), F.col("po_qty")).cast("double")
                        .alias("qratio"),
                        (F.col("quantity_billed") * F.col("invoiced_unit_price")).cast("double")
                        .alias("line_value")))
    agg = per_line.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("dev").alias("max_dev"),
        F.avg("dev").alias("avg_dev"),
        F.avg((F.col("dev") > 0).cast("double")).alias("share_dev"),
        F.max("qratio").alias("max_qratio"),
        F.max((F.col("item_id") != F.col("po_item_id")).cast("double")).alias("item_mismatch"),
        F.min("po_vendor_id").alias("po_vendor_id"),
        F.sum("line_value").alias("lines_value"),
        F.max(F.col("po_item_id").isNull().cast("double")).alias("missing_po_line"))
    f = inv.join(agg, "invoice_id", "left")
    return f.select(
        "invoice_id", "vendor_id", "invoice_date",
        (F.col("invoice_status") == "Disputed").alias("is_disputed"),
        F.coalesce("n_lines", F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce("max_dev", F.lit(0.0)).alias("max_dev"),
        F.coalesce("avg_dev", F.lit(0.0)).alias("avg_dev"),
        F.coalesce("share_dev", F.lit(0.0)).alias("share_dev"),
        F.coalesce("max_qratio", F.lit(1.0)).alias("max_qratio"),
        F.coalesce("item_mismatch", F.lit(0.0)).alias("item_mismatch"),
        F.coalesce("missing_po_line", F.lit(0.0)).alias("missing_po_line"),
        (F.col("vendor_id") != F.col("po_vendor_id")).cast("double").alias("vendor_mismatch"),
        F.datediff("received_date", "invoice_date").cast("double").alias("receive_lag"),
        F.datediff("due_date", "invoice_date").cast("double").alias("terms_days"),
        F.try_divide(F.col("total_amount_claimed").cast("double"), F.col("lines_value"))
        .alias("claim_ratio"),
        F.log1p(F.coalesce(F.col("lines_value"), F.lit(0.0))).alias("log_value"))


INVOICE_FEATURES = ["n_lines", "max_dev", "avg_dev", "share_dev", "max_qratio", "item_mismatch",
                    "missing_po_line", "vendor_mismatch", "receive_lag", "terms_days",
                    "claim_ratio", "log_value", "vendor_dispute_rate"]


def invoice_dispute_model(s: Sources, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Dispute probability per invoice dated on or after the split; returns (scores, AUC)."""
    f = invoice_features(s)
    train = f.where(F.col("invoice_date") < F.lit(SPLIT_DATE))
    rate = smoothed_rate(train, "vendor_id", "is_disputed", "vendor_dispute_rate")
    overall = train.agg(F.avg(F.col("is_disputed").cast("double"))).first()[0] or 0.0
    f = f.join(rate, "vendor_id", "left").fillna({"vendor_dispute_rate": overall})
    train = f.where(F.col("invoice_date") < F.lit(SPLIT_DATE))
    score = f.where(F.col("invoice_date") >= F.lit(SPLIT_DATE))
    scored, auc, _ = _fit_score(train, score, INVOICE_FEATURES, "is_disputed", model_path)
    out = scored.select("invoice_id", F.col("p").alias("dispute_probability"),
                        (F.col("p") >= 0.5).alias("predicted"))
    return out, auc


def delivery_examples(s: Sources) -> DataFrame:
    """Posted receipts of orders with an expected date, with order-time features only."""
    gr = (s.clean("goods_receipts").where(F.col("gr_status") == "Posted")
          .select("gr_id", "receipt_date"))
    orders = receipt_orders(s)
    po = s.clean("purchase_orders").select("po_id", "po_date", "total_amount", "payment_terms")
    lines = s.clean("purchase_order_lines").groupBy("po_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"),
        F.sum(F.col("quantity").cast("double")).alias("total_qty"))
    vendors = s.latest("vendor_master").dropDuplicates(["vendor_id"]).select(
        "vendor_id", "country", "payment_terms")
    j = (gr.join(orders, "gr_id").where(F.col("expected_delivery").isNotNull())
         .join(po.drop("po_date"), "po_id", "left").join(lines, "po_id", "left")
         .join(vendors.withColumnRenamed("payment_terms", "vendor_terms"), "vendor_id", "left"))
    return j.select(
        "gr_id", "vendor_id", "po_date",
        (F.col("receipt_date") > F.col("expected_delivery")).alias("is_late"),
        F.datediff("expected_delivery", "po_date").cast("double").alias("promised_days"),
        F.coalesce("n_lines", F.lit(0.0)).alias("n_lines"),
        F.log1p(F.coalesce(F.col("total_qty"), F.lit(0.0))).alias("log_qty"),
        F.log1p(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.month("po_date").cast("double").alias("order_month"),
        F.dayofweek("po_date").cast("double").alias("order_weekday"))


DELIVERY_FEATURES = ["promised_days", "n_lines", "log_qty", "log_amount", "order_month",
                     "order_weekday", "vendor_late_rate"]


def delivery_delay_model(s: Sources, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Late-delivery probability per receipt of orders dated on or after the split."""
    ex = delivery_examples(s)
    train = ex.where(F.col("po_date") < F.lit(SPLIT_DATE))
    rate = smoothed_rate(train, "vendor_id", "is_late", "vendor_late_rate")
    overall = train.agg(F.avg(F.col("is_late").cast("double"))).first()[0] or 0.0
    ex = ex.join(rate, "vendor_id", "left").fillna({"vendor_late_rate": overall})
    train = ex.where(F.col("po_date") < F.lit(SPLIT_DATE))
    score = ex.where(F.col("po_date") >= F.lit(SPLIT_DATE))
    scored, auc, _ = _fit_score(train, score, DELIVERY_FEATURES, "is_late", model_path)
    out = scored.select("gr_id", F.col("p").alias("late_probability"),
                        (F.col("p") >= 0.5).alias("predicted"))
    return out, auc
