"""Learned predictions for invoice outcomes, trained with Spark ML.

* ``invoice_rejection_model`` - from portal and supplier features known when an
  invoice is submitted, the probability that the ERP rejects it.
* ``payment_delay_model`` - from the ledger and supplier features of paid
  invoices, the days from receipt to payment, forecast for the open ones.

Features are built with DataFrame joins and aggregations; the estimators are
Spark ML's distributed ones, so training scales with the cluster. A feature only
holds what was known on the day of the prediction: log rows delivered before it and
the profile version then in force. The latest fifth of the days is held out, as a
model in use meets days that it hasn't seen, and each result carries the quality
measured there, so a reader can see whether the model beats guessing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink import config as C
from ledgerlink.functions import day_diff, flag
from ledgerlink.operators.graph import cut
from ledgerlink.plans import invoices as inv

FID = "freelancer_id"
REJECTED_STATUS = "90"

PREDICTED = "portal_invoice_id long, rejected int, rejection_probability double, predicted_rejected int, heldout_auc double"
LOG_FEATURES = ["supplier_ids", "supplier_requests", "documents", "log_rows"]


def _latest_days(rows: DataFrame, share: float = 0.2) -> Column:
    """True for rows of the latest days, which hold about ``share`` of all rows."""
    last = rows.agg(F.percentile(F.unix_date("day"), 1 - share)).first()[0]
    return F.unix_date("day") > F.lit(last)


def _log_features(portal_log: DataFrame, asked: DataFrame) -> DataFrame:
    """Per freelancer and day of ``asked``: what the log held before that day.

    That is the number of supplier ids, supplier requests, documents and log rows. The
    log is first reduced to one row per freelancer and day, so the running sums of a
    busy freelancer go over days, not over log rows.
    """
    known = portal_log.where(F.col(FID).isNotNull()).select(
        FID, "log_id", "log_type", "erp_supplier_id", F.to_date("ingested_at").alias("day")
    ).distinct()
    nothing = {c: F.lit(0).cast("long") for c in LOG_FEATURES}
    daily = known.groupBy(FID, "day").agg(
        F.count(F.when(F.col("log_type") == C.LOG_SUPPLIER_REQUEST, F.lit(1))).alias("supplier_requests"),
        F.count(F.when(F.col("log_type") == C.LOG_DOCUMENT, F.lit(1))).alias("documents"),
        F.count(F.lit(1)).alias("log_rows"),
    ).withColumn("supplier_ids", nothing["supplier_ids"])
    first_seen = known.where((F.col("log_type") == C.LOG_ERP_SUPPLIER) & F.col("erp_supplier_id").isNotNull()).groupBy(
        FID, "erp_supplier_id"
    ).agg(F.min("day").alias("day"))
    new_ids = first_seen.select(FID, "day").withColumns(nothing | {"supplier_ids": F.lit(1).cast("long")})
    before = Window.partitionBy(FID).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        daily.unionByName(new_ids).unionByName(asked.where(F.col(FID).isNotNull()).select(FID, "day").withColumns(nothing))
        .groupBy(FID, "day").agg(*(F.sum(c).alias(c) for c in LOG_FEATURES))
    )
    return days.select(FID, "day", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in LOG_FEATURES))


def _with_profile(rows: DataFrame, key: str, worker_profile: DataFrame) -> DataFrame:
    """``rows`` with agreement and unit of the profile version that started last by ``day``."""
    versions = worker_profile.where(F.col(FID).isNotNull()).select(
        FID, F.struct("active_start_time", "system_key", "agreement_type", "business_unit").alias("version")
    )
    started = rows.select(key, FID, "day").join(versions, FID).where(F.to_date("version.active_start_time") <= F.col("day"))
    last = started.groupBy(key).agg(F.max("version").alias("version"))
    return rows.join(last, key, "left").select(
        *rows.columns,
        F.coalesce("version.agreement_type", F.lit("none")).alias("agreement"),
        F.coalesce("version.business_unit", F.lit("none")).alias("unit"),
    )


def rejection_training_rows(
    portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame, worker_profile: DataFrame
) -> DataFrame:
    """Submitted invoices with an active ERP version, labelled 1 when it is rejected."""
    linked = inv.link_suppliers(portal_invoice, inv.supplier_mapping(portal_log))
    matched = inv.match_history(linked, erp_invoice_history).where(F.col("history_id").isNotNull())
    labelled = matched.groupBy("portal_invoice_id").agg(
        F.max(flag(F.col("erp_status_code") == REJECTED_STATUS)).cast("double").alias("label")
    )
    base = portal_invoice.where(F.col("erp_invoice_number").isNotNull()).select(
        "portal_invoice_id", FID, F.to_date("created_date").alias("day"),
        F.coalesce("status_id", F.lit(0)).cast("string").alias("portal_status"),
        F.coalesce("is_draft", F.lit(0)).cast("double").alias("is_draft"),
        F.coalesce(day_diff("created_date", "invoice_date"), F.lit(0)).cast("double").alias("entry_lag_days"),
        F.coalesce(F.month("invoice_date"), F.lit(0)).cast("double").alias("invoice_month"),
        (F.rtrim("erp_invoice_number") != F.col("erp_invoice_number")).cast("double").alias("padded_number"),
    )
    rows = base.join(labelled, "portal_invoice_id")
    rows = rows.join(_log_features(portal_log, base), [FID, "day"], "left").fillna(0, LOG_FEATURES)
    return _with_profile(rows, "portal_invoice_id", worker_profile)


def invoice_rejection_model(
    portal_invoice: DataFrame,
    portal_log: DataFrame,
    erp_invoice_history: DataFrame,
    worker_profile: DataFrame,
) -> DataFrame:
    """Held-out invoices with their rejection probability and the model's held-out AUC.

    Without invoices on several days there is nothing to hold out, and the result is empty.
    """
    rows = cut(rejection_training_rows(portal_invoice, portal_log, erp_invoice_history, worker_profile))
    test_mask = _latest_days(rows)
    train, test = rows.where(~test_mask), rows.where(test_mask)
    if train.isEmpty() or test.isEmpty():
        return rows.sparkSession.createDataFrame([], PREDICTED)
    categorical = ["portal_status", "agreement", "unit"]
    numeric = ["is_draft", "entry_lag_days", "invoice_month", "padded_number", *LOG_FEATURES]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical]),
        VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features"),
        LogisticRegression(maxIter=25, regParam=0.01, featuresCol="features", labelCol="label"),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    return scored.select(
        "portal_invoice_id",
        F.col("label").cast("int").alias("rejected"),
        vector_to_array("probability")[1].alias("rejection_probability"),
        F.col("prediction").cast("int").alias("predicted_rejected"),
        F.lit(float(auc)).alias("heldout_auc"),
    )


def payment_training_rows(
    erp_invoice_history: DataFrame, portal_invoice: DataFrame, worker_profile: DataFrame
) -> DataFrame:
    """Active ERP versions with what was known at their receipt; label = days to payment.

    The portal invoice with the version's technical id tells the freelancer, and how long
    the invoice took to reach the ERP.
    """
    entered = (
        portal_invoice.where(F.col("erp_technical_invoice_id").isNotNull())
        .groupBy(F.col("erp_technical_invoice_id").alias("invoice_id"))
        .agg(F.min(F.struct("portal_invoice_id", FID, F.coalesce("invoice_date", "created_date").alias("entered"))).alias("p"))
        .select("invoice_id", f"p.{FID}", "p.entered")
    )
    versions = erp_invoice_history.where((F.col("active") == 1) & F.col("received_date").isNotNull())
    rows = versions.select(
        "history_id", "invoice_id", "supplier_id", "payment_date", "received_date",
        F.to_date("received_date").alias("day"),
        F.coalesce("currency_id", F.lit("none")).alias("currency"),
        F.coalesce(F.log1p(F.greatest(F.col("total_amount_incl_tax").cast("double"), F.lit(0.0))), F.lit(0.0)).alias("log_amount"),
        F.coalesce(day_diff("due_date", "received_date"), F.lit(0)).cast("double").alias("terms_days"),
        F.month("received_date").cast("double").alias("received_month"),
        F.dayofweek("received_date").cast("double").alias("received_weekday"),
        day_diff("payment_date", "received_date").cast("double").alias("label"),
    )
    rows = rows.join(entered, "invoice_id", "left").withColumn(
        "transit_days", F.coalesce(day_diff("received_date", "entered"), F.lit(0)).cast("double")
    )
    return _with_profile(rows.drop("invoice_id", "received_date", "entered"), "history_id", worker_profile)


def payment_delay_model(
    erp_invoice_history: DataFrame, portal_invoice: DataFrame, worker_profile: DataFrame, seed: int = 17
) -> DataFrame:
    """Forecast days to payment for open invoices, with held-out error beside a baseline.

    Trained on paid versions (those received last held out); the output lists every
    open active version with its forecast, plus the held-out mean absolute error of
    the model and of always predicting the training mean. Forecasts are null if no version
    is paid yet, errors if none can be held out.
    """
    rows = cut(payment_training_rows(erp_invoice_history, portal_invoice, worker_profile))
    paid = rows.where(F.col("payment_date").isNotNull())
    open_rows = rows.where(F.col("payment_date").isNull())
    test_mask = _latest_days(paid)
    train, test = paid.where(~test_mask), paid.where(test_mask)
    if train.isEmpty():
        unknown = F.lit(None).cast("double")
        return open_rows.select(
            "history_id", "supplier_id", *(unknown.alias(c) for c in ("forecast_days_to_payment", "heldout_mae", "baseline_mae"))
        )
    categorical = ["currency", "agreement", "unit"]
    numeric = ["log_amount", "terms_days", "received_month", "received_weekday", "transit_days"]
    # a tree needs a bin for each category, and one for those that it hasn't seen
    most = max(train.agg(*(F.countDistinct(c) for c in categorical)).first())
    stages = [
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + [f"{c}_idx" for c in categorical], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, maxBins=max(64, most + 1), seed=seed),
    ]
    model = Pipeline(stages=stages).fit(train)
    mean_days = train.agg(F.avg("label")).first()[0]
    errors = model.transform(test).agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(mean_days) - F.col("label"))).alias("baseline_mae"),
    ).first()
    forecast = model.transform(open_rows)
    return forecast.select(
        "history_id", "supplier_id",
        F.col("prediction").alias("forecast_days_to_payment"),
        F.lit(errors["mae"]).cast("double").alias("heldout_mae"),
        F.lit(errors["baseline_mae"]).cast("double").alias("baseline_mae"),
    )
