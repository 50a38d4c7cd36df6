"""Default risk: the chance that a customer's open bill goes overdue.

A logistic regression (Spark ML, trained with distributed tree aggregation)
learns from bills whose outcome is known, Paid or Overdue.  Every bill is
described as it stood ``WATCH_DAYS`` days after its date, so nothing that
happened later, least of all its outcome, can feed a feature:

* the log of its consumption;
* how many payments it had received by then and their log total;
* the customer's smoothed share of overdue bills, and the number of closed
  bills, in months at least two before the bill's own;
* the canonical customer type.

Each Unpaid bill gets a probability of becoming Overdue; an already Overdue
bill counts as certain.  A customer's risk is the chance that at least one of
its open bills goes overdue, ``1 - prod(1 - p)``.  Evaluation trains on the
older four fifths of the bills with an outcome and reports the area under the
ROC curve on the newest fifth; without it, all of them train the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import OVERDUE, PAID, UNPAID
from meterwise.sources.store import shared_root
from meterwise.sources.tables import Tables

#: Days after its date at which a bill is looked at.
WATCH_DAYS = 14
#: Closed bills that the prior share of overdue bills weighs as much as.
PRIOR_BILLS = 4
PRIOR_SHARE = 0.25

NUMERIC = ["log_consumption", "payments", "log_paid", "past_overdue_share", "past_closed"]


def _log(amount: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(amount).cast("double"), F.lit(0.0)), F.lit(0.0)))


def _past_outcomes(bills: DataFrame) -> DataFrame:
    """(customer_id, month, closed, overdue) summed over months at least two before ``month``."""
    monthly = bills.groupBy("customer_id", "month").agg(
        F.count("label").alias("_closed"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("_overdue"))
    earlier = (Window.partitionBy("customer_id").orderBy("month")
               .rangeBetween(Window.unboundedPreceding, -2))
    return monthly.select("customer_id", "month",
                          F.coalesce(F.sum("_closed").over(earlier), F.lit(0)).alias("closed"),
                          F.coalesce(F.sum("_overdue").over(earlier), F.lit(0.0)).alias("overdue"))


def bill_features(t: Tables) -> DataFrame:
    """One row per bill with the features above, ``label`` (1 Overdue, 0 Paid, else NULL)."""
    bills = t.bill_canonical.select(
        "bill_id", "customer_id", "bill_date", "consumption", "amount_due", "status",
        (F.year("bill_date") * 12 + F.month("bill_date")).alias("month"),
        F.when(F.col("status") == OVERDUE, 1.0).when(F.col("status") == PAID, 0.0).alias("label"))
    watched = F.col("bill_date") + F.make_dt_interval(F.lit(WATCH_DAYS))
    early = (t.payment.select("bill_id", "payment_date", "payment_amount")
             .join(bills.select("bill_id", "bill_date"), "bill_id")
             .where(F.col("payment_date") <= watched)
             .groupBy("bill_id").agg(F.count(F.lit(1)).alias("payments"),
                                     F.sum("payment_amount").alias("paid")))
    kinds = t.account.select("customer_id", F.initcap(F.lower(F.rtrim("customer_type")))
                             .alias("customer_type"))
    rows = (bills.join(_past_outcomes(bills), ["customer_id", "month"]).join(early, "bill_id", "left")
            .join(kinds, "customer_id", "left"))
    return rows.select(
        "bill_id", "customer_id", "bill_date", "status", "amount_due",
        F.coalesce("customer_type", F.lit("Unknown")).alias("customer_type"),
        _log("consumption").alias("log_consumption"),
        F.coalesce("payments", F.lit(0)).cast("double").alias("payments"),
        _log("paid").alias("log_paid"),
        ((F.col("overdue") + PRIOR_SHARE * PRIOR_BILLS) / (F.col("closed") + PRIOR_BILLS))
        .alias("past_overdue_share"),
        F.col("closed").cast("double").alias("past_closed"), "label")


def risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="customer_type", outputCol="_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_ix"], outputCols=["_type_vec"]),
        VectorAssembler(inputCols=NUMERIC + ["_type_vec"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_risk_model(features: DataFrame, evaluate: bool = False):
    """(model, None) from all bills with an outcome, or (model, AUC) with the newest fifth held out."""
    known = features.where(F.col("label").isNotNull())
    if not evaluate:
        return risk_pipeline().fit(known), None
    day = F.unix_date(F.to_date("bill_date"))
    cut = known.agg(F.percentile_approx(day, 0.8)).first()[0]
    model = risk_pipeline().fit(known.where(day <= cut))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(known.where(day > cut)))
    return model, auc


def score_customers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Per customer with open bills: open and overdue counts, amount due, risk."""
    open_bills = features.where(F.col("status").isin(UNPAID, OVERDUE))
    scored = model.transform(open_bills).withColumn(
        "_p", F.when(F.col("status") == OVERDUE, F.lit(1.0))
        .otherwise(vector_to_array("probability")[1]))
    log_keep = F.log(F.greatest(F.lit(1e-12), F.lit(1.0) - F.col("_p")))
    return (scored.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("open_bills"),
                 F.sum((F.col("status") == OVERDUE).cast("int")).cast("bigint")
                 .alias("overdue_bills"),
                 F.sum("amount_due").alias("total_due"),
                 F.max(F.when(F.col("status") == UNPAID, F.col("_p"))).alias("max_bill_risk"),
                 F.sum(log_keep).alias("_log_keep"))
            .select("customer_id", "open_bills", "overdue_bills", "total_due",
                    F.round(F.lit(1.0) - F.exp("_log_keep"), 6).alias("risk"),
                    F.round("max_bill_risk", 6).alias("max_bill_risk")))


def default_risk(t: Tables) -> DataFrame:
    """Customers with open bills and their risk score (trained on the same tables).

    The features are materialised once with a reliable checkpoint: training
    passes over them many times, and scoring reads them again.
    """
    shared_root(t.spark)
    features = bill_features(t).checkpoint(eager=True)
    model, _ = train_risk_model(features)
    return score_customers(model, features)


def default_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return default_risk(Tables(spark, root))
