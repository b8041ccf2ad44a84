"""Order propensity: learn from past visits which visits place an order, and score new visits.

Features are what is known when a visit lands — device, channel group, UTM source and campaign,
first or returning visit, landing page, hour and weekday — never later pages of the visit, which
would give the answer away. The model is a logistic regression fitted with Spark ML (distributed
L-BFGS over the training visits), so training and scoring both scale with the cluster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import channels as ch
from vitrine.functions.period import Period
from vitrine.operators.rollups import SESSION_ID, first_hits, orders_per_session, visits
from vitrine.tables import ShopTables

CATEGORICAL = ["device", "channel_group", "source", "campaign", "landing_page", "hr", "weekday"]
NUMERIC = ["is_repeat_session"]

# Visits of 2012-2014 train the model; 2015 visits are scored.
TRAIN_PERIOD = Period(exclude_years=(), start=datetime(2012, 1, 1), end=datetime(2015, 1, 1))
SCORE_PERIOD = Period(exclude_years=(), start=datetime(2015, 1, 1), end=datetime(2016, 1, 1))


def visit_features(shop: ShopTables, period: Period) -> DataFrame:
    """One row per period visit: features, and ``label`` 1.0 when the visit placed an order."""
    v = visits(
        shop.sessions,
        period,
        ["created_at", "is_repeat_session", "device_type", "utm_source", "utm_campaign", "http_referer"],
    )
    landing = first_hits(shop.pageviews).select(SESSION_ID, "landing_page")
    ordered = orders_per_session(shop.orders).select(SESSION_ID, "orders")
    joined = v.join(landing, SESSION_ID, "left").join(ordered, SESSION_ID, "left")
    return joined.select(
        SESSION_ID,
        "created_at",
        F.coalesce(F.lower("device_type"), F.lit("unknown")).alias("device"),
        F.coalesce(ch.channel_group(), F.lit("other")).alias("channel_group"),
        F.coalesce(ch.source(), F.lit("none")).alias("source"),
        F.coalesce(ch.campaign(), F.lit("none")).alias("campaign"),
        F.coalesce(F.col("landing_page"), F.lit("none")).alias("landing_page"),
        F.hour("created_at").cast("string").alias("hr"),
        F.weekday("created_at").cast("string").alias("weekday"),
        F.col("is_repeat_session").cast("double").alias("is_repeat_session"),
        (F.coalesce(F.col("orders"), F.lit(0)) > 0).cast("double").alias("label"),
    )


def fit_propensity(train: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the indexers, encoders and logistic regression on labelled visit features."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``order_propensity``, the modelled chance of an order."""
    scored = model.transform(rows)
    return scored.withColumn("order_propensity", vector_to_array("probability")[1])


def area_under_roc(model: PipelineModel, labelled: DataFrame) -> float:
    """Held-out quality of the model: area under the ROC curve on labelled visits."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(labelled))


def order_propensity_scores(
    shop: ShopTables, train_period: Period = TRAIN_PERIOD, score_period: Period = SCORE_PERIOD
) -> DataFrame:
    """Fit on the training period's visits and score the visits of the scoring period.

    Columns: website_session_id, created_at, device, channel_group, landing_page, order_propensity.
    """
    model = fit_propensity(visit_features(shop, train_period))
    scored = score(model, visit_features(shop, score_period))
    return scored.select(SESSION_ID, "created_at", "device", "channel_group", "landing_page", "order_propensity")
