"""The order propensity model ranks held-out visits: better than chance, and at least about as well
as the strongest single landing-time signal of the shop data (desktop visits order twice as often)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from compare import shop_at
from vitrine.functions.period import Period
from vitrine.plans import propensity


def test_held_out_visits_are_ranked(spark, sf001):
    shop = shop_at(spark, sf001)
    train = propensity.visit_features(shop, Period(exclude_years=(), start=datetime(2012, 1, 1), end=datetime(2014, 1, 1)))
    held_out = propensity.visit_features(shop, Period(exclude_years=(), start=datetime(2014, 1, 1), end=datetime(2015, 1, 1)))
    model = propensity.fit_propensity(train)
    auc = propensity.area_under_roc(model, held_out)
    device_rule = held_out.withColumn("rawPrediction", (F.col("device") == "desktop").cast("double"))
    baseline = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(device_rule)
    assert auc > 0.5
    assert auc >= baseline - 0.01


def test_scores_cover_every_scored_visit(spark, sf001):
    shop = shop_at(spark, sf001)
    scored = propensity.order_propensity_scores(shop)
    expected = propensity.visit_features(shop, propensity.SCORE_PERIOD).count()
    rows = scored.collect()
    assert len(rows) == expected
    assert all(0.0 <= r.order_propensity <= 1.0 for r in rows)
