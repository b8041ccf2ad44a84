"""Forecast the visits of each day from the trend and the seasons of past visits."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.period import Period
from vitrine.operators.rollups import SESSION_ID, count_records, keep_period
from vitrine.tables import ShopTables

#: The days to forecast: the first quarter of 2015, learnt from everything before it.
FIRST_DAY, LAST_DAY = date(2015, 1, 1), date(2015, 3, 31)

#: Pulls the weights of months or weekdays that history hardly covers towards no effect.
SHRINK = 1e-4


def visits_per_day(sessions: DataFrame, period: Period) -> DataFrame:
    """``visit_date`` and ``visits`` (distinct) of the days in ``period`` that have visits."""
    day = F.to_date("created_at").alias("visit_date")
    return keep_period(sessions, period).groupBy(day).agg(count_records(sessions, SESSION_ID).alias("visits"))


def _calendar(spark, first: date, last: date) -> DataFrame:
    days = F.sequence(F.lit(first), F.lit(last))
    return spark.range(1).select(F.explode(days).alias("visit_date"))


def daily_visit_forecast(shop: ShopTables, first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> DataFrame:
    """The expected and the actual number of visits of each day from ``first_day`` to ``last_day``.

    Columns: visit_date, predicted_sessions, actual_sessions. Only visits before ``first_day`` are learnt from; without
    any, every prediction is 0.

    The model multiplies a growth that slows down over the years by the effects of the month and of the weekday. It
    is fitted to counts, so days without visits count as such and busy days weigh more. All visits are first reduced
    to one row per day, which is what the fit reads.
    """
    spark = shop.spark
    start = datetime.combine(first_day, datetime.min.time())
    past = visits_per_day(shop.sessions, Period(exclude_years=(), end=start))
    actual = visits_per_day(shop.sessions, Period(exclude_years=(), start=start))
    ahead = _calendar(spark, first_day, last_day).join(actual, "visit_date", "left")
    ahead = ahead.select("visit_date", F.coalesce("visits", F.lit(0)).alias("actual_sessions"))
    opened = past.agg(F.min("visit_date")).first()[0]
    if opened is None:
        return ahead.select("visit_date", F.lit(0.0).alias("predicted_sessions"), "actual_sessions")

    day = F.col("visit_date")
    growth = F.log1p(F.datediff(day, F.lit(opened)) / 365.25)
    months = [(F.month(day) == m).cast("double") for m in range(2, 13)]
    weekdays = [(F.weekday(day) == d).cast("double") for d in range(1, 7)]
    effects = {f"x{i}": effect for i, effect in enumerate([growth, *months, *weekdays])}
    assembler = VectorAssembler(inputCols=list(effects), outputCol="features")

    def featured(days: DataFrame) -> DataFrame:
        return assembler.transform(days.withColumns(effects))

    eve = date.fromordinal(first_day.toordinal() - 1)
    history = _calendar(spark, opened, eve).join(past, "visit_date", "left").fillna(0, ["visits"])
    model = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="visits", regParam=SHRINK, predictionCol="predicted_sessions"
    ).fit(featured(history.withColumn("visits", F.col("visits").cast("double"))))
    return model.transform(featured(ahead)).select("visit_date", "predicted_sessions", "actual_sessions")
