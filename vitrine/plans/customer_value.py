"""Forecast what each known user will spend in the next quarter."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.period import ALL_TIMES, ntz
from vitrine.functions.ratios import ratio
from vitrine.operators.rollups import MONEY_SUM, distinct_orders, keep_period, visits
from vitrine.tables import ShopTables

USER_ID = "user_id"

#: The quarter to forecast begins here; nothing from this time on is learnt from.
FORECAST_FROM = datetime(2015, 1, 1)

#: How many quarters before the forecast one the model learns from.
QUARTERS_LEARNT = 4

#: Weeks since the last visit are told apart up to here, visits up to MOST_VISITS and orders up to MOST_ORDERS.
MOST_WEEKS, MOST_VISITS, MOST_ORDERS = 14, 4, 2

#: Pulls the weights of rare kinds of users towards no effect.
SHRINK = 1e-4

TRAITS = {"weeks": MOST_WEEKS, "visits": MOST_VISITS, "orders": MOST_ORDERS}


def _quarter_start(start: datetime, ahead: int) -> datetime:
    months = 12 * start.year + start.month - 1 + 3 * ahead
    return datetime(months // 12, months % 12 + 1, 1)


def _users_at(shop: ShopTables, starts: list[datetime]) -> DataFrame:
    """A row for each user and each of ``starts`` before which they visited: the traits known then (weeks since the last
    visit, visits, orders) and what they spent in the quarter that begins there. Visits and orders are read once."""
    number = range(len(starts))
    ends = [_quarter_start(s, 1) for s in starts]
    at = F.col("created_at")
    seen = visits(shop.sessions, ALL_TIMES, [USER_ID, "created_at"]).where(at < ntz(max(starts))).groupBy(USER_ID)
    seen = seen.agg(
        *[F.max(F.when(at < ntz(starts[i]), at)).alias(f"last_{i}") for i in number],
        *[F.count_if(at < ntz(starts[i])).alias(f"visits_{i}") for i in number],
    )
    orders = distinct_orders(keep_period(shop.orders, ALL_TIMES), [USER_ID, "created_at", "price_usd"]).groupBy(USER_ID)
    orders = orders.agg(
        *[F.count_if(at < ntz(starts[i])).alias(f"orders_{i}") for i in number],
        *[F.sum(F.when((at >= ntz(starts[i])) & (at < ntz(ends[i])), F.col("price_usd"))).alias(f"spent_{i}") for i in number],
    )

    def known(i: int) -> Column:
        weeks = F.floor(F.datediff(F.lit(starts[i].date()), F.to_date(f"last_{i}")) / 7)
        return F.struct(
            F.lit(i).alias("start"),
            F.least(weeks, F.lit(MOST_WEEKS)).cast("int").alias("weeks"),
            F.least(f"visits_{i}", F.lit(MOST_VISITS)).cast("int").alias("visits"),
            F.least(F.coalesce(f"orders_{i}", F.lit(0)), F.lit(MOST_ORDERS)).cast("int").alias("orders"),
            F.coalesce(f"spent_{i}", F.lit(0)).cast(MONEY_SUM).alias("spent_usd"),
        )

    rows = seen.join(orders, USER_ID, "left").select(USER_ID, F.explode(F.array(*map(known, number))).alias("at"))
    return rows.select(USER_ID, "at.*").where("visits > 0")


def customer_value_forecast(shop: ShopTables, start: datetime = FORECAST_FROM) -> DataFrame:
    """What each user who visited before ``start`` is expected to spend, and did spend, in the quarter that begins there.

    Columns: user_id, predicted_usd, actual_usd. Without any earlier spending to learn from, every prediction is 0.

    The model multiplies the effects of how long ago the last visit was and of how many visits and orders there were. It
    learns from earlier quarters, each seen from its first day. Users of a quarter with the same traits count as one row
    with their mean spend and their number as its weight, so the fit reads a small table however many users there are.
    """
    spark = shop.spark
    traits = list(TRAITS)
    starts = [_quarter_start(start, -i) for i in range(1, QUARTERS_LEARNT + 1)]
    sums = [ratio(F.sum("spent_usd"), F.count("*")).alias("mean_usd"), F.count("*").cast("double").alias("users")]
    # The fit reads these few rows again and again.
    kinds = shop.shared("kinds_of_users", lambda: _users_at(shop, starts).groupBy(*traits).agg(*sums), start)
    ahead = _users_at(shop, [start])
    actual = F.col("spent_usd").alias("actual_usd")
    if not kinds.agg(F.max("mean_usd")).first()[0]:
        return ahead.select(USER_ID, F.lit(0.0).alias("predicted_usd"), actual)

    effects = {f"{t}_{n}": (F.col(t) == n).cast("double") for t, most in TRAITS.items() for n in range(1, most + 1)}
    assembler = VectorAssembler(inputCols=list(effects), outputCol="features")
    featured = lambda rows: assembler.transform(rows.withColumns(effects))
    model = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="mean_usd", weightCol="users", regParam=SHRINK, predictionCol="predicted_usd"
    ).fit(featured(kinds))
    every_kind = spark.range(1)
    for trait, most in TRAITS.items():
        every_kind = every_kind.withColumn(trait, F.explode(F.sequence(F.lit(0), F.lit(most))))
    predicted = model.transform(featured(every_kind)).select(*traits, "predicted_usd")
    return ahead.join(F.broadcast(predicted), traits).select(USER_ID, "predicted_usd", actual)
