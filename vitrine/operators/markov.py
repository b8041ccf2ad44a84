"""Walks over a graph whose next step depends only on the current node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import work_dir
from vitrine.sources.raw import new_run_folder

#: Walks that are still under way with less than this chance are not followed further.
NEGLIGIBLE = 1e-15


def _written(steps: DataFrame) -> DataFrame:
    """``steps`` as a table in the work folder. Unlike a checkpoint, it has its real size in the next plan; sizes that are
    estimated from join to join would square each time."""
    spark = steps.sparkSession
    folder = new_run_folder(work_dir(spark), "walks")
    steps.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(steps.schema).parquet(folder)


def chance_to_reach(steps: DataFrame, goal: str) -> DataFrame:
    """The chance that a walk from each node ever reaches ``goal``: columns ``node`` and ``chance``.

    ``steps`` holds ``node``, ``next_node`` and ``share``, the chance of that step. The shares of a node may sum to
    less than 1: the rest of the walks end there. From every node some walks must end or reach the goal. ``goal`` gets
    1; a node from which no walk reaches it has no row.

    The steps are joined with themselves, which makes them steps of two, four, eight ... moves, so even very long walks
    take few joins. A join makes at most one row for each pair of nodes.
    """
    spark = steps.sparkSession
    at_goal = spark.range(1).select(F.lit(goal).alias("node"), F.lit(goal).alias("next_node"), F.lit(1.0).alias("share"))
    steps = _written(steps.where(F.col("node") != goal).select("node", "next_node", "share").unionByName(at_goal))
    while True:
        under_way = steps.where(F.col("next_node") != goal).groupBy("node").agg(F.sum("share").alias("share"))
        if (under_way.agg(F.max("share")).first()[0] or 0.0) < NEGLIGIBLE:
            return steps.where(F.col("next_node") == goal).select("node", F.col("share").alias("chance"))
        first = steps.select("node", F.col("next_node").alias("_via"), F.col("share").alias("_first"))
        second = steps.select(F.col("node").alias("_via"), "next_node", "share")
        longer = first.join(second, "_via").groupBy("node", "next_node")
        steps = _written(longer.agg(F.sum(F.col("_first") * F.col("share")).alias("share")).where("share > 0"))
