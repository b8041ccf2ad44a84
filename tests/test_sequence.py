"""The bucketed sequence operators give the same answer as a plain per-key window, also when a
key spans many buckets, keys are null, and a bucket holds a single row."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from vitrine.operators.sequence import (
    ID_BUCKET_WIDTH,
    id_bucket,
    running_sums,
    running_sums_plain,
    with_last_match,
    with_neighbor,
    with_neighbor_plain,
)
from vitrine.operators.sessionize import with_visit_numbers
from vitrine.plans.content import page_transition_counts
from vitrine.tables import ShopTables


def _rows(seed: int = 7, n: int = 600):
    rnd = random.Random(seed)
    rows, used = [], set()
    for _ in range(n):
        # One hot key holds most rows; some rows have no key at all.
        key = rnd.choice([1, 1, 1, 1, 2, 3, None, 4, 5])
        oid = rnd.randrange(0, 5000)
        while oid in used:
            oid = rnd.randrange(0, 5000)
        used.add(oid)
        rows.append((key, oid, rnd.choice(["/a", "/b", None]), rnd.randrange(0, 3)))
    return rows


def test_with_neighbor_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k long, oid long, url string, v int")
    for direction in ("next", "prev"):
        fast = with_neighbor(df, "k", ["oid"], ["url", "v"], id_bucket("oid", 37), direction=direction)
        plain = with_neighbor_plain(df, "k", ["oid"], ["url", "v"], direction=direction)
        assert fast.columns == plain.columns
        assert_same_rows(rows_of_spark(fast), rows_of_spark(plain), direction)


def test_last_match_is_the_last_earlier_row_that_matches(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k long, oid long, url string, v int")
    found = with_last_match(df, "k", ["oid"], ["oid", "v"], F.col("url") == "/a", id_bucket("oid", 37))
    expected = []
    for key, oid, url, v in rows:
        earlier = [r for r in rows if r[0] == key and r[1] < oid and r[2] == "/a"]
        last = max(earlier, key=lambda r: r[1]) if earlier else (None,) * 4
        expected.append((key, oid, url, v, last[1], last[3]))
    assert_same_rows(rows_of_spark(found), expected, "last match")


def test_rows_are_read_and_shuffled_once(spark, tmp_path):
    spark.createDataFrame(_rows(), "k long, oid long, url string, v int").write.parquet(str(tmp_path / "rows"))
    df, bucket = spark.read.parquet(str(tmp_path / "rows")), id_bucket("oid", 37)
    for found in (
        with_neighbor(df, "k", ["oid"], ["v"], bucket).select("k", "next_v"),
        with_last_match(df, "k", ["oid"], ["v"], F.col("url") == "/a", bucket).select("v", "last_v"),
        running_sums(df, "k", ["oid"], {"total": F.col("v")}, bucket).select("url", "total"),
    ):
        found.collect()
        final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("FileScan") == 1


def test_page_transitions_shuffle_the_hits_only_by_visit(spark):
    # Made-up hits: copies, a visit over two id buckets, hits without visit, time or page, and one in 2015.
    far = ID_BUCKET_WIDTH
    rows = [
        (1, "2013-01-01 10:00:00", 1, "/home"),
        (1, "2013-01-01 10:00:00", 1, "/home"),
        (2, "2013-01-01 10:01:00", 1, "/products"),
        (2, "2013-01-01 10:01:00", 1, "/products"),
        (far + 1, "2014-12-31 23:59:00", 1, "/cart"),
        (far + 1, "2014-12-31 23:59:00", 1, "/cart"),
        (far + 2, "2015-01-01 00:01:00", 1, "/home"),
        (far + 3, "2015-01-01 00:02:00", 1, "/products"),
        (3, "2013-01-01 10:00:00", None, "/home"),
        (4, "2013-01-01 10:00:00", None, "/products"),
        (5, "2013-01-01 10:00:00", 0, "/home"),
        (6, None, 2, "/home"),
        (7, "2013-01-01 10:00:00", 2, None),
        (8, "2013-01-01 10:00:00", 2, "/cart"),
        (None, "2013-01-01 10:00:00", 2, "/cart"),
        (None, "2013-01-01 10:00:00", 2, "/cart"),
    ]
    hits = spark.createDataFrame(rows, "website_pageview_id long, created_at string, website_session_id long, pageview_url string")
    hits = hits.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    for given, expected in (
        (hits, {("/home", "/products"): 2, ("/products", "/cart"): 1, ("/cart", "/home"): 1, (None, "/cart"): 1}),
        (hits.limit(0), {}),
    ):
        found = page_transition_counts(ShopTables.from_frames(spark, website_pageviews=given))
        assert {(r.from_url, r.to_url): r.transitions for r in found.collect()} == expected
    # A visit id that is never null gives a simpler plan.
    for given in (hits, hits.withColumn("website_session_id", F.expr("ifnull(website_session_id, 9)"))):
        found = page_transition_counts(ShopTables.from_frames(spark, website_pageviews=given))
        # The hits are shuffled for themselves and for the edges of their buckets, each time only by visit and bucket.
        assert sum("created_at" in columns for columns in _shuffled_columns(found)) == 2


def test_running_sums_match_plain_window(spark):
    df = spark.createDataFrame(_rows(3), "k long, oid long, url string, v int")
    values = {"total_v": F.col("v").cast("long"), "a_hits": (F.col("url") == "/a").cast("long")}
    fast = running_sums(df, "k", ["oid"], values, id_bucket("oid", 50))
    plain = running_sums_plain(df, "k", ["oid"], values)
    assert_same_rows(rows_of_spark(fast), rows_of_spark(plain), "running")


def test_visit_numbers_across_days(spark):
    # Hits of one key over three days; pauses of exactly 30 minutes do not split a visit.
    rows = [
        (1, 1, "2013-01-01 23:40:00"),
        (1, 2, "2013-01-02 00:10:00"),  # 30 minutes later, across midnight: same visit
        (1, 3, "2013-01-02 00:40:01"),  # 30 min 1 s: new visit
        (1, 4, "2013-01-04 08:00:00"),  # days later: new visit
        (1, 5, "2013-01-04 08:00:00"),  # same time, larger id: same visit
        (2, 6, "2013-01-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "k long, id long, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    out = {(r.k, r.id): r.visit_no for r in with_visit_numbers(df, "k", "ts", "id").collect()}
    assert out == {(1, 1): 1, (1, 2): 1, (1, 3): 2, (1, 4): 3, (1, 5): 3, (2, 6): 1}


def test_visit_numbers_drop_exact_copies_and_keep_null_keys(spark):
    # Copied rows count once; a row that shares (ts, id) but differs elsewhere is no copy; a null key
    # numbers its own visits.
    rows = [
        (1, 1, "2013-01-01 10:00:00", "/home"),
        (1, 1, "2013-01-01 10:00:00", "/home"),  # exact copy
        (1, 2, "2013-01-01 11:00:00", "/products"),
        (1, 2, "2013-01-01 11:00:00", "/products"),  # exact copy
        (1, 3, "2013-01-01 11:10:00", "/cart"),
        (None, 7, "2013-01-01 09:00:00", "/home"),
        (None, 7, "2013-01-01 09:00:00", "/home"),  # exact copy
        (None, 8, "2013-01-01 12:00:00", "/home"),
    ]
    df = spark.createDataFrame(rows, "k long, id long, ts string, url string").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")
    )
    got = sorted(
        ((r.k, r.id, r.url, r.visit_no) for r in with_visit_numbers(df, "k", "ts", "id", drop_copies=True).collect()),
        key=lambda t: (t[0] is None, t[0] or 0, t[1]),
    )
    assert got == [
        (1, 1, "/home", 1),
        (1, 2, "/products", 2),
        (1, 3, "/cart", 2),
        (None, 7, "/home", 1),
        (None, 8, "/home", 2),
    ]


def _shuffled_columns(df) -> list[set[str]]:
    """The columns of the rows in each shuffle of the planned query."""
    plans, found = [df._jdf.queryExecution().executedPlan().initialPlan()], []
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "Exchange":
            found.append({plan.output().apply(i).name() for i in range(plan.output().size())})
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found


def test_visit_numbers_shuffle_the_hits_once_and_their_key_once(spark, tmp_path):
    # Made-up hits; one has nothing but a key, and one has no value at all and is left out.
    rows = [(i % 5 or None, i, f"2013-01-0{1 + i % 3} 10:00:00", "/home") for i in range(1, 30)]
    rows += [(1, None, None, None), (None, None, None, None)]
    hits = spark.createDataFrame(rows, "k int, id long, ts string, url string")
    hits.withColumn("ts", F.col("ts").cast("timestamp_ntz")).write.parquet(str(tmp_path / "hits"))
    hits = spark.read.parquet(str(tmp_path / "hits"))
    # A key that is never null gives a simpler plan.
    for given, left_out in ((hits, 1), (hits.where("k is not null"), 0), (hits.withColumn("k", F.expr("ifnull(k, 9)")), 0)):
        numbered = with_visit_numbers(given, "k", "ts", "id", drop_copies=True)
        assert numbered.dtypes == [*given.dtypes, ("visit_no", "int")]
        shuffled = _shuffled_columns(numbered)
        assert shuffled and not any("k" in columns for columns in shuffled)
        kept = [tuple(row)[:-1] for row in numbered.collect()]
        assert len(kept) == given.count() - left_out
        assert set(kept) == set(map(tuple, given.collect())) - ({(None,) * 4} if left_out else set())
        plan = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan") == 1
