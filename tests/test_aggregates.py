import random

from pyspark.sql import functions as F

from tests.helpers import rows, tuples
from tidewater.operators.aggregates import FoldAggregate, collect_by_key, latest_by_key
from tidewater.operators.chunks import gather_chunks
from tidewater.plans.meters import _constant_fold, sum_count_fold


def _ids(spark, n, parts):
    return spark.range(0, n, 1, parts).select((F.col("id") % 2).alias("gid"), "id")


def test_constant_aggregate_is_three_for_any_split(spark):
    for parts in (1, 2, 5):
        for struct in (False, True):
            out = _constant_fold(struct).apply(_ids(spark, 5, parts), ["gid"], "id", "agg").collect()
            want = (3,) if struct else 3
            assert sorted((r.gid, tuple(r.agg) if struct else r.agg) for r in out) == [(0, want), (1, want)]


def test_sum_count_fold_matches_builtins(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", None, "c"]), rnd.choice([None, 1, -5, 7, 2**31 - 1])) for _ in range(300)]
    df = spark.createDataFrame(data, "id string, v long")
    for parts in (1, 4, 9):
        folded = sum_count_fold().apply(df.repartition(parts), ["id"], "v", "b").select(
            "id", F.col("b.total").alias("total"), F.col("b.n").alias("n")
        )
        want = df.groupBy("id").agg(F.coalesce(F.sum("v"), F.lit(0)).alias("t"), F.count("v").alias("n"))
        assert rows(folded) == rows(want)


def test_fold_sees_nulls_and_merge_order(spark):
    # A fold that counts null inputs proves update receives them.
    nulls = FoldAggregate(
        initial=F.lit(0).cast("long"),
        update=lambda b, x: b + F.when(x.isNull(), 1).otherwise(0),
        merge=lambda a, b: a + b,
        finish=lambda b: b * 10,
    )
    df = spark.createDataFrame([("k", None), ("k", 1), ("k", None), ("j", 2)], "k string, v int").repartition(3)
    assert rows(nulls.apply(df, ["k"], "v", "n")) == tuples([("k", 20), ("j", 0)])


def test_collect_by_key_keeps_duplicates_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, 5), (None, None, None), ("b", None, 2)], "id string, v int, s long")
    got = rows(collect_by_key(df, ["id"], {"vs": "v", "seconds": "s"}))
    assert got == tuples([("a", [1, 1], [5]), (None, [], []), ("b", [], [2])])


def test_latest_by_key_orders_nulls_lowest_and_keeps_null_values(spark):
    df = spark.createDataFrame(
        [("k", None, 1, "x"), ("k", "2022-01-01", 1, None), ("k", "2021-12-31", 9, "z"), ("m", None, 1, "n1"), ("m", None, 2, "n2")],
        "k string, d string, o int, val string",
    )
    got = rows(latest_by_key(df, ["k"], ["d", "o"], ["val", "d"]))
    assert got == tuples([("k", None, "2022-01-01"), ("m", "n2", None)])


def test_only_buffers_are_shuffled(spark):
    rows = spark.range(0, 40_000, 1, 4).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    folded = sum_count_fold().apply(rows, ["k"], "v", "b")
    gathered = gather_chunks(rows, ["k"], "v", chunk_rows=10_000).select("k", F.size("v").alias("n"))
    assert gathered.count() == 12 and gathered.agg(F.sum("n")).first()[0] == 40_000
    assert "Exchange" not in gathered._jdf.queryExecution().toString()
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("MapInArrow")  # read from the result down
    assert rows_of(folded) == {k: (sum(range(k, 40_000, 3)), len(range(k, 40_000, 3))) for k in range(3)}


def rows_of(folded):
    return {r.k: tuple(r.b) for r in folded.collect()}


def test_gathered_chunks_keep_nulls_order_and_nested_values(spark):
    data = [("a", 1, (1, [2])), (None, 1, None), ("a", 1, (3, None)), (None, 1, (5, [])), ("a", None, None)]
    df = spark.createDataFrame(data, "k string, l int, x struct<a:int,b:array<int>>").coalesce(1)
    got = {(r.k, r.l): [v and (v.a, v.b) for v in r.x] for r in gather_chunks(df, ["k", "l"], "x").collect()}
    assert got == {("a", 1): [(1, [2]), (3, None)], (None, 1): [None, (5, [])], ("a", None): [None]}
    assert gather_chunks(df.where("l = 9"), ["k"], "x").count() == 0
