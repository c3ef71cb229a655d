from pyspark.sql import functions as F

from quotelake.operators.joins import join_bounded


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_join_broadcasts_only_under_the_limit(spark):
    big = spark.range(0, 20_000).selectExpr("id % 50 AS k", "id")
    small = spark.range(0, 10).selectExpr("id AS k", "id * 2 AS v")
    under = join_bounded(big, small, ["k"], "inner", max_rows=100)
    over = join_bounded(big, small, ["k"], "inner", max_rows=5)
    assert "BroadcastHashJoin" in _plan(under)
    assert sorted(map(tuple, under.collect())) == sorted(map(tuple, over.collect()))
    anti = join_bounded(big, small, ["k"], "left_anti", max_rows=5)
    assert anti.count() == 20_000 - 10 * 400


def test_few_but_wide_rows_are_not_broadcast(spark):
    wide = spark.range(3).withColumn("text", F.repeat(F.lit("x"), 1000))
    for limit, broadcast in ((2000, False), (10_000, True)):
        joined = join_bounded(spark.range(100), wide, ["id"], max_bytes=limit)
        assert joined.count() == 3
        assert ("ResolvedHint" in joined._jdf.queryExecution().analyzed().toString()) == broadcast
