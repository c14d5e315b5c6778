"""Ranks and running totals over ranges of rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldatlas.functions.ranking import rank_rows, running_total


def test_ranks_have_no_gaps(spark):
    rows = spark.range(1000).select(F.expr("id * 7919 % 1000").alias("v"))
    assert rank_rows(rows, [F.desc("v")]).where("rank + v != 1000").count() == 0


def test_totals_of_earlier_rows(spark):
    rows = spark.createDataFrame([("b", 2), ("a", 5), (None, 1), ("c", 7)], "name string, n int")
    got = running_total(rows, [F.col("name")], F.col("n"), "before").collect()
    assert {r.name: r.before for r in got} == {None: 0, "a": 1, "b": 6, "c": 8}
    assert running_total(rows.limit(0), [F.col("name")], F.col("n"), "before").count() == 0
