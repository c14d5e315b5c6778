"""Running totals and ranks over a whole table, without a task that sees all of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldatlas.session import scratch_dir

RANGE, CARRIED = "range of rows", "totals of earlier ranges"


def running_totals(df: DataFrame, order: list[Column], weights: dict[str, Column]) -> DataFrame:
    """``df`` with a column for each of ``weights``: its sum over all rows that come before a row in ``order``.

    Rows are dealt out by ranges of the order and written once under the checkpoint folder.
    Totals are formed within each range; the sums of the earlier ranges, one row per range, are
    added to them.  ``order`` should tell rows apart: rows that tie come in any order.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "ranges")
    df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    totals = dealt.groupBy(RANGE).agg(*[F.sum(w).alias(name) for name, w in weights.items()])
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(RANGE, F.struct(*[F.coalesce(F.sum(F.col(name)).over(earlier), F.lit(0)).alias(name)
                                              for name in weights]).alias(CARRIED))
    before = Window.partitionBy(RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumns({name: F.coalesce(F.sum(w).over(before), F.lit(0)) for name, w in weights.items()})
    return summed.join(F.broadcast(carried), RANGE).withColumns(
        {name: F.col(name) + F.col(CARRIED)[name] for name in weights}).drop(RANGE, CARRIED)


def running_total(df: DataFrame, order: list[Column], weight: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the sum of ``weight`` over all earlier rows (see ``running_totals``)."""
    return running_totals(df, order, {name: weight})


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with column ``name``: each row's place in ``order``, from 1, without gaps or repeats."""
    return running_total(df, order, F.lit(1).cast("bigint"), name).withColumn(name, F.col(name) + 1)
