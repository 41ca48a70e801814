"""Positions and running totals over a whole table, without ordering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.sources.scratch import saved


def with_running_total(rows: DataFrame, order: list[Column], into: str, amount: Column | int = 1) -> DataFrame:
    """``rows`` with the sum of ``amount`` over all rows up to and including each, in ``order``.

    With an amount of 1 that is the row's position, counted from 1. ``order`` should tell rows
    apart; equal rows follow each other in any order. Rows are split into ranges, each is summed
    by itself, and the totals of the ranges before it are added.
    """
    amount = F.lit(amount) if isinstance(amount, int) else amount
    # Range limits come from a sample, so the split is saved before anything depends on it.
    ranged = saved(rows.withColumn("_amount", amount.cast("long")).repartitionByRange(*order)
                   .withColumn("_range", F.spark_partition_id()), "ranges")
    # One row per shuffle partition, whatever the number of rows.
    totals = {r["_range"]: r["total"] for r in
              ranged.groupBy("_range").agg(F.sum("_amount").alias("total")).collect()}
    before, starts = 0, []
    for number in sorted(totals):
        starts.append((number, before))
        before += totals[number]
    starts = rows.sparkSession.createDataFrame(starts, "_range int, _before long")
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(into, F.col("_before") + F.sum("_amount").over(within))
            .drop("_range", "_before", "_amount"))
