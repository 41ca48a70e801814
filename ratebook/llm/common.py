"""What several document operators share: saved intermediate tables, row keys, batches, groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.sources.scratch import saved

#: Rows of a batch that are Python objects at the same time.
SLICE_ROWS = 512


def text_key(column: str = "text") -> Column:
    """A 64-bit digest that, with the id, names a row even where ids repeat or are NULL."""
    return F.xxhash64(F.col(column))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches small, so that long texts never pile up as Python strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                derive: Callable[[Column], Column] = F.bitwise_not) -> DataFrame:
    """Join a key that may be hot on the side of ``rows``; ``derive`` maps keys one to one.

    ``lookup`` holds each key once and often comes from an aggregation on that key. Joining on a
    derived key makes Spark shuffle both sides afresh, and adaptive execution can then split a
    hot key over several tasks, which it can't below an aggregation.
    """
    left = rows.withColumn("_join_key", derive(F.col(key)))
    right = lookup.withColumn("_join_key", derive(F.col(key))).drop(key)
    return left.join(right, "_join_key", how).drop("_join_key")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b: long) to the smallest node it can reach: (node, root).

    Alternates two contractions until nothing changes: each node's larger neighbours are linked
    to its smallest neighbour, then each node's smaller neighbours are. The number of passes
    grows with the logarithm of the longest chain. Every pass is saved, so a lost executor
    repeats one pass at most.
    """
    stars = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("root")).distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars
        seen = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        upper = (spread_join(both, least, "node").filter("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .filter("node <> root").distinct())
        least = upper.groupBy("node").agg(F.min("root").alias("least"))
        lower = (spread_join(upper, least, "node")
                 .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
                 .filter("node <> root").distinct())
        stars = saved(lower, "links")
