"""Shards of near-equal size, by range partitioning with sampled splitters.

Rows are ordered by a digest of their text, so that equal texts are neighbours. Quantiles of a
size-weighted sample of the keys cut the order into many ranges, whole ranges are dealt to shards,
largest first, and each shard numbers its rows. A text with very many copies is subdivided by document;
its parts still go to one shard unless they would overfill it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratebook.sources.scratch import saved

#: Ranges for each shard, and sampled keys for each range.
RANGES, SAMPLES = 64, 32
#: A text's copies are subdivided when they take more than this part of a shard.
LARGEST_GROUP = 0.25


def row_size(text: Column) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes and an 8-byte length."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Keys that cut ``rows`` (key, size, doc_id) into ``ranges`` of about equal size.

    A row is drawn with a chance in proportion to its size, decided by a hash and so repeatable. A
    row larger than a step counts once for each. About ``ranges * SAMPLES`` keys reach the driver.
    """
    step = max(1, total // (ranges * SAMPLES))
    chance = F.pmod(F.xxhash64(F.lit("draw"), "key", "doc_id"), F.lit(step))
    drawn = rows.withColumn("draws", F.floor((F.col("size") + chance) / step)).filter("draws > 0")
    sample = drawn.groupBy("key").agg(F.sum("draws").alias("draws")).orderBy("key").toArrow()
    weights = np.cumsum(sample["draws"].to_numpy())
    if not len(weights):
        return np.zeros(0, np.int64)
    cuts = np.searchsorted(weights, weights[-1] * np.arange(1, ranges) / ranges)
    return np.unique(sample["key"].to_numpy()[cuts])


def deal(sizes: list[int], shards: int) -> list[int]:
    """The shard of each range: the largest range goes to the emptiest shard."""
    loads = [(0, s) for s in range(shards)]
    shard = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, s = loads[0]
        heapq.heapreplace(loads, (load + sizes[i], s))
        shard[i] = s
    return shard


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with a ``shard`` from 0 and a ``slot``, which counts from 0 within the shard.

    ``rows`` needs ``key`` (a long digest of the text), ``size`` in bytes and ``doc_id``; other
    columns are kept. The shards' sizes differ by about the smallest range. Rows with equal keys
    share a shard unless they are more than fits in one. Repeated rows get a slot each.
    """
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    largest = [max(1, int(LARGEST_GROUP * x / shards)) for x in (total, count)]
    # At most 4 * shards texts are that large, by bytes or by rows.
    groups = (rows.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
              .withColumn("slices", F.ceil(F.greatest(F.col("size") / largest[0], F.col("rows") / largest[1])))
              .filter("rows > 1 AND slices > 1").orderBy("key").collect())
    bounds = splitters(rows, total, shards * RANGES)
    large = np.array([g["key"] for g in groups], np.int64)
    slices = np.array([g["slices"] for g in groups] + [1], np.int64)
    first = len(bounds) + 1 + np.append(0, np.cumsum(slices[:-1]))

    def find(keys: pa.Array, draws: pa.Array) -> pa.Array:
        """The range of each row: by splitters, or one of the slices of a large group."""
        key, draw = keys.to_numpy(zero_copy_only=False), draws.to_numpy(zero_copy_only=False)
        at = np.searchsorted(large, key)
        is_large = np.append(large, 0)[at] == key if len(large) else np.zeros(len(key), bool)
        is_large &= at < len(large)
        return pa.array(np.where(is_large, first[at] + draw % slices[at], np.searchsorted(bounds, key, "right")))

    draw = F.xxhash64(F.lit("slice"), "doc_id").bitwiseAND(F.lit((1 << 62) - 1))
    ranged = rows.withColumn("range", F.arrow_udf(find, "long")("key", draw))
    sizes = ranged.groupBy("range").agg(F.sum("size"), F.count("*")).orderBy("range").collect()
    # Slices of a text that fits in a shard stay together.
    together = {int(at) + i: int(at) for at, g in zip(first, groups) if g["size"] * shards <= total for i in range(g["slices"])}
    loads: dict[int, int] = defaultdict(int)
    for number, size, _ in sizes:
        loads[together.get(number, number)] += size
    home = dict(zip(loads, deal(list(loads.values()), shards)))
    slots: dict[int, int] = defaultdict(int)
    places = []
    for number, _, n in sizes:
        shard = home[together.get(number, number)]
        places.append((number, shard, slots[shard]))
        slots[shard] += n
    table = rows.sparkSession.createDataFrame(places, "range long, shard int, before long")
    order = Window.partitionBy("range").orderBy("key", "doc_id")
    # The table has a row per range, whose number follows from the number of shards alone.
    return (ranged.withColumn("_nth", F.row_number().over(order)).join(F.broadcast(table), "range")
            .withColumn("slot", F.col("before") + F.col("_nth") - 1).drop("range", "before", "_nth"))
