"""How document filters interact: what each removes in every order they could run in.

Which filters a document fails decides its fate in all orders, so Spark counts documents by that set.
The rest happens on the lattice of filter subsets: a state is the set of filters that have run, an edge
runs one more. Counting the orders that reach a state and those that leave it weighs each edge for a
filter's Shapley value, and the steps of any single order are read from the same edges.
"""

from __future__ import annotations

import functools
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.sources.scratch import saved

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: The letters of the filters, in the order of their bits: short, repetitive, shouting, marked up, copied.
FILTERS = "ABCDE"


def content_faults(text: Column) -> dict[str, Column]:
    """The filters that look at one text only: their letters and when each fails."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    few_distinct = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": few_distinct.words < 200, "B": 100 * few_distinct.distinct < 50 * few_distinct.words,
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): documents by language and by the filters they fail.

    ``failed`` has a bit for each filter, that for copies last. Of equal texts all but the one with
    the smallest id are copies, wherever they are; of repeated rows one is the first, and rows without
    an id come after others. NULL texts are empty. A NULL ``lang`` is the part ''. Of several labels
    of a document the highest counts; without a label it is neither good nor toxic.
    """
    faults = content_faults(F.col("text"))
    failed = functools.reduce(Column.bitwiseOR, [F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(faults.values())])
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"),
                            F.xxhash64(text).alias("hash"), F.xxhash64(F.lit("other"), text).alias("other_hash"))
    known = labels.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in ("quality", "toxic")])
    flag = lambda name: F.coalesce((F.col(name) == 1).cast("int"), F.lit(0))
    rows = saved(rows.join(known, "doc_id", "left").select(
        "doc_id", "hash", "other_hash", F.struct("part", "failed", flag("quality").alias("good"), flag("toxic").alias("toxic")).alias("kind")),
        "failed-filters")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "kind"))
    firsts = (rows.groupBy("hash", "other_hash").agg(first.alias("first"))
              .groupBy("first.kind").agg(F.count("*").alias("n")))
    every = rows.groupBy("kind").agg(F.count("*").alias("n"))
    # What isn't the first of its text is a copy.
    copy = 1 << len(faults)
    counted = (every.select("kind", "n", F.lit(copy).alias("copy"))
               .unionByName(firsts.select("kind", (-F.col("n")).alias("n"), F.lit(copy).alias("copy")))
               .unionByName(firsts.select("kind", "n", F.lit(0).alias("copy"))))
    return (counted.groupBy(F.col("kind.part").alias("part"), F.col("kind.failed").bitwiseOR(F.col("copy")).alias("failed"))
            .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("kind.good")).alias("good"),
                 F.sum(F.col("n") * F.col("kind.toxic")).alias("toxic")))


def orders_through(filters: int) -> dict[tuple[int, int], int]:
    """How many orders run each edge (filters that have run, the next one) of the subset lattice."""
    states = sorted(range(1 << filters), key=int.bit_count)
    reaching, leaving = {0: 1}, {states[-1]: 1}
    steps = {s: [f for f in range(filters) if not s >> f & 1] for s in states}
    for s in states:
        for f in steps[s]:
            reaching[s | 1 << f] = reaching.get(s | 1 << f, 0) + reaching[s]
    for s in reversed(states[:-1]):
        leaving[s] = sum(leaving[s | 1 << f] for f in steps[s])
    return {(s, f): reaching[s] * leaving[s | 1 << f] for s in states for f in steps[s]}


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step of every order of ``filters`` does in each part.

    ``counts`` comes from ``failure_counts``; its bits follow ``filters``. Returns part, filter_order,
    step (from 1) and, for the filter of that step: kept, removed, redundant (failing it but removed
    before), unique_fails (failing nothing else), good_lost, toxic_lost and shapley, the documents it
    removes summed over all orders. Parts come from ``counts``, so an empty table gives no rows.
    """
    spark, n = counts.sparkSession, len(filters)
    weights = orders_through(n)
    # All of these tables are as large as the lattice, whatever the data.
    edges = F.array(*[F.struct(F.lit(s).alias("ran"), F.lit(f).alias("filter"), F.lit(w).alias("orders"))
                      for (s, f), w in weights.items()])
    ran, fails = F.col("failed").bitwiseAND(F.col("edge.ran")), F.getbit("failed", F.col("edge.filter")) == 1
    alone = F.col("failed") == F.call_function("shiftleft", F.lit(1), F.col("edge.filter"))
    total = lambda name, when: F.sum(F.when(when, F.col(name)).otherwise(0))
    taken = (counts.withColumn("edge", F.explode(edges)).groupBy("part", "edge")
             .agg(total("documents", (ran == 0) & ~fails).alias("kept"), total("documents", (ran == 0) & fails).alias("removed"),
                  total("documents", (ran != 0) & fails).alias("redundant"), total("documents", alone).alias("unique_fails"),
                  total("good", (ran == 0) & fails).alias("good_lost"), total("toxic", (ran == 0) & fails).alias("toxic_lost")))
    shapley = (taken.groupBy("part", "edge.filter")
               .agg(F.sum(F.col("removed") * F.col("edge.orders")).alias("shapley")))
    orders = []
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, 1):
            orders.append(("".join(filters[i] for i in order), step, before, f))
            before |= 1 << f
    steps = spark.createDataFrame(orders, "filter_order string, step int, ran int, filter int")
    return (taken.select("*", "edge.ran", "edge.filter")
            .join(shapley, ["part", "filter"]).join(F.broadcast(steps), ["ran", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))
