"""A hash tree over a dataset, so that one digest vouches for every row and a short proof for any one.

The rows of each part are the leaves of a tree; the tops of these trees, in the order of the parts,
are the leaves of another. Two neighbours make a parent, the last node without a neighbour makes one
alone, until a single node remains.

A node is kept on the row of its first leaf. So at every level the neighbour is a fixed number of rows
away, and a pair of lag and lead columns finds it: masked by the node's slot and by the size of the
tree, they give the sibling, and the rows of first children hash the parents. Windows cover blocks of
``1 << LEVELS`` rows; the tops of the blocks are the leaves of the next climb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratebook.llm.common import spread_join
from ratebook.operators.numbering import with_running_total
from ratebook.sources.scratch import saved

#: Levels climbed at once; a window then holds 1024 rows without their texts.
LEVELS = 10


def digest_of(*values: Column) -> Column:
    """One digest of several values: each is ``-`` if NULL, else its length in bytes, ``:`` and itself."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, values)), 256)


def with_places(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` from 0 in their ``tree`` and the tree's ``size``."""
    numbered = with_running_total(rows, [F.col("tree"), *order], "place")
    trees = numbered.groupBy("tree").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    # A tree may hold most rows, so the join must be free to split it.
    return (spread_join(numbered, trees, "tree", derive=lambda tree: F.concat(tree, F.lit("/")))
            .withColumn("place", F.col("place") - F.col("start")).drop("start"))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``top`` of their tree and the ``siblings`` on the way there, lowest first.

    ``nodes`` needs ``tree``, ``place``, ``size`` and the digest ``node``; other columns are kept. The
    sibling of a node without a neighbour is ''.
    """
    rows = nodes.withColumns({"_block": F.shiftright("place", LEVELS), "_node": F.col("node")})
    block = Window.partitionBy("tree", "_block").orderBy("place")
    names = [f"_sibling{level}" for level in range(LEVELS)]
    for level, name in enumerate(names):
        step = 1 << level
        several = F.col("size") > step  # nodes remain at this level
        neighbour = (F.when(F.col("place") % (2 * step) == 0, F.lead("_node", step).over(block))
                     .otherwise(F.lag("_node", step).over(block)))
        rows = rows.withColumn(name, F.when(several & (F.col("place") % step == 0), F.coalesce(neighbour, F.lit(""))))
        parent = F.when(F.col("place") % (2 * step) == 0, F.sha2(F.concat("_node", name), 256))
        rows = rows.withColumn("_node", F.when(several, parent).otherwise(F.col("_node")))
    # Each leaf takes its siblings from the row of its ancestor, the last one before it that has any.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    siblings = F.array_compact(F.array(*[F.last(name, ignorenulls=True).over(so_far) for name in names]))
    climbed = saved(rows.select(*nodes.columns, "_block", siblings.alias("siblings"), F.first("_node").over(so_far).alias("top")),
                    "hash-tree")
    if climbed.filter(F.col("size") > 1 << LEVELS).isEmpty():
        return climbed.drop("_block")
    tops = climbed.filter(F.col("place") % (1 << LEVELS) == 0).select(
        "tree", F.col("_block").alias("place"), F.ceil(F.col("size") / (1 << LEVELS)).alias("size"), F.col("top").alias("node"))
    above = with_siblings(tops).select(F.col("tree").alias("_tree"), F.col("place").alias("_place"),
                                       F.col("siblings").alias("_above"), F.col("top").alias("_top"))
    return (climbed.join(above, (F.col("tree") == F.col("_tree")) & (F.col("_block") == F.col("_place")))
            .withColumns({"siblings": F.concat("siblings", "_above"), "top": F.col("_top")})
            .drop("_block", "_tree", "_place", "_above", "_top"))


def manifest(rows: DataFrame) -> DataFrame:
    """The place of every row in the tree of its dataset, and what proves it.

    ``rows`` needs ``part``, ``key`` and ``leaf``, the row's digest; other columns are kept if their
    names are none of those used here. Leaves ascend by key within their part, rows without a key
    first and ties by digest; parts ascend bytewise, NULL first. Repeated rows are leaves of their own.
    Adds ``place`` and ``siblings`` up to ``subroot``, the top of the part, and ``part_place`` and
    ``part_siblings`` from there to ``root``. An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))
    leaves = with_places(saved(rows.withColumn("tree", tree).withColumnRenamed("leaf", "node"), "leaves"),
                         [F.col("key").asc_nulls_first(), F.col("node").asc()])
    leaves = with_siblings(leaves).drop("size").withColumnsRenamed({"node": "leaf", "top": "subroot"})
    # The row of the first leaf stands for the part.
    parts = leaves.filter("place = 0").select(F.col("tree").alias("part_tree"), F.col("subroot").alias("node"))
    parts = with_siblings(with_places(parts.withColumn("tree", F.lit("")), [F.col("part_tree").asc()])).select(
        F.col("part_tree").alias("tree"), F.col("place").alias("part_place"), F.col("siblings").alias("part_siblings"),
        F.col("top").alias("root"))
    return spread_join(leaves, parts, "tree", derive=lambda t: F.concat(t, F.lit("/"))).drop("tree")


def folded(leaf: Column, place: Column | str, siblings: Column | str) -> Column:
    """The top that a leaf at ``place`` leads to, given the siblings on its way."""
    levels = F.transform(siblings, lambda digest, level: F.struct(
        digest.alias("digest"), (F.getbit(place, level) == 1).alias("second")))
    return F.aggregate(levels, leaf, lambda node, s: F.sha2(
        F.when(s.second, F.concat(s.digest, node)).otherwise(F.concat(node, s.digest)), 256))


def root_from(leaf: Column) -> Column:
    """The root that ``leaf`` leads to on a row of ``manifest``; a changed leaf leads to another."""
    return folded(folded(leaf, F.col("place"), F.col("siblings")), F.col("part_place"), F.col("part_siblings"))
