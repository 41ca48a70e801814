"""Document fingerprints that tell what changed: invertible Bloom lookup sketches of paragraphs.

A text is a set of paragraph digests. Each digest is added to three cells of a sketch, one in each
of its tables. The sketches of two versions subtract cell by cell, which leaves the digests that only
one of them has; these are recovered by peeling: a cell with one digest left gives it away and frees
others. Where that gets stuck, the pair is tried again with a larger sketch.

Cells are rows, so Spark adds them up by grouping. All rows of a text stay in the partition that its
digests were sent to, and only these digests are shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.sources.scratch import saved

#: Tables of a sketch, and the cells of each table in a fingerprint.
TABLES, WIDTH = 3, 8
#: Peeling steps before a larger sketch is tried; each looks at one table.
STEPS = 9
#: A paragraph is a sentence, or a line without one.
PARAGRAPH = r"\n+|(?<=[.!?]) +|(?<=[。！？])"
#: Paragraphs of more characters are cut further, after one word in so many, chosen by its hash. The
#: same words are chosen in every version, so text that stays the same is cut in the same places.
LONG, ONE_WORD_IN = 200, 8
#: What ends a word there: anything but letters and digits, and in scripts without spaces each character.
WORD = r"(?<=[^\p{L}\p{M}\p{N}]|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"
#: Digests in a partition, which bounds the memory that a task needs for its cells.
DIGESTS_PER_TASK = 500_000


def paragraphs(text: Column) -> Column:
    """The text in paragraphs; none for NULL and empty texts."""
    ended = lambda word: F.when(F.pmod(F.xxhash64(word), F.lit(ONE_WORD_IN)) == 0, F.concat(word, F.lit("\n"))).otherwise(word)
    cut = lambda p: F.split(F.array_join(F.transform(F.split(p, WORD), ended), ""), "\n")
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), PARAGRAPH),
                        lambda p: F.when(F.length(p) > LONG, cut(p)).otherwise(F.array(p)))
    return F.filter(F.flatten(parts), lambda p: p != "")


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs."""
    return F.array_distinct(F.transform(paragraphs(text), lambda p: F.xxhash64(p)))


def in_cells(entries: DataFrame, level: int = 0) -> DataFrame:
    """(row, other, width, table, cell, n, digest, check): every entry once for each table.

    ``entries`` has row, other, width (cells of a table), n and digest. Another ``level`` places
    digests differently.
    """
    return (entries.withColumn("check", F.xxhash64(F.lit(level), "digest"))
            .withColumn("table", F.explode(F.array(*[F.lit(t) for t in range(TABLES)])))
            .withColumn("cell", place(F.col("table"), F.col("check"), F.col("width"))))


def place(table: Column, check: Column, width: Column) -> Column:
    """The cell that a digest with this check has in a table."""
    return F.pmod(F.xxhash64(table, check), width)


def added_up(entries: DataFrame) -> DataFrame:
    """Cells after adding all their entries; those that end up empty are left out."""
    sums = entries.groupBy("row", "other", "width", "table", "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
    return sums.filter("n <> 0 OR digest <> 0 OR check <> 0")


def peeled(cells: DataFrame, table: int, level: int) -> DataFrame:
    """Take every digest that is alone in a cell of ``table`` out of the other tables.

    Each digest has one cell in a table, so none is taken out twice. A recovered digest becomes a
    row of table -1, with itself as its cell.
    """
    alone = (F.col("table") == table) & (F.abs("n") == 1) & (F.xxhash64(F.lit(level), "digest") == F.col("check"))
    entry = lambda t, cell, n: F.struct(t.alias("table"), cell.alias("cell"), n.alias("n"))
    taken = [entry(F.lit(t), place(F.lit(t), F.col("check"), F.col("width")), -F.col("n"))
             for t in range(TABLES) if t != table]
    changes = F.when(alone, F.array(entry(F.lit(-1), F.col("digest"), F.col("n")), *taken)).otherwise(
        F.array(entry(F.col("table"), F.col("cell"), F.col("n"))))
    return added_up(cells.select("row", "other", "width", "digest", "check", F.explode(changes).alias("change"))
                    .select("row", "other", "width", "digest", "check", "change.*"))


def partitioned(rows: DataFrame, n_digests: Column) -> DataFrame:
    """``rows`` in partitions by ``row``, each with a bounded number of digests but for single large rows."""
    total = rows.agg(F.sum(n_digests)).first()[0] or 0
    return rows.repartition(total // DIGESTS_PER_TASK + 1, "row")


def fingerprints(rows: DataFrame) -> DataFrame:
    """(row, other, fingerprint) for each non-empty set in the list ``sets`` of a ``row``; ``other`` is its place.

    A fingerprint is a sketch of fixed size as text, equal for equal sets.
    """
    digests = (partitioned(rows, F.size(F.flatten("sets"))).select("row", F.posexplode("sets").alias("other", "digests"))
               .select("row", "other", F.lit(WIDTH).alias("width"), F.lit(1).alias("n"), F.explode("digests").alias("digest")))
    cell = F.concat(F.col("table") * WIDTH + F.col("cell"), F.lit(":"),
                    F.concat_ws(".", F.hex("n"), F.hex("digest"), F.hex("check")))
    return (added_up(in_cells(digests)).groupBy("row", "other")
            .agg(F.array_join(F.array_sort(F.collect_list(cell)), " ").alias("fingerprint")))


def differing_paragraphs(rows: DataFrame, gather: Callable[[str], Column] = F.collect_list) -> DataFrame:
    """(row, other, differing): the digests that only one of two sets has, gathered by an aggregate function.

    ``rows`` has a unique ``row``, the digest set ``a`` and the list ``others`` of sets to compare
    it with; ``other`` is a place in that list. Every difference is recovered, however large. Sets
    without a difference are left out.
    """
    found, level, failed = [], 0, None
    while True:
        pairs = (partitioned(rows, F.size("a") * F.size("others") + F.size(F.flatten("others")))
                 .select("row", "a", F.posexplode("others").alias("other", "b")))
        if failed is not None:
            pairs = pairs.join(failed, ["row", "other"], "left_semi")
        # Two cells for each digest, and some more for small sets.
        width = (F.floor((F.size("a") + F.size("b")) * 2 / TABLES) + WIDTH) * 2 ** level
        signed = F.array(F.struct(F.lit(1).alias("n"), F.col("a").alias("digests")),
                         F.struct(F.lit(-1).alias("n"), F.col("b").alias("digests")))
        entries = (pairs.select("row", "other", width.alias("width"), F.explode(signed).alias("set"))
                   .select("row", "other", "width", "set.n", F.explode("set.digests").alias("digest")))
        cells = added_up(in_cells(entries, level))
        for step in range(STEPS):
            cells = peeled(cells, step % TABLES, level)
        tried = saved(cells.groupBy("row", "other").agg(gather(F.when(F.col("table") == -1, F.col("digest"))).alias("differing"),
                                                        (F.max("table") >= 0).alias("failed")), "sketches")
        found.append(tried.filter("NOT failed").drop("failed"))
        failed = tried.filter("failed").select("row", "other")
        if failed.isEmpty():
            return functools.reduce(DataFrame.unionByName, found)
        rows = rows.join(failed.select("row").distinct(), "row", "left_semi")
        level += 1


def likeness(n_a: Column, n_b: Column, differing: Column) -> Column:
    """Shared paragraphs over all paragraphs of two versions; 1 when both have none."""
    both = n_a + n_b
    return F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing))


def compare_versions(rows: DataFrame, text: str, others: list[str], printed: list[str]) -> DataFrame:
    """How like the column ``text`` is to each of the columns ``others``, row by row.

    The texts give way to ``fingerprint_<column>`` for each that ``printed`` lists, and ``near_<column>``
    for each of the others; further columns stay. A fingerprint is a sketch of fixed size: two of them give away
    what differs in up to about ten paragraphs, and the likeness of texts that differ in more comes
    from larger sketches. NULL counts as empty. Rows may repeat.
    """
    columns = [text, *others]
    kept = [c for c in rows.columns if c not in columns]
    # Rows get a number of their own, which the saved table keeps.
    versions = saved(rows.select(F.monotonically_increasing_id().alias("row"),
                                 *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(kept)],
                                 F.array(*[paragraph_digests(F.col(c)) for c in columns]).alias("sets")), "versions")
    by_place = lambda table, value: table.groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("other", value))).alias(value))
    compare = versions.select("row", F.col("sets")[0].alias("a"), F.slice("sets", 2, len(others)).alias("others"))
    differing = differing_paragraphs(compare, F.count)
    prints = versions.select("row", F.array(*[F.col("sets")[columns.index(c)] for c in printed]).alias("sets"))
    sized = versions.withColumn("sizes", F.transform("sets", F.size)).drop("sets")
    compared = (sized.join(by_place(differing, "differing"), "row", "left")
                .join(by_place(fingerprints(prints), "fingerprint"), "row", "left"))
    near = lambda i: likeness(F.col("sizes")[0], F.col("sizes")[i + 1], F.coalesce(F.col("differing")[i], F.lit(0)))
    return compared.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(kept)],
                           *[F.coalesce(F.col("fingerprint")[i], F.lit("")).alias(f"fingerprint_{c}") for i, c in enumerate(printed)],
                           *[near(i).alias(f"near_{c}") for i, c in enumerate(others)])
