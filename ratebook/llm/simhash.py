"""Near-duplicate groups: SimHash fingerprints, compared through BK-trees.

Two documents are linked when their 64-bit fingerprints differ in few bits; a group is all
that links reach. Equal fingerprints are merged first, so copies cost nothing more. Fingerprints
within the distance agree on at least two of ``distance + 2`` bit blocks; each pair of blocks is
a route, and only fingerprints that agree on it meet in a BK-tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import connected_components, slices, spread_join, text_key
from ratebook.sources.scratch import saved

SEED = 42
BITS = 64
#: Shingles hashed at once, which bounds the memory a very long text takes.
BLOCK = 1 << 16
#: The bits of each byte value, highest first, one byte each.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text; 0 when it is NULL or has no word.

    A-Z are lower-cased and words end at ASCII white space. A bit is set when over half of the
    shingles' XXH64 hashes have it. A text with fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        block = words[start:min(start + BLOCK, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
        rows = BYTE_BITS[np.frombuffer(digests, np.uint8).reshape(-1, 8)]
        for i in range(0, len(rows), 255):  # a byte holds counts up to 255
            counts += rows[i:i + 255].sum(0).view(np.uint8)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, fingerprint) for every row of ``documents``."""
    rows = documents.select("doc_id", text_key().alias("text_key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(values, pa.int64())],
                names=["doc_id", "text_key", "fingerprint"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, text_key long, fingerprint long")


class BKTree:
    """Fingerprints as a tree whose edges carry the Hamming distance of child and parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at = 0
        self.values.append(value)
        self.children.append({})
        while len(self.values) > 1:
            edges = self.children[at]
            distance = (self.values[at] ^ value).bit_count()
            if distance not in edges:
                edges[distance] = len(self.values) - 1
                return
            at = edges[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """Every stored value at most ``radius`` bits away, by edges that can lead to one."""
        found, todo = [], [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(self.values[at])
            edges = self.children[at]
            todo += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
        return found


def tree_links(rows: Iterator[tuple[tuple, int, bool]], radius: int) -> Iterator[tuple[int, int]]:
    """Links within each run of ``rows`` (run key, fingerprint, whether it belongs in the tree).

    Rows of a run are adjacent, those for the tree first. Of the links in a run only those that
    join two parts are returned: they connect the same fingerprints and number fewer than them.
    """
    run, tree, parent, alone = None, BKTree(), {}, True

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for key, value, in_tree in rows:
        if key != run:
            run, tree, parent, alone = key, BKTree(), {}, key[-1] == key[-2]
        parent.setdefault(value, value)
        if alone or not in_tree:
            for other in tree.within(value, radius):
                if (a := root(value)) != (b := root(other)):
                    parent[a] = b
                    yield value, other
        if in_tree:
            tree.add(value)


def similar_fingerprints(distinct: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``max_distance`` bits.

    Fingerprints that agree on a route form its shard. A shard of over ``shard_size`` is split;
    then every part's tree is searched by the members of every other part as well.
    """
    cuts = [BITS * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [((1 << cuts[i + 1]) - (1 << cuts[i])) for i in range(max_distance + 2)]
    masks = [np.uint64(a | b).astype(np.int64).item() for a, b in combinations(blocks, 2)]
    members = distinct.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("route", "bits"))
    sizes = members.groupBy("route", "bits").agg(F.count("*").alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / shard_size).cast("int")
    shards = (members.join(sizes, ["route", "bits"])
              .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("route", "bits", F.least("part", "other").alias("tree_part"),
                      F.greatest("part", "other").alias("query_part"), "fingerprint", "part"))
    run = ["route", "bits", "tree_part", "query_part"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in slices(batches):
                for *key, value, part in zip(*(c.to_pylist() for c in batch.columns)):
                    yield tuple(key), value & (1 << BITS) - 1, part == key[2]

        found = np.array(list(tree_links(rows(), max_distance)), np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return (shards.repartition(*run).sortWithinPartitions(*run, (F.col("part") == F.col("tree_part")).desc())
            .mapInArrow(search, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                          shard_size: int = 4096) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest doc_id that links reach from the row, its own included;
    it is NULL where no reached row has an id. NULL and wordless texts have fingerprint 0 and
    are linked like any other. Repeated rows are returned as often as they come.
    """
    prints = saved(fingerprints(documents, shingle_words), "simhash")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    links = similar_fingerprints(distinct, max_distance, shard_size)
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), "root")
    rooted = (distinct.join(roots, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return spread_join(prints, saved(spread_join(rooted, groups, "root")
                                     .select("fingerprint", "component_id"), "simhash"), "fingerprint")


def keep_one_per_group(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that of the smallest doc_id.

    Rows without an id give way to rows with one. Of repeated rows one stays.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    # A group without any id is known by its fingerprint.
    group = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    kept = (groups.groupBy("component_id", group.alias("group")).agg(first.alias("first"))
            .select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
