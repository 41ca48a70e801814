"""Hash trees against a plain version, with blocks small enough to need several climbs."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ratebook.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top of a list of nodes and the siblings of each, lowest first."""
    paths, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for leaf in own[i]:
                    paths[leaf].append("".join(nodes[j] for j in run if j != i))
        own = [[leaf for i in run for leaf in own[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [10, 2])
def test_proofs_equal_those_of_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    r = random.Random(1)
    rows = [(part, None if i % 9 == 4 else i // 2, digest(f"{part}{i // 2}"), "clash")
            for part, n in ((None, 1), ("", 2), ("b", 37), ("é", 5), ("a", 16)) for i in range(n)]
    r.shuffle(rows)
    frame = spark.createDataFrame(rows, "part string, key long, leaf string, n string")
    got = merkle.manifest(frame).withColumns({"from_leaf": merkle.root_from(F.col("leaf")), "from_other": merkle.root_from(F.lit("x"))}).collect()
    assert len(got) == len(rows)
    parts = sorted({row[0] for row in rows}, key=lambda p: (p is not None, (p or "").encode()))
    trees = {}
    for part in parts:
        leaves = sorted(((row[1] is not None, row[1] or 0, row[2]) for row in rows if row[0] == part))
        trees[part] = climb([leaf for *_, leaf in leaves]), [leaf for *_, leaf in leaves]
    root, upper = climb([trees[part][0][0] for part in parts])
    for row in got:
        (subroot, paths), leaves = trees[row.part]
        assert (row.subroot, row.root, row.part_siblings) == (subroot, root, upper[parts.index(row.part)])
        assert leaves[row.place] == row.leaf and row.siblings == paths[row.place]
        assert row.from_leaf == root != row.from_other
    assert merkle.manifest(frame.limit(0)).count() == 0


def test_digest_frames_its_values(spark):
    row = spark.createDataFrame([(12, None, "é:", "")], "a long, b string, c string, d string").select(
        merkle.digest_of(*map(F.col, "abcd"))).first()
    assert row[0] == digest("2:12", "-", "3:é:", "0:")
