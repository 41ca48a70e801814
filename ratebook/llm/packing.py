"""Packing documents into training sequences with few gaps.

Pieces are dealt to parts of bounded size. Each part packs its own by best-fit decreasing and
compares the number of sequences with a lower bound from dual-feasible functions. Parts that meet
the bound are done; the others are pooled, exchange their pieces and pack again.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm import tokens
from ratebook.llm.common import slices
from ratebook.sources.scratch import saved

#: The token that ends each document.
SEPARATOR = (0).to_bytes(4, "little")
#: Parts that are pooled for another round.
POOLED = 4


def pieces(documents: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document, and its ``ids`` if wanted.

    A document is the ids of its whole text, NULL being empty, and a separator. One that is longer
    than ``capacity`` is cut into pieces of that length; only the first may be shorter. Repeated
    rows give their pieces again.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokens.read_definition(tokenizer))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shared.value)
        for batch in slices(batches):
            rows, found, ids = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                data = encoder.ids(text or "") + SEPARATOR
                ends = range((len(data) // 4 - 1) % capacity + 1, len(data) // 4 + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    own = data[4 * start:4 * end]
                    rows.append(row)
                    found.append((piece, start, end - start, zlib.crc32(own)))
                    if with_ids:
                        ids.append(np.frombuffer(own, "<i4"))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])] + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names=names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by the room they have
    some = 0  # bit r is set when room[r] has any
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = some >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            at = room[r].pop()
            if not room[r]:
                some ^= 1 << r
        else:
            r, at, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = at, capacity - r
        if r > n:
            room[r - n].append(at)
            some |= 1 << (r - n)
    return sequence, offset


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that ``lengths`` need, from two families of dual-feasible functions.

    Such a function never makes pieces that fit together too long to fit, so the sum of its values
    over the capacity is a bound as well.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    many, total = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * size))
    small = np.arange(capacity // 2 + 1)  # drop pieces under it, fill up those that only fit with them
    large = capacity - small
    best = int((-(-(capacity * (many[-1] - many[large + 1]) + total[large + 1] - total[small]) // capacity)).max())
    for k in range(1, 33):  # round to multiples of capacity / k
        even = (k + 1) * size % capacity == 0
        best = max(best, -(-int((count * np.where(even, k * size, (k + 1) * size // capacity * capacity)).sum())
                           // (k * capacity)))
    return best


def packed_part(rows: pa.Table, capacity: int, turn: int) -> pa.Table:
    """Pack one part anew, unless its present sequences are as few."""
    lengths = rows["length"].to_numpy()
    bound = least_sequences(lengths, capacity)
    old = rows["sequence_id"].to_numpy()
    new, offset = best_fit(lengths, capacity)
    used = int(new.max()) + 1
    part = rows["part"][0].as_py()
    if turn and len(np.unique(old)) <= used:
        used, sequence, offset = len(np.unique(old)), old, rows["offset"].to_numpy()
    else:
        sequence = (turn << 60) + (part << 24) + new
    for name, values in (("sequence_id", sequence), ("offset", offset),
                         ("gap", np.full(len(lengths), used - bound))):
        rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values.astype(np.int64)))
    return rows


def pack(cut: DataFrame, capacity: int, part_size: int = 4096, rounds: int = 3) -> DataFrame:
    """``cut`` with the ``sequence_id`` and ``offset`` of each piece.

    ``cut`` needs ``length``, at most ``capacity``; its other columns are kept, and only lengths go
    through the packing. A sequence is filled from offset 0 without gaps. ``part_size`` bounds what a
    task holds. Parts that still miss their bound after ``rounds`` keep their sequences: all pieces are
    placed, in slightly more sequences than the bound asks for.
    """
    def parts(rows: DataFrame, turn: int) -> DataFrame:
        return rows.groupBy("part").applyInArrow(lambda t: packed_part(t, capacity, turn), rows.schema)

    # The saved numbers tell pieces apart even where documents repeat.
    cut = saved(cut.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    n = max(1, -(-cut.count() // part_size))
    zero = F.lit(0).cast("long")
    dealt = cut.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(n)).alias("part"),
                       zero.alias("sequence_id"), zero.alias("offset"), zero.alias("gap"))
    packed = saved(parts(dealt, 0), "packed")
    done = []
    for turn in range(1, rounds):
        uncertain = packed.filter("gap > 0")
        n = uncertain.select("part").distinct().count()
        if n < 2:  # no other part to exchange with
            break
        done.append(packed.filter("gap = 0"))
        pooled = uncertain.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(-(-n // POOLED))))
        packed = saved(parts(pooled, turn), "packed")
    places = functools.reduce(DataFrame.unionByName, done, packed).select("_row", "sequence_id", "offset")
    return cut.join(places, "_row").drop("_row")
