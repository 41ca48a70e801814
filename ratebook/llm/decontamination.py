"""Benchmark decontamination by templates, which also catches re-parameterised questions.

Numbers, names and units become typed placeholders. Windows of the resulting template tokens are
joined by hash with those of the benchmark; the words under them show whether each value of the
item was replaced by one value throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import slices, text_key
from ratebook.sources.scratch import saved

CORE = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)
DIGIT = re.compile(r"\d")
SENTENCE_END = re.compile(r"[.!?]")
#: Words that are a unit when they follow a number.
UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters
g kg mg gram grams ounce ounces pound pounds ton tons tonne tonnes l ml litre litres liter liters
s ms second seconds minute minutes hour hours day days week weeks month months year years
dollar dollars cent cents euro euros percent degree degrees km/h mph kb mb gb""".split())
LITERAL, NUMBER, UNIT, CAPITALISED = range(4)
#: Template tokens of the placeholders; literal tokens have their four low bits clear.
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = np.uint64(1), np.uint64(2), np.uint64(3)
#: Literal tokens a window needs to say anything about its source.
MIN_LITERALS = 2
#: Words a worker remembers.
REMEMBERED = 1 << 19
MULTIPLIER = 0x9E3779B97F4A7C15


class WordCodes(dict):
    """Word to 64-bit code: hash of its lower-cased core, kind in bits 1-2, sentence end in bit 0."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        core = CORE.search(word)
        if not core:
            code = int(bool(SENTENCE_END.search(word)))
        else:
            text = core[0].lower()
            kind = (NUMBER if DIGIT.search(text) else UNIT if text in UNITS
                    else CAPITALISED if core[0].istitle() else LITERAL)
            code = (xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) | 16) & ~15
            code |= kind << 1 | bool(SENTENCE_END.search(word, core.end()))
        self[word] = code
        return code


CODES = WordCodes()


def template_windows(text: str, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Window hashes, their positions, and the literal token of every position of ``text``.

    Three templates are given: one with number and unit placeholders, one that has placeholders
    for capitalised words inside a sentence too, and one for all capitalised words, since a
    sentence may begin with a name. The last two have only the windows that differ from the
    template before.
    """
    codes = np.array(list(map(CODES.__getitem__, text.split())), np.uint64)
    opens = np.ones(len(codes), bool)
    opens[1:] = codes[:-1] & np.uint64(1)
    worded = codes >= 16
    codes, opens = codes[worded], opens[worded]
    n = len(codes) - size + 1
    if n < 1:
        return
    kinds, literals = codes >> np.uint64(1) & np.uint64(3), codes & ~np.uint64(15)
    number = kinds == NUMBER
    unit = kinds == UNIT
    unit[1:] &= number[:-1]
    unit[0] = False
    capitalised = kinds == CAPITALISED
    template = np.where(number, NUMBER_SLOT, np.where(unit, UNIT_SLOT, literals))

    def hashed(tokens: np.ndarray, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total, worded = np.zeros(n, np.uint64), np.zeros(n, np.int8)
        for i in range(size):
            total = (total ^ tokens[i:i + n]) * np.uint64(MULTIPLIER)
            total ^= total >> np.uint64(29)
            worded += tokens[i:i + n] >= 16
        keep = worded >= min(MIN_LITERALS, size)
        at = np.flatnonzero(keep if wanted is None else keep & wanted)
        return total[at], at, literals

    yield hashed(template, None)
    for added, names in ((capitalised & ~opens, capitalised & ~opens), (capitalised & opens, capitalised)):
        if added.any():
            named = np.convolve(added, np.ones(size, int))[size - 1:size - 1 + n] > 0
            yield hashed(np.where(names, NAME_SLOT, template), named)


def window_rows(texts: DataFrame, size: int, listed: np.ndarray | None = None) -> DataFrame:
    """(id, text_key, template, position, words) of each window of ``texts`` (id, text_key, text).

    With ``listed``, a bitmap of window hashes, only windows in it are returned, and a few others.
    """
    shared = texts.sparkSession.sparkContext.broadcast(listed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, hashes, places, words = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for found, at, literals in template_windows(text or "", size):
                    if shared.value is not None:
                        hit = shared.value[found >> np.uint64(46)] >> (found & np.uint64(63)) & np.uint64(1) > 0
                        found, at = found[hit], at[hit]
                    if len(at):
                        rows.append(np.full(len(at), row))
                        hashes.append(found)
                        places.append(at)
                        words.append(literals[at[:, None] + np.arange(size)].ravel())
            if rows:
                at = np.concatenate(rows)
                offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * size)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(at)), batch.column("text_key").take(pa.array(at)),
                    pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places)),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(words).view(np.int64)))],
                    names=["id", "text_key", "template", "position", "words"])
        CODES.clear()  # later stages run in the same worker

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, text_key long, template long, position long, words array<long>")


def window_bitmap(windows: DataFrame) -> np.ndarray:
    """A bitmap of the ``template`` hashes, 2 MB at any number of windows."""
    words = (windows.groupBy(F.expr("shiftrightunsigned(template, 46)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(template & 63 AS int)))").alias("bits")).toArrow())
    bitmap = np.zeros(1 << 18, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def leaked_items(documents: DataFrame, benchmark: DataFrame, size: int = 5,
                 min_share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats.

    Returns doc_id, text_key, item_id, ``share`` of the item's windows that the document has, and
    ``reworded``: whether values differ. An item is repeated when the share is ``min_share`` or
    more. Windows count where item and document line up and each word of the item stands for one
    word of the document; windows that match word for word always count. Case and punctuation don't matter. NULL or empty texts
    and items of under ``size`` words match nothing; repeated rows give one pair.
    """
    items = benchmark.select(F.col("item_id").alias("id"), text_key().alias("text_key"), "text").distinct()
    listed = saved(window_rows(items, size), "benchmark-windows")
    texts = documents.select(F.col("doc_id").alias("id"), text_key().alias("text_key"), "text")
    hits = window_rows(texts, size, window_bitmap(listed))
    item = listed.select(F.col("id").alias("item_id"), F.col("text_key").alias("item_key"), "template",
                         F.col("position").alias("item_position"), F.col("words").alias("item_words"))
    pairs = F.arrays_zip(F.col("item_words").alias("a"), F.col("words").alias("b"))
    aligned = (hits.join(item, "template")
               .groupBy("id", "text_key", "item_id", "item_key",
                        (F.col("position") - F.col("item_position")).alias("shift"))
               .agg(F.collect_set("item_position").alias("positions"),
                    F.collect_set(F.when(F.col("item_words") == F.col("words"), F.col("item_position"))).alias("verbatim"),
                    F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.a"))
    sizes = item.groupBy("item_id", "item_key").agg(F.count_distinct("item_position").alias("windows"))
    counted = F.when(consistent, F.col("positions")).otherwise(F.col("verbatim"))
    matched = (aligned
               .select("id", "text_key", "item_id", "item_key", F.explode(counted).alias("position"),
                       F.exists("pairs", lambda p: p.a != p.b).alias("reworded"))
               .groupBy("id", "text_key", "item_id", "item_key")
               .agg(F.count_distinct("position").alias("found"), F.min("reworded").alias("reworded")))
    same_item = (matched.item_id.eqNullSafe(sizes.item_id)) & (matched.item_key == sizes.item_key)
    return (matched.join(sizes, same_item)
            .select(F.col("id").alias("doc_id"), "text_key", matched.item_id,
                    (F.col("found") / F.col("windows")).alias("share"), "reworded")
            .filter(F.col("share") >= min_share))


def keep_uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``documents`` that repeat no item of ``benchmark``."""
    leaks = leaked_items(documents, benchmark).select(F.col("doc_id").alias("_id"),
                                                      F.col("text_key").alias("_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))
    return documents.join(leaks, same, "left_anti")
