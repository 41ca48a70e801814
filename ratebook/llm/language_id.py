"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of every labelled text; the driver receives one count per language and
bucket and turns them into a log-probability matrix, which is broadcast. Texts are scored in
batches: each is a sparse row of buckets, whose log-probabilities numpy sums by language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import SLICE_ROWS, slices
from ratebook.sources.scratch import saved

UNDETERMINED = "und"
GRAM = 3
BUCKET_BITS = 15
#: Characters whose n-grams are in memory at once.
BLOCK = 1 << 20
#: Odd multipliers that spread each place of an n-gram over the buckets.
MIX = np.array([2654435761, 2246822519, 3266489917], np.uint32)
#: The bucket of the training rows that count texts, not n-grams.
TEXTS = -1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: One row per language: log-probability of each bucket.
    log_probability: np.ndarray
    log_prior: np.ndarray


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """The bucket of every character n-gram of the lower-cased text, in blocks."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    n = len(codes) - GRAM + 1
    for start in range(0, n, BLOCK):
        size = min(BLOCK, n - start)
        mixed = sum(codes[start + i:start + i + size] * MIX[i] for i in range(GRAM))
        yield ((mixed ^ mixed >> np.uint32(15)) * MIX[0] >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over every row with text and ``lang``; bucket -1 counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            found = [(lang, np.flatnonzero(c), c) for lang, c in counts.items()]
            return pa.RecordBatch.from_arrays([
                pa.array([lang for lang, at, _ in found for _ in at], pa.string()),
                pa.array(np.concatenate([at - 1 for _, at, _ in found] or [[]]).astype(np.int32)),
                pa.array(np.concatenate([c[at] for _, at, c in found] or [[]]).astype(np.int64))],
                names=["lang", "bucket", "n"])

        for batch in slices(batches):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = counts.setdefault(lang, np.zeros(1 + (1 << BUCKET_BITS), np.int64))
                own[0] += 1
                for buckets in gram_buckets(text):
                    own[1:] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            if len(counts) > 64:  # keep the memory of a task bounded
                yield rows()
                counts.clear()
        yield rows()

    return (labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def train(labelled: DataFrame, smoothing: float = 0.1, max_languages: int = 512) -> LanguageModel:
    """Fit the classifier on every row of ``labelled`` that has ``text`` and ``lang``.

    The matrix has ``max_languages`` rows at most, which bounds what the driver gathers and
    broadcasts: of more labels, those with the most texts are learnt. Without labelled rows the
    model knows no language.
    """
    counts = saved(gram_counts(labelled), "language-grams")
    texts = sorted(counts.filter(F.col("bucket") == TEXTS).orderBy(F.desc("n"), "lang").limit(max_languages).collect())
    row = {r.lang: i for i, r in enumerate(texts)}
    matrix = np.full((len(texts), 1 << BUCKET_BITS), smoothing)
    grams = counts.filter((F.col("bucket") != TEXTS) & F.col("lang").isin(list(row))).toArrow().to_pydict() if row else {"lang": [], "bucket": [], "n": []}
    matrix[[row[x] for x in grams["lang"]], grams["bucket"]] += grams["n"]
    prior = np.array([r.n for r in texts], float)
    return LanguageModel(list(row), np.log(matrix / matrix.sum(1, keepdims=True)), np.log(prior / prior.sum()))


def score_texts(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """The most probable language of each text and its posterior probability."""
    found = [(UNDETERMINED, 0.0)] * len(texts)
    known = [i for i, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))]
    totals = np.tile(model.log_prior, (len(texts), 1))
    rows: list[int] = []
    parts: list[np.ndarray] = []

    def add() -> None:
        buckets = np.concatenate(parts)
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        for k, weights in enumerate(model.log_probability):
            np.add.at(totals[:, k], rows, np.add.reduceat(weights[buckets], starts))
        rows.clear()
        parts.clear()

    for i in known:
        for buckets in gram_buckets(texts[i]):
            rows.append(i)
            parts.append(buckets)
            if sum(map(len, parts[-64:])) > BLOCK or len(parts) >= 64:
                add()
    if parts:
        add()
    for i in known:
        best = int(totals[i].argmax())
        found[i] = model.languages[best], float(1 / np.exp(totals[i] - totals[i, best]).sum())
    return found


def with_language(documents: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """``documents`` with the column ``into``: struct of ``lang`` and ``score``.

    Only ``text`` decides. ``score`` is the posterior probability from 0 to 1. A text that is NULL
    or has no letter is ``und`` with score 0, as is every text when the model knows no language.
    Ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        scored = []
        for start in range(0, len(texts), SLICE_ROWS):
            scored += score_texts(texts.slice(start, SLICE_ROWS).to_pylist(), shared.value)
        return pa.StructArray.from_arrays([pa.array([s[0] for s in scored], pa.string()),
                                           pa.array([s[1] for s in scored], pa.float64())], ["lang", "score"])

    # Declared non-deterministic so that a filter on the result doesn't score every text twice.
    udf = F.arrow_udf(identify, "lang string, score double").asNondeterministic()
    return documents.withColumn(into, udf("text"))


def keep_identified(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Rows of ``documents`` in a language that its own labelled rows teach.

    Rejected are texts without letters and those whose best language is less probable than
    ``min_score``.
    """
    scored = with_language(documents, train(documents), into="_language")
    return scored.filter((F.col("_language.lang") != UNDETERMINED)
                         & (F.col("_language.score") >= min_score)).drop("_language")
