"""Fluency scores by masked pseudo-likelihood: how well each word fits between its neighbours.

A small network sees the two words before and the two words after a masked one and predicts its class;
counts of the whole corpus tell how likely the word is within its class. The sum of the logarithms over
all words of a text is its score. Words are hashed into a large fixed vocabulary, so that each has a
count of its own but for rare collisions, and 1 in 64 of them makes a class.

Training is shared out: in every round each task starts from the same network, learns from its own
documents in numpy, and the networks are averaged. Together the rounds read every document once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import SLICE_ROWS, slices, text_key

VOCABULARY, CLASSES, WIDTH = 1 << 20, 64, 16
#: Where neighbours stand, and rows of the network's input table for each place; the last is the text's edge.
PLACES, SLOTS = (-2, -1, 1, 2), (1 << 13) + 1
#: Words a worker remembers, words of a training step, and words scored at once.
REMEMBERED, STEP, BLOCK = 1 << 17, 1 << 10, 1 << 13
RATE, BIAS_RATE = 0.05, 0.5
#: Weights that travel in one row when networks are averaged.
PIECE = 1 << 12


class Words(dict):
    """Word to its number in the vocabulary."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) % VOCABULARY
        return number


WORDS = Words()


def word_numbers(text: str | None) -> np.ndarray:
    return np.array(list(map(WORDS.__getitem__, (text or "").lower().split())), np.int32)


def neighbours(numbers: np.ndarray) -> np.ndarray:
    """The input rows of each word's neighbours; the word itself is masked."""
    reach = max(PLACES)
    padded = np.full(len(numbers) + 2 * reach, SLOTS - 1, np.int32)
    padded[reach:reach + len(numbers)] = numbers // (VOCABULARY // (SLOTS - 1))
    return np.stack([padded[reach + at:reach + at + len(numbers)] + i * SLOTS for i, at in enumerate(PLACES)], 1)


@dataclass
class Network:
    inputs: np.ndarray    # one row per place and slot
    outputs: np.ndarray   # WIDTH x CLASSES
    bias: np.ndarray

    @classmethod
    def new(cls) -> "Network":
        r = np.random.default_rng(0)
        return cls(r.normal(0, 0.1, (len(PLACES) * SLOTS, WIDTH)).astype(np.float32),
                   r.normal(0, 0.3, (WIDTH, CLASSES)).astype(np.float32), np.zeros(CLASSES, np.float32))

    def predict(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the log-probability of every class, for each row of ``neighbours``."""
        hidden = np.tanh(self.inputs[near].sum(1))
        scores = hidden @ self.outputs + self.bias
        scores -= scores.max(1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def learn(self, near: np.ndarray, classes: np.ndarray) -> None:
        """One step of gradient ascent on the log-probability of ``classes``."""
        hidden, scores = self.predict(near)
        error = -np.exp(scores)
        error[np.arange(len(classes)), classes] += 1
        back = RATE * (error @ self.outputs.T) * (1 - hidden * hidden)
        self.outputs += RATE * (hidden.T @ error) / np.sqrt(len(classes))
        self.bias += BIAS_RATE * error.mean(0)
        cells = near.astype(np.int64)[:, :, None] * WIDTH + np.arange(WIDTH)
        np.add.at(self.inputs.reshape(-1), cells.ravel(), np.repeat(back[:, None], len(PLACES), 1).ravel())

    def weights(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.outputs.ravel(), self.bias])

    @classmethod
    def of(cls, weights: np.ndarray) -> "Network":
        a, b = len(PLACES) * SLOTS * WIDTH, WIDTH * CLASSES
        return cls(weights[:a].reshape(-1, WIDTH), weights[a:a + b].reshape(WIDTH, CLASSES), weights[a + b:])


@dataclass(frozen=True)
class Scorer:
    network: Network
    #: Log-probability of each word within its class.
    in_class: np.ndarray


def word_counts(documents: DataFrame) -> np.ndarray:
    """How often each word of the vocabulary occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(VOCABULARY, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                np.add.at(found, word_numbers(text), 1)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(found[used])], names=["word", "n"])

    # As many rows as the vocabulary has reach the driver at most.
    table = documents.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(VOCABULARY, np.int64)
    counts[table["word"].to_numpy()] = table["n"].to_numpy()
    return counts


def trained(documents: DataFrame, start: Network, passes: int) -> Network:
    """``start`` after every task has learnt from its documents, averaged by the words they hold."""
    shared = documents.sparkSession.sparkContext.broadcast(start.weights())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network.of(shared.value.copy()), 0
        for batch in slices(batches):
            texts = [n for n in map(word_numbers, batch.column("text").to_pylist()) if len(n)]
            if texts:
                near, classes = np.concatenate([neighbours(n) for n in texts]), np.concatenate(texts) % CLASSES
                seen += len(classes)
                for _ in range(passes):
                    for at in range(0, len(classes), STEP):
                        network.learn(near[at:at + STEP], classes[at:at + STEP])
        if seen:
            weights = network.weights()
            pieces = [weights[at:at + PIECE] for at in range(0, len(weights), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([seen] * len(pieces), pa.int64()),
                                              pa.array(pieces, pa.list_(pa.float32()))], names=["piece", "words", "weights"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for piece, words, weights in zip(batch["piece"].to_pylist(), batch["words"].to_pylist(), batch["weights"]):
                own = sums.setdefault(piece, [0, 0.0])
                own[0] += words
                own[1] = own[1] + words * weights.values.to_numpy().astype(np.float64)
        yield pa.RecordBatch.from_arrays([
            pa.array(list(sums), pa.int32()), pa.array([n for n, _ in sums.values()], pa.int64()),
            pa.array([(total / n).astype(np.float32) for n, total in sums.values()], pa.list_(pa.float32()))], names=["piece", "words", "weights"])

    schema = "piece int, words long, weights array<float>"
    averaged = (documents.select("text").mapInArrow(learn, schema).repartition("piece").mapInArrow(add_up, schema)
                .orderBy("piece").toArrow())
    return Network.of(averaged["weights"].combine_chunks().flatten().to_numpy().copy()) if len(averaged) else start


def train(documents: DataFrame, rounds: int = 2, passes: int = 1) -> Scorer:
    """Learn from every text of ``documents``.

    Each of ``rounds`` learns from its share of the texts, ``passes`` times; small corpora need more
    passes. Without words the model knows nothing, and all words are equally likely.
    """
    counts = word_counts(documents) + 0.5
    by_class = counts.reshape(-1, CLASSES)
    network = Network.new()
    for turn in range(rounds):
        network = trained(documents.filter(F.pmod(text_key(), F.lit(rounds)) == turn), network, passes)
    return Scorer(network, np.log(by_class / by_class.sum(0)).ravel().astype(np.float32))


def log_likelihood(text: str | None, scorer: Scorer) -> tuple[int, float]:
    """The number of words and the sum of their log-probabilities, each given both sides at once."""
    numbers = word_numbers(text)
    total, near = 0.0, neighbours(numbers)
    for at in range(0, len(numbers), BLOCK):
        own = numbers[at:at + BLOCK]
        _, scores = scorer.network.predict(near[at:at + BLOCK])
        total += float(scores[np.arange(len(own)), own % CLASSES].sum(dtype=float) + scorer.in_class[own].sum(dtype=float))
    return len(numbers), total


def with_pseudo_likelihood(documents: DataFrame, scorer: Scorer, into: str = "fluency") -> DataFrame:
    """``documents`` with the struct ``into``: n_tokens, log_likelihood (a sum) and per_token (its mean).

    NULL and wordless texts have no tokens, a sum of 0 and a NULL mean. Other columns and repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    def score(texts: pa.Array) -> pa.Array:
        found = [log_likelihood(text, shared.value) for start in range(0, len(texts), SLICE_ROWS)
                 for text in texts.slice(start, SLICE_ROWS).to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64()),
             pa.array([s / n if n else None for n, s in found], pa.float64())], ["n_tokens", "log_likelihood", "per_token"])

    udf = F.arrow_udf(score, "n_tokens long, log_likelihood double, per_token double").asNondeterministic()
    return documents.withColumn(into, udf("text"))
