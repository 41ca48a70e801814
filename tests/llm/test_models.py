"""Fluency scores and paragraph sketches on hand-made texts, odd ones included."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ratebook.llm import fingerprints, lm_scoring

SCHEMA = "doc_id long, text string, n_tokens string, pair string"
LINES = ["the dog saw a cat", "a cat saw the dog", "the cat and a dog ran", "a dog ran"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


def test_ordered_text_is_more_likely_than_shuffled_text(spark):
    r = random.Random(1)
    texts = [" ".join(r.choices(LINES, k=30)) for _ in range(60)]
    scorer = lm_scoring.train(frame(spark, texts), passes=10)
    shuffled = [" ".join(r.sample(t.split(), len(t.split()))) for t in texts]
    odd = [None, "", " \n", "unseen", "the " * 50_000]
    got = lm_scoring.with_pseudo_likelihood(frame(spark, texts + shuffled + odd), scorer).orderBy("doc_id").collect()
    scores = [row.fluency.per_token for row in got]
    assert min(scores[:60]) > max(scores[60:120])
    assert scores[120:123] == [None] * 3 and got[120].fluency.log_likelihood == 0
    assert got[123].fluency.n_tokens == 1 and got[124].fluency.n_tokens == 50_000
    empty = frame(spark, texts).limit(0)
    assert lm_scoring.with_pseudo_likelihood(empty, lm_scoring.train(empty)).count() == 0


def test_nonsense_with_the_same_endings_is_less_likely(spark):
    r = random.Random(3)
    # Made-up words, far more than a short list of frequent ones holds.
    nouns = ["".join(r.choices("bcdfglmnprst", k=5)) + "ing" for _ in range(400)]
    phrases = [" ".join(r.choices(nouns, k=4)) for _ in range(300)]
    texts = [" ".join(r.choices(phrases, k=20)) for _ in range(200)]
    nonsense = [" ".join("zq" + w[::-1][3:] + "ing" for w in t.split()) for t in texts[:20]]
    mixed = [" ".join(r.sample(t.split(), len(t.split()))) for t in texts[:20]]
    scorer = lm_scoring.train(frame(spark, texts), passes=30)
    got = lm_scoring.with_pseudo_likelihood(frame(spark, texts[:20] + mixed + nonsense + texts[:1]), scorer)
    scores = [row.fluency.per_token for row in got.orderBy("doc_id").collect()]
    assert min(scores[:20]) > max(scores[20:40]) and min(scores[20:40]) > max(scores[40:60])
    assert abs(scores[60] - scores[0]) < 1e-6


def test_scores_are_chances_given_both_sides(spark):
    texts = ["a b a b c", "b a c", "a b", "c c a é"]
    scorer = lm_scoring.train(frame(spark, texts), passes=3)
    net, words = scorer.network, [lm_scoring.word_numbers(t) for t in texts]
    slot = lambda own, i, place: int(own[i]) // (lm_scoring.VOCABULARY // (lm_scoring.SLOTS - 1)) if 0 <= i < len(own) else lm_scoring.SLOTS - 1
    counts = Counter(int(w) for own in words for w in own)

    def chance(own, i):
        hidden = np.tanh(sum(net.inputs[n * lm_scoring.SLOTS + slot(own, i + p, p)].astype(float) for n, p in enumerate((-2, -1, 1, 2))))
        odds = np.exp(hidden @ net.outputs + net.bias)
        own_class = int(own[i]) % lm_scoring.CLASSES
        members = sum(n for w, n in counts.items() if w % lm_scoring.CLASSES == own_class) + lm_scoring.VOCABULARY / lm_scoring.CLASSES / 2
        return odds[own_class] / odds.sum() * (counts[int(own[i])] + 0.5) / members

    got = lm_scoring.with_pseudo_likelihood(frame(spark, texts), scorer).orderBy("doc_id").collect()
    for row, own in zip(got, words):
        assert abs(row.fluency.log_likelihood - sum(math.log(chance(own, i)) for i in range(len(own)))) < 1e-3


def test_every_differing_paragraph_is_recovered(spark):
    r = random.Random(2)
    many = "\n".join(f"line {r.random()}" for _ in range(900))
    pairs = [("a\nb\nc", "a\nb\nd"), ("a\na\nb", "b\n\na"), (None, "x"), ("", None), (many, many[:9000] + "\nnew"),
             (many, "\n".join(f"other {r.random()}" for _ in range(700)))]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "pair long, x string, y string")
    digest = lambda column: fingerprints.paragraph_digests(F.col(column))
    sets = table.select(F.col("pair").alias("row"), digest("x").alias("a"), F.array(digest("y"), digest("x")).alias("others"))
    expected = {(row.row, 0, d) for row in sets.collect() for d in set(row.a) ^ set(row.others[0])}
    got = [(row.row, row.other, d) for row in fingerprints.differing_paragraphs(sets).collect() for d in row.differing]
    assert len(got) == len(set(got)) and set(got) == expected
    assert fingerprints.differing_paragraphs(sets.limit(0)).count() == 0
    printed = {(row.row, row.other): row.fingerprint for row in fingerprints.fingerprints(sets.select("row", F.col("others").alias("sets"))).collect()}
    assert [printed.get((i, 0)) == printed.get((i, 1)) for i in range(len(pairs))] == [False, True, False, True, False, False]
