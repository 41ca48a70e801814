"""The audit against filters that are really run in every order."""

import random
import re
from itertools import permutations

from ratebook.llm import filter_audit


def run_all(documents, labels):
    """{(part, order, step): counts}, by running the filters one after another."""
    first = {}
    for i, (doc, text, _) in enumerate(documents):
        key = (doc is None, doc or 0, i)
        first[text or ""] = min(first.get(text or "", key), key)
    rows = []
    for i, (doc, text, lang) in enumerate(documents):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed = {f for f, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search("[#$%&*|]", text)), first[text] != (doc is None, doc or 0, i))) if fails}
        rows.append((lang or "", failed, *labels.get(doc, (0, 0))))
    found = {}
    for part in {r[0] for r in rows}:
        own, removed_by = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out = [r for r in left if f in r[1]]
                removed_by[f] += len(out)
                left = [r for r in left if f not in r[1]]
                found[part, "".join(order), step] = [
                    len(left), len(out), sum(f in r[1] for r in own) - len(out), sum(r[1] == {f} for r in own),
                    sum(r[2] == 1 for r in out), sum(r[3] == 1 for r in out)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return found


def test_every_step_of_every_order(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(2000)]

    def text():
        own = r.sample(words, 210) if r.random() < .6 else r.choices(words[:60], k=r.choice([0, 20, 300]))
        own = [w.upper() if r.random() < .1 else w for w in own] if r.random() < .3 else own
        return r.choice(" \n\t").join(own + ["50%"] * (r.random() < .3))
    texts = [text() for _ in range(60)] + [None, "", " "]
    documents = [(i, r.choice(texts), r.choice(["en", "de", None])) for i in range(300)] + [(None, texts[0], "en"), (7000, "x" * 300_000, "de")]
    labels = {i: (r.randrange(2), r.randrange(2)) for i in range(0, 300, 3)}
    frame = spark.createDataFrame(documents, "doc_id long, text string, lang string")
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failure_counts(frame, table)).collect()
    assert {(x.part, x.filter_order, x.step): list(x[3:]) for x in got} == run_all(documents, labels)
    assert len(got) == 3 * 120 * 5
    assert filter_audit.audit(filter_audit.failure_counts(frame.limit(0), table)).count() == 0


def test_a_repeated_row_is_a_copy(spark):
    frame = spark.createDataFrame([(1, "a", "en")] * 3, "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r.failed & 16: r.documents for r in filter_audit.failure_counts(frame, none).collect()}
    assert got == {0: 1, 16: 2}
