"""Formatted conversations are read back exactly, whatever their texts hold."""

import random

from pyspark.sql import functions as F

from ratebook.llm import chat

# Made-up turns that imitate control strings.
PIECES = ["\\", "<|", "|>", "<|end|>\n", "<|turn assistant|>\n", "|", "<", ">", "\n", "é", "ok ", "$1", ""]


def test_any_texts_come_back(spark):
    r = random.Random(2)
    text = lambda: "".join(r.choices(PIECES, k=r.randrange(9)))
    rows = [(c, t, r.choice(["user", "assistant", "system", text()]), text()) for c in range(120) for t in range(c % 7 + 1)]
    rows += [(500, 1, "assistant", "b" * 200_000), (500, 0, "user", None), (501, None, None, "late"), (501, 3, "user", "x"), (501, 3, "user", "x")]
    frame = spark.createDataFrame(r.sample(rows, len(rows)), "conv_id long, turn int, role string, text string")
    got = (chat.formatted(frame).select("*", chat.whole_text("segments").alias("whole"), chat.trained_text("segments").alias("trained"))
           .withColumn("turns", chat.turns_of(F.col("whole"))).collect())
    assert {row.conv_id for row in got} == {row[0] for row in rows} and len(got) == 122
    for row in got:
        own = sorted((t is None, t or 0, role or "", text or "") for c, t, role, text in rows if c == row.conv_id)
        assert [tuple(t) for t in row.turns] == [(role, text) for *_, role, text in own]
        assert row.trained == "".join(text for *_, role, text in own if role == "assistant")
    assert chat.formatted(frame.limit(0)).count() == 0


def test_order_of_turns_is_checked(spark):
    orders = {"su a": False, "sua": True, "uaua": True, "uau": False, "au": False, "uuaa": False, "usa": False, "x": False}
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(i, t, names.get(c, c), "") for i, order in enumerate(orders) for t, c in enumerate(order)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert [row.valid for row in chat.formatted(frame).orderBy("conv_id").collect()] == list(orders.values())
