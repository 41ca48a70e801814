"""Small hand-made documents, with NULLs, empty and long texts, copies and clashing column names."""

import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from ratebook.llm import (decontamination, language_id, packing, pii, sharding, simhash, token_counts, tokens,
                          url_filter)
from ratebook.llm.common import connected_components, text_key

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, size string, key string, part string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words))


def frame(spark, texts, first=0):
    """Documents with columns whose names the operators use themselves."""
    rows = [(first + i, t, "en", "clash", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


LONG = prose(1, 60_000)
ODD = [None, "", " \n\t ", "one", "one two", prose(2, 80), prose(2, 80), prose(2, 80) + " tail", LONG, "!!! 123"]


# SimHash -----------------------------------------------------------------

def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.text(alphabet="abAB ÉéÀ\n\t\x0b\xa0", max_size=60))
@settings(deadline=None, max_examples=200)
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def test_bk_tree_finds_every_value_within_the_radius():
    r = random.Random(3)
    base = [r.getrandbits(64) for _ in range(20)]
    values = list({b ^ sum(1 << r.randrange(64) for _ in range(r.randrange(5))) for b in base * 20})
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for v in values:
        assert sorted(tree.within(v, 3)) == sorted(w for w in values if (v ^ w).bit_count() <= 3)


@pytest.mark.parametrize("shard_size", [4096, 5])
def test_similar_fingerprints_connect_what_all_pairs_connect(spark, shard_size):
    r = random.Random(4)
    base = [r.getrandbits(64) for _ in range(30)]
    values = sorted({b ^ sum(1 << r.randrange(64) for _ in range(r.randrange(7))) for b in base * 12})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3, shard_size)
    got = {(x.node, x.root) for x in connected_components(links).collect()}
    group = {v: v for v in signed}
    for _ in values:
        before = dict(group)
        for a, x in zip(values, signed):
            for b, y in zip(values, signed):
                if (a ^ b).bit_count() <= 3:
                    group[x] = group[y] = min(group[x], group[y])
        if before == group:
            break
    assert got == {(v, g) for v, g in group.items() if v != g}


def test_near_duplicates_of_odd_documents(spark):
    documents = frame(spark, ODD)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(documents).collect()}
    assert got[0] == got[1] == got[2] == 0
    assert got[5] == got[6] == 5
    assert got[3] == 3 and got[8] == 8
    repeated = documents.unionByName(documents).unionByName(
        spark.createDataFrame([(None, "lonely text here", None, None, None, None)] * 2, SCHEMA))
    kept = simhash.keep_one_per_group(repeated)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) == len(set(got.values())) + 1 and None in ids


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}


# Language identification -------------------------------------------------

def test_languages_are_told_apart_on_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    train, test = documents.filter("doc_id % 3 <> 0"), documents.filter("doc_id % 3 = 0")
    scored = language_id.with_language(test, language_id.train(train))
    assert scored.agg(F.avg((F.col("language.lang") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_rare_labels_give_way(spark):
    rows = [(i, "some text", f"x{i}") for i in range(9)] + [(i, "andere Worte", "de") for i in range(10, 20)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_languages=3)
    assert model.languages == ["de", "x0", "x1"]
    assert language_id.score_texts(["² ½ Ⅷ 12", "Worte"], model)[0] == ("und", 0.0)


def test_language_of_odd_documents(spark):
    documents = frame(spark, ODD)
    got = language_id.with_language(documents, language_id.train(documents)).orderBy("doc_id").collect()
    assert [r.language.lang for r in got] == ["und"] * 3 + ["en"] * 6 + ["und"]
    assert all(0 <= r.language.score <= 1 for r in got)
    assert language_id.keep_identified(documents).count() == 6
    assert language_id.keep_identified(documents.limit(0)).count() == 0
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.language.lang for r in language_id.with_language(documents, language_id.train(unlabelled)).collect()} == {"und"}


# Tokens and packing ------------------------------------------------------

@given(st.text(alphabet=st.sampled_from("ab1 \n\t.'é\u3000\u00a0|<>"), max_size=40))
@settings(deadline=None, max_examples=300)
def test_word_by_word_ids_equal_those_of_the_whole_text(text):
    encoder = tokens.encoder(tokens.read_definition(TOKENIZER))
    for t in (text, text + "<|endoftext|>" + text):
        assert encoder.ids(t) == encoder.encode(t)


def test_token_counts_use_and_fill_the_cache(spark, tmp_path):
    cache = str(tmp_path / "cache")
    documents = frame(spark, ODD).unionByName(spark.createDataFrame([(5, prose(2, 80), None, None, None, None)], SCHEMA))
    encoder = tokens.encoder(tokens.read_definition(TOKENIZER))
    expected = sorted((r.doc_id, len((r.text or "").encode()), len(encoder.encode(r.text or "")) // 4)
                      for r in documents.collect())
    distinct = len({r.text or "" for r in documents.collect()})
    for _ in range(2):
        assert sorted(map(tuple, token_counts.with_token_counts(documents, TOKENIZER, cache).collect())) == expected
        assert spark.read.parquet(cache).count() == distinct
    more = frame(spark, ["new text", "one"], first=50)
    token_counts.with_token_counts(more, TOKENIZER, cache)
    assert spark.read.parquet(cache).count() == distinct + 1


def test_bound_and_best_fit_agree_on_solvable_parts():
    assert packing.least_sequences(np.array([6, 6, 6, 4, 4, 4]), 10) == 3
    assert packing.least_sequences(np.array([6, 6, 6]), 10) == 3
    r = np.random.default_rng(5)
    for _ in range(30):
        lengths = r.integers(1, 101, 200)
        sequence, offset = packing.best_fit(lengths, 100)
        assert packing.least_sequences(lengths, 100) <= sequence.max() + 1 <= 1.25 * lengths.sum() / 100 + 2


@pytest.mark.parametrize("part_size", [4096, 8])
def test_packing_is_a_gapless_round_trip(spark, part_size):
    documents = frame(spark, ODD + [prose(i, 30 * i) for i in range(60)])
    cut = packing.pieces(documents, TOKENIZER, 512, with_ids=True)
    rows = packing.pack(cut, 512, part_size).collect()
    encoder = tokens.encoder(tokens.read_definition(TOKENIZER))
    for r in documents.collect():
        own = sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.piece)
        ids = [i for p in own for i in p.ids]
        assert ids == np.frombuffer(encoder.encode(r.text or ""), "<u4").tolist() + [0]
        assert all(p.length == 512 for p in own[1:]) and [p.piece for p in own] == list(range(len(own)))
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    sequences = {}
    for p in rows:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack(cut.limit(0), 512).count() == 0


def test_training_sequences_hold_their_token_ids(spark):
    encoder = tokens.encoder(tokens.read_definition(TOKENIZER))
    row, = corpus_pipeline.packed(spark, frame(spark, ["one two"]), "").collect()
    assert row.ids == np.frombuffer(encoder.encode("one two"), "<u4").tolist() + [0]


# Sharding ----------------------------------------------------------------

def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [prose(i, 5 + i % 40) for i in range(3000)] + [prose(9, 20)] * 20 + ["copy of many"] * 1500 + [None, ""]
    rows = frame(spark, texts).select("doc_id", "lang", sharding.row_size(F.col("text")).alias("size"), text_key().alias("key"))
    got = sharding.assign_shards(rows, 6).collect()
    assert len(got) == len(texts)
    loads, slots, homes = {}, {}, {}
    for r in got:
        loads[r.shard] = loads.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.key, set()).add(r.shard)
    assert len(loads) == 6 and max(loads.values()) < 1.02 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, homes.values()))[-2] == 1  # only the text of many copies is spread
    assert sharding.assign_shards(rows.limit(0), 6).count() == 0
    fitting = frame(spark, ["copy of some"] * 900 + [prose(i, 8) for i in range(3000)]).select(
        "doc_id", sharding.row_size(F.col("text")).alias("size"), text_key().alias("key"))
    assert len({r.shard for r in sharding.assign_shards(fitting, 3).groupBy("key", "shard").count().filter("count = 900").collect()}) == 1


# URL filter --------------------------------------------------------------

def test_urls_against_plain_rules(spark):
    r = random.Random(6)
    hosts = ["a.org", "Example.org", "m.example.org", "xexample.org", "b.com", "c.net", "com", ""]
    urls = [f"{s}{h}{p}{q}" for h in hosts for s in ("http://", "https://", "") for q in ("", "?a=/de/", "#/x")
            for p in ("", "/", "/es/1", "/en/12", "/de/", "/fr/x://y")] + [None, "", "mailto:x", "http://", "a://É.org/É"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "", "block"), ("com", "/fr/", "allow"), (None, "/", "block")]
    rules += [(f"h{i}.net", f"/{r.randrange(99)}", "block") for i in range(500)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for row in url_filter.judge_urls(pages, table).collect():
        rest = row.url.split("://", 1)[1] if row.url and "://" in row.url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict), row.url
    assert {r.verdict for r in url_filter.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


# Personal data -----------------------------------------------------------

#: Made-up values for this test; the card numbers only have right check digits.
PRIVATE = ["4497672581733027", "4497-6725-8173-3027", "378282246310005", "+1 (741) 555-3069", "741-555-3069",
           "84.26.86.227", "1999-12-31", "31/12/1999", "ann.43@mail7.example.com", "123-45-6789",
           'token = "27660c51feb63980dfaee7464f96210544c03fc3"']
PUBLIC = ["4497672581733028", "300.1.1.1", "2023-02-30", "000-12-3456", "version 1.2.3.4.5", "a1 b2 1,234.50", None, "", LONG]


def pseudonyms(spark, texts, key="k"):
    return [r.text for r in pii.pseudonymise(frame(spark, texts).repartition(1).sortWithinPartitions("doc_id"), key).collect()]


def test_private_values_change_within_their_format(spark):
    new = pseudonyms(spark, PRIVATE)
    shape = lambda t: re.sub("[a-f0-9]{20,}", "h", re.sub("[a-z]", "a", re.sub(r"\d", "9", t)))
    for old, now in zip(PRIVATE, new):
        assert old != now
        if "." not in old or "@" in old:
            assert len(old) == len(now) and ("token" in old or shape(old) == shape(now))
    assert new[0] == new[1].replace("-", "")
    digits = [int(c) for c in reversed(new[2])]
    assert sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
    assert pseudonyms(spark, [f"so {v}, and ({v})" for v in PRIVATE]) == [f"so {v}, and ({v})" for v in new]
    assert pseudonyms(spark, PRIVATE, "other key") != new
    assert pseudonyms(spark, PUBLIC) == PUBLIC


def test_cards_beside_other_numbers_and_formats_of_several_languages(spark):
    # Made-up values for this test.
    card = PRIVATE[0]
    new = pseudonyms(spark, [card])[0]
    beside = ["{} 12/27", "{} 123", "5 {}", "{} 12"]
    assert pseudonyms(spark, [t.format(card) for t in beside]) == [t.format(new) for t in beside]
    others = ["555 123 4567", "+44 20 7946 0958", "020 7946 0958", "+49 30 1234567", "030/12345678", "01 23 45 67 89",
              "+33 1 23 45 67 89", "612 345 678", "25.12.2024", "25-12-2024", "12/25/2024"]
    shape = lambda t: re.sub(r"\d", "9", t)
    now = pseudonyms(spark, others)
    assert all(a != b and shape(a) == shape(b) for a, b in zip(others, now)), now
    assert now[5][1:] == now[6][4:]
    assert pseudonyms(spark, [f"{card} {others[8]}"]) == [f"{new} {now[8]}"]


def test_no_two_values_share_a_pseudonym(spark):
    dates = [str(np.datetime64("1990-01-01") + i) for i in range(3000)]
    new = pseudonyms(spark, dates)
    assert len(set(new)) == 3000 and all(re.fullmatch(r"\d{4}-\d\d-\d\d", d) for d in new)
    slashed = {f"{d[a:a + 2]}/{d[b:b + 2]}/{d[:4]}" for d in dates for a, b in ((5, 8), (8, 5))}
    assert len(set(pseudonyms(spark, sorted(slashed)))) == len(slashed) > 4500


def test_quantities_stay(spark):
    assert pseudonyms(spark, ["750 000 000 people"]) == ["750 000 000 people"]


# Benchmark decontamination -----------------------------------------------

def test_leaks_are_found_through_new_values_but_not_through_inconsistent_ones(spark):
    item = ("If Alice walks 12 km in 3 hours and then tells Robert about it, how far did Alice walk in each "
            "hour before Robert came home?")
    other = item.replace("Alice", "Maria").replace("Robert", "Peter").replace("12", "20").replace("3 hours", "5 hours")
    mixed = "If Alice walks 12 km in 3 hours and then tells Maria about it, how far did Peter walk in each hour before Karl came home?"
    pad = prose(7, 40)
    texts = [f"{pad} {item} {pad}", f"{pad}. {other} {pad}", item.upper().replace(" ", " | "), f"{pad} {mixed}", pad,
             " ".join(item.split()[:12]), None, "", LONG + " " + item]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, prose(8, 20)), (1, item)],
                                      "item_id long, text string")
    documents = frame(spark, texts)
    leaks = sorted((r.doc_id, r.item_id, r.reworded) for r in decontamination.leaked_items(documents, benchmark).collect())
    assert leaks == [(0, 1, False), (1, 1, True), (2, 1, False), (8, 1, False)]
    kept = decontamination.keep_uncontaminated(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7] and kept.columns == documents.columns
    assert decontamination.leaked_items(documents, benchmark.limit(0)).count() == 0


def test_leaks_with_merged_values_changed_values_and_names_that_open_sentences(spark):
    apples = "Tom picks 3 apples and 4 more on the way home, so how many apples does he have in his basket now?"
    walk = ("A man walks 12 km in 3 hours along the river and then rests for 3 days because his feet hurt, after which he "
            "goes on to the village where his brother keeps a shop that sells bread and milk to all who pass by each morning.")
    eats = "Alice has 5 apples. Alice eats 2 of them. Alice gives the others to a friend. How many apples does the friend get?"
    benchmark = spark.createDataFrame([(1, apples), (2, walk), (3, eats)], "item_id long, text string")
    texts = [apples.replace("3", "5").replace("4", "5"), walk.replace("12 km in 3 hours", "3 km in 4 hours"),
             eats.replace("Alice", "Maria")]
    leaks = decontamination.leaked_items(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(0, 1), (1, 2), (2, 3)]


def test_equally_long_url_rules_have_a_defined_winner(spark):
    pages = spark.createDataFrame([("http://a.org/xyz", "kept")], "url string, found string")
    rules = [("a.org", "/x", "block"), ("org", "/xyz", "allow")]
    for order in (rules, rules[::-1]):
        row = url_filter.judge_urls(pages, spark.createDataFrame(order, "host string, path string, verdict string")).first()
        assert (row.found, row.rule, row.verdict) == ("kept", "org/xyz", "allow")
