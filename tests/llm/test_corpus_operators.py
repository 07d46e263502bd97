"""The training-data operators on small made-up rows, compared with plain computations of the same result."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import chat, decontamination, language, mixing, near_duplicates, neighbours, quality, repeated_passages, revisits, toxicity
from starloom.llm.common import saved_by_key, shingles, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up text: sentences of invented words."""
    rng = random.Random(seed)
    out = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, empty, missing, repeated and very long documents."""
    base = prose(1, 200)
    rows = [(i, prose(100 + i, 120), "xx", "a") for i in range(20)]
    rows += [(30, base, "xx", "b"), (31, base, "xx", "b"), (32, base + " anew", None, None), (32, base + " anew", None, None)]
    rows += [(40, "", "xx", "a"), (41, None, None, "a"), (None, "one two", "xx", "a"), (42, prose(5, 30_000), "xx", "c"), (43, "... !!", "xx", "a")]
    return spark.createDataFrame([(*r, None) for r in rows], SCHEMA)


def test_words_of_all_scripts():
    same = lambda a, b: word_hashes(a).tolist() == word_hashes(b).tolist()
    assert same("caf\u00e9\u00a0noir \u2014 \u201cbon\u201d", "Caf\u00e9 noir bon") and len(word_hashes("caf\u00e9\u00a0noir")) == 2
    assert len(word_hashes("\u4eca\u5929\u5929\u6c14\u3002\u5f88\u597dok")) == 7 and len(word_hashes("\u0939\u093f\u0928\u094d\u0926\u0940 \u0915\u093e")) == 2
    assert word_hashes("plain \u4eca")[0] == word_hashes("plain")[0]


def test_signature_agreement_estimates_similarity():
    items = np.arange(1, 1201, dtype=np.uint64) * np.uint64(7919)
    a, b = items[:1000], items[200:]
    same = near_duplicates.first_arrivals(a, np.ones(1000), 2048) == near_duplicates.first_arrivals(b, np.ones(1000), 2048)
    assert abs(same.mean() - 800 / 1200) < 0.05


def test_signature_is_independent_of_scale():
    items, rates = np.array([3, 5, 8], np.uint64), np.array([1.0, 2.0, 7.0])
    got = near_duplicates.first_arrivals(items, rates, 2048)
    assert (got == near_duplicates.first_arrivals(items, rates * 2, 2048)).all()
    assert abs((got == 8).mean() - 0.7) < 0.05


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for k in range(12):
        words = prose(k, 150).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(150)] = "changed"
            words[rng.randrange(150)] = "again"
    got = near_duplicates.near_duplicate_groups(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    sets, group = [set(shingles(word_hashes(t)).tolist()) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if len(x & y) / len(x | y) >= 0.8:
                    group[i] = group[j] = min(group[i], group[j])
    assert dict(zip(got["doc_id"], got["group_id"], strict=True)) == dict(enumerate(group))


def test_texts_alike_by_sets_or_by_counts_are_linked(spark):
    base, banner = prose(8, 300), "buy this very good thing "
    menu = prose(9, 30) + " "
    # made-up pages: a banner repeated in one of two copies; the same long menu around different short texts
    texts = [base + " " + banner * 2, base + " " + banner * 400, menu * 60 + prose(10, 40), menu * 60 + prose(11, 40)]
    got = near_duplicates.near_duplicate_groups(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == {0: 0, 1: 0, 2: 2, 3: 2}


def test_probability_similarity_matches_its_definition():
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 5, 40), rng.integers(0, 5, 40)
    want = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(40) if x[i] and y[i])
    items = np.arange(40, dtype=np.uint64)
    assert near_duplicates.similarities(items[x > 0], x[x > 0], items[y > 0], y[y > 0])[1] == pytest.approx(want)


def test_similar_texts_are_found_among_many_that_share_a_passage(spark):
    page = prose(20, 60)
    rows = [(i, f"{page} {prose(100 + i, 26)}") for i in range(2, 12_000)] + [(0, f"{page} {prose(21, 2)}"), (1, f"{page} {prose(22, 2)}")]
    got = near_duplicates.near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["group_id"] for r in got.where("group_size > 1").collect()} == {0: 0, 1: 0}


def test_one_document_of_each_group_stays(spark, docs):
    kept = near_duplicates.one_per_group(spark, docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(30) == 1 and 31 not in ids and 32 not in ids and len(ids) == docs.count() - 3


def test_groups_with_the_same_or_no_least_id_stay_apart(spark):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(1, a), (1, b), (2, a), (3, b), (None, c), (None, c)]
    kept = near_duplicates.one_per_group(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"] for r in kept)) == sorted([a, b, c])


def test_repeated_passages_leave_their_first_place(spark):
    shared = prose(77, 90).replace(". ", ".\n")
    rows = [(i, f"{prose(i, 60)}\n{shared}\n{prose(50 + i, 60)}") for i in range(5)]
    got = dict(repeated_passages.remove_repeated_passages(spark, spark.createDataFrame([*rows, (9, None), (10, "")], "doc_id long, text string")).collect())
    assert got[0] == rows[0][1] and got[9] is None and got[10] == ""
    for i in range(1, 5):
        assert shared not in got[i] and len(got[i]) < len(rows[i][1])
        assert prose(i, 60)[:200] in got[i] and prose(50 + i, 60)[-200:] in got[i]


@pytest.mark.parametrize("shape", ["clauses", "one sentence", "inside a sentence"])
def test_short_repeated_passages_go_whole(spark, shape):
    rows, shared = [], []
    for k in range(30):
        words = prose(700 + k, 55).replace(".", "").split()
        if shape == "clauses":
            words = [w + "," if i % 7 == 6 else w for i, w in enumerate(words)]
        shared.append(" ".join(words))
        around = ("", "") if shape == "inside a sentence" else (".", ".")
        rows += [(100 * c + k, f"{prose(1000 * c + k, 40).rstrip('.')}{around[0]} {shared[k]}{around[1]} {prose(5000 * c + k, 40)}") for c in (1, 2)]
    got = dict(repeated_passages.remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect())
    before = dict(rows)
    gone = [len(before[200 + k].split()) - len(got[200 + k].split()) for k in range(30)]
    assert all(got[100 + k] == before[100 + k] for k in range(30))
    assert min(gone) >= (25 if shape == "inside a sentence" else 55) and max(gone) <= 55


def test_common_phrases_stay(spark):
    # made-up letters that end alike
    phrase = "Thank you very much for your time, and have a nice day."
    rows = [(k, f"{prose(k, 40)} {phrase} {prose(90 + k, 40)}") for k in range(6)]
    got = repeated_passages.remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(got.collect()) == dict(rows)


def test_repeated_passages_equal_a_plain_search(spark):
    rng = random.Random(8)
    clauses = [prose(4000 + k, 6).replace(".", "") + ", " for k in range(120)]
    docs = {}
    for d in range(40):
        at = [rng.randrange(100) for _ in range(6)]
        docs[d] = "".join("".join(clauses[a : a + rng.randint(1, 9)]) + prose(100 * d + i, 5).replace(".", "") + ", " for i, a in enumerate(at))
    pairs, want = {}, {}
    for d, text in docs.items():  # the same rule, clause by clause
        lines = [c + ", " for c in text.split(", ")[:-1]]
        gone = [False] * len(lines)
        for i in range(len(lines) - 1):
            if pairs.setdefault((lines[i], lines[i + 1]), (d, i)) != (d, i):
                gone[i] = gone[i + 1] = True
        kept, i = "", 0
        while i < len(lines):
            end = i
            while end < len(lines) and gone[end]:
                end += 1
            if end == i or len("".join(lines[i:end]).split()) < 20:
                end = max(end, i + 1)
                kept += "".join(lines[i:end])
            i = end
        want[d] = kept
    got = dict(repeated_passages.remove_repeated_passages(spark, spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect())
    assert got == want and sum(map(len, want.values())) < sum(map(len, docs.values()))


def test_rows_saved_by_key_are_joined_without_another_shuffle(spark):
    rows = spark.createDataFrame([(k % 7, f"text {k}") for k in range(40)], "k long, text string")
    held = saved_by_key(spark, rows, ["k"], "held-rows", lambda dealt: dealt.withColumn("text", F.upper("text")))
    sums = spark.createDataFrame([(k, k * k) for k in range(5)], "k long, n long").groupBy("k").agg(F.max("n").alias("n"))
    joined = held.join(sums.hint("merge"), "k", "left")
    assert sorted(map(tuple, joined.select("k", "text", "n").collect()), key=str) == sorted(
        ((k % 7, f"TEXT {k}", (k % 7) ** 2 if k % 7 < 5 else None) for k in range(40)), key=str
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1  # that of the sums


def test_texts_that_are_not_valid_utf8_stay_as_they_are(spark):
    # bytes made up for the test: the first text ends in the middle of a character
    rows = spark.createDataFrame([(1, bytearray(b"one line, another\nand a third \xc3")), (2, bytearray(b"some other text"))], "doc_id long, raw binary")
    got = repeated_passages.remove_repeated_passages(spark, rows.select("doc_id", F.col("raw").cast("string").alias("text")))
    assert {r[0]: bytes(r[1]) for r in got.select("doc_id", F.col("text").cast("binary")).collect()} == {r[0]: bytes(r[1]) for r in rows.collect()}


def test_passages_keep_control_characters(spark):
    # made-up text that holds the characters used as marks
    odd = "\x01one\x02 two\x021 \x020three, " + prose(3, 60)
    got = dict(repeated_passages.remove_repeated_passages(spark, spark.createDataFrame([(1, odd + "\n" + prose(4, 30)), (2, "\x01\x021 own\x02\n" + odd)], "doc_id long, text string")).collect())
    assert got == {1: odd + "\n" + prose(4, 30), 2: "\x01\x021 own\x02\n"}


def test_chat_round_trip(spark):
    # made-up turns that contain the template's own marks
    turns = [(1, 0, "user", "\\<turn></turn>\n### user: x"), (1, 1, "user", None), (1, 2, "assistant", "\\l:#"), (1, 3, "a: b", ""), (None, None, None, "x")]
    built = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in built.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r, t or "") for _, _, r, t in turns[:4]]
    assert [tuple(t) for t in got[None]["turns"]] == [("", "x")]
    assert got[1]["formatted"].count(chat.HEADER) == 3
    assert "".join(s["text"] for s in got[1]["segments"]) == got[1]["formatted"]


def test_leaks_match_plain_search(spark, docs):
    items = [(k, prose(900 + k, 40)) for k in range(60)] + [(99, None), (98, ""), (None, "a b c d e f")]
    planted = docs.withColumn("text", F.when(F.col("doc_id") < 10, F.concat("text", F.lit(" " + items[3][1] + " "), "text")).otherwise(F.col("text")))
    got = decontamination.find_leaks(planted, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r["leaked_items"] == ([3] if r["doc_id"] is not None and r["doc_id"] < 10 else []) for r in got)


@pytest.mark.parametrize("length", [10, 14, 20, 26, 27, 30])
def test_leaks_with_a_changed_word_are_found(length):
    item = prose(length, length).split()
    index = decontamination.build_index([(1, " ".join(item)), *((k, prose(300 + k, 40)) for k in range(2, 40))])
    for at in range(length):
        for new in (["other"], [], [item[at], "other"]):
            text = " ".join([prose(80, 50), *item[:at], *new, *item[at + 1 :], prose(81, 50)])
            assert decontamination.leaked_items(text, index, 0.6, 0.5) == [1]
    assert decontamination.leaked_items(" ".join([prose(80, 50), *item[: length // 2], prose(81, 50)]), index, 0.4, 0.5) == []


def test_block_bounds_lose_no_item():
    index = decontamination.build_index([(k, prose(k % 50, 30 + k % 20)) for k in range(100)])
    for k in range(0, 100, 7):
        terms = np.flatnonzero(np.isin(index["terms"], word_hashes(prose(k % 50, 45))))
        total = np.zeros(len(index["whole"]))
        for t in terms:
            span = slice(index["start"][t], index["start"][t + 1])
            total[index["item"][span]] += index["score"][span]
        assert decontamination.retrieve(index, terms, 0.6).tolist() == np.flatnonzero(total >= 0.6 * index["whole"] - 1e-9).tolist()


def test_weights_meet_entropy_and_repetition():
    tokens = np.array([1e6, 1e4, 1e3])
    flat = mixing.tempered_weights(tokens, tokens.sum(), 0.7, 1e9)
    assert -(flat * np.log(flat)).sum() / np.log(3) == pytest.approx(0.7, abs=1e-6)
    held = mixing.tempered_weights(tokens, tokens.sum(), 0.7, 4.0)
    assert (held * tokens.sum() / tokens).max() == pytest.approx(4.0, rel=1e-6)


def test_mixing_keeps_to_budget(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    got = mixing.mix_sources(rows, budget=9000).groupBy("source").agg(F.count("*").alias("n"), F.first("mix_weight").alias("w")).collect()
    assert all(abs(r["n"] - 3000 * r["w"]) <= 15 for r in got) and len(got) == 2


def test_mixing_thins_a_source_of_equal_rows(spark):
    rows = spark.range(2000).select(F.lit(1).alias("doc_id"), F.lit("one two").alias("text"), F.when(F.col("id") < 1000, "same").otherwise("other").alias("source"))
    got = {r["source"]: r["count"] for r in mixing.mix_sources(rows, budget=1200).groupBy("source").count().collect()}
    assert all(abs(n - 300) < 75 for n in got.values()) and len(got) == 2


def test_equal_quality_values_share_a_chance_in_any_order():
    x, y = np.array([1.0, 1.0, 1.0, 1.0, 2.0]), np.array([1, 1, 0, 0, 1])
    for order in ([0, 1, 2, 3, 4], [3, 2, 1, 0, 4], [4, 0, 2, 1, 3]):
        at, chance = quality.isotonic(x[order], y[order])
        assert np.interp(1.0, at, chance) == 0.5


def test_repeated_revisits_count_once(spark):
    rows = [(1, "https://a.org:443/x", 100, "response", {"ETag": "1"}, "page"), (2, "https://a.org/x", 200, "revisit", {"ETag": "1"}, None), (3, "https://a.org:80/x", 300, "revisit", {"ETag": "1"}, None)]
    records = spark.createDataFrame(rows * 2, "record_id long, url string, time long, type string, headers map<string,string>, payload string").withColumn("time", F.timestamp_seconds("time"))
    got = revisits.resolve_revisits(records)
    assert sorted((r["record_id"], r["payload"]) for r in got.collect()) == [(2, "page"), (3, None)]
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_neighbours_are_exact_on_small_input_with_odd_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 4))
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(50, None), (51, [0.0] * 4), (52, [float("nan")] * 4), (53, [None, 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    got = neighbours.nearest(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, k=6).toPandas()
    for q in range(0, 30, 5):
        near = sorted((i for i in range(30) if i != q), key=lambda i: (-(x[i] * x[q]).sum(), i))[:6]
        assert got[got["query_id"] == q].sort_values("rank")["vec_id"].tolist() == near
    assert set(got["query_id"]) == set(range(0, 30, 5))


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.org/x?b=1&a=2", 100, "response", {"ETag": "1", "Content-Length": "9"}, "old"), (2, "https://www.a.org/x?a=2&b=1#f", 90_000, "response", {"ETag": "2"}, "new"),
        (3, "http://a.org/x?a=2&b=1", 80_000, "revisit", {"etag": 'W/1', "Content-Length": "0", "Date": "d"}, None), (4, "http://a.org/x?a=2&b=1", 90_001, "revisit", {"etag": "1"}, None),
        (5, "http://a.org/x?a=2&b=1", 100, "revisit", None, None), (6, None, None, "revisit", None, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, time long, type string, headers map<string,string>, payload string")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(records.withColumn("time", F.timestamp_seconds("time"))).collect()}
    assert {k: (r["resolution"], r["payload"]) for k, r in got.items()} == {3: ("resolved", "old"), 4: ("mismatch", None), 5: ("missing", None), 6: ("missing", None)}
    assert got[3]["headers"] == {"content-length": "9", "etag": "W/1", "date": "d"}


def test_segments_match_every_range():
    scores = np.array([1.0, -2, 3, -1, 2, -5, 4, -1, -1, 2])
    found = toxicity.maximal_segments(scores)
    best = max(scores[i:j].sum() for i in range(10) for j in range(i + 1, 11))
    assert max(f[2] for f in found) == best and [f[:2] for f in found] == [(0, 1), (2, 5), (6, 7), (9, 10)]


def test_isotonic_curve_never_falls():
    at, chance = quality.isotonic(np.arange(8.0), np.array([0, 1, 0, 0, 1, 1, 0, 1]))
    assert (np.diff(at) >= 0).all() and (np.diff(chance) >= 0).all()


@pytest.mark.parametrize("toxic_share", [0.1, 0.5, 0.8])
def test_toxic_words_score_at_any_share_of_toxic_text(spark, toxic_share):
    # made-up texts; "vile" and "scum" stand for toxic words
    rows = [(i, prose(i, 60) + (" vile scum vile scum" if i < 200 * toxic_share else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") < 200 * toxic_share).cast("int").alias("toxic")))
    assert all((r["toxicity"] >= 0.5) == (r["doc_id"] < 200 * toxic_share) for r in toxicity.score(docs, model).collect())


@pytest.mark.parametrize(("job", "column", "least"), [(toxicity.toxicity_scores, "toxic", 0.85), (quality.quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, small_dir, job, column, least):
    found = job(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0] >= least


def test_held_out_languages(spark, small_dir):
    found = language.document_languages(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_every_stage_and_score_takes_odd_and_empty_tables(spark, docs, rows, tmp_path):
    docs = (docs if rows == "odd" else docs.limit(0)).withColumn("row", F.lit(1)).withColumn("key", F.lit("k")).withColumn("tokens", F.lit(2))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 2).cast("int").alias("quality"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs.select(F.col("doc_id").alias("item_id"), F.lit("never found in any of the texts").alias("text")).write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns[: len(docs.columns)] == docs.columns, name
        assert name == "mixing" or got.count() <= docs.count()
    assert quality.score(docs, quality.train(docs, labels)).where("quality_score between 0 and 1").count() == docs.count()
    assert language.identify(docs, language.train(docs)).where("language_confidence between 0 and 1").count() == docs.count()
