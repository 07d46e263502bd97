"""Spelling variants of made-up words, compared with every pair of them."""

import random

import numpy as np

from starloom.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if differ_by_one(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def occurrences(spark, counts: dict[str, int]):
    rows = [(w, "extra") for w, n in counts.items() for _ in range(n)]
    return spark.createDataFrame([*rows, (None, None), ("rare1", None), ("abc", None)], "word string, n string")


def test_forms_equal_a_comparison_of_all_pairs(spark):
    random.seed(4)
    words = {"".join(random.choice("abé") for _ in range(random.randint(5, 8))) for _ in range(250)}
    words |= {"a" * k for k in range(5, 12)} | {"z" * 3000, "z" * 2999 + "y", "\U0001f600abcde", "\U0001f601abcde"}
    counts = {w: random.choice([3, 3, 4, 7, 9, 20, 50]) for w in words}
    got = {r[0]: tuple(r[1:]) for r in spelling.spelling_forms(spark, occurrences(spark, counts)).collect()}
    assert got == expected(counts)


def test_crowded_blocks_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    monkeypatch.setattr(spelling, "CELLS", 64)
    counts = {f"stem{a}{b}": 3 + ord(a) % 5 for a in "abcdefgh" for b in "abcdefgh"}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in spelling.near_words(rows).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b, counts[b]) for a in counts for b in counts if differ_by_one(a, b)}


def test_long_chains_lead_to_the_last_form(spark):
    counts = {"a" * (5 + k): 3 * 2**k for k in range(9)}
    got = spelling.spelling_forms(spark, occurrences(spark, counts)).collect()
    assert {r["root"] for r in got} == {"a" * 13}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "École ÉCOLE-Two x2y ½Ω", "a"), (2, None, "b"), (3, "", "c")], "doc_id long, text string, word string")
    assert sorted(r["word"] for r in spelling.text_words(docs).collect()) == sorted(["École", "École", "two", "x", "y"])
    assert spelling.spelling_forms(spark, spelling.text_words(docs.limit(0))).count() == 0


def test_pairs_of_groups():
    got = [(int(a), int(b)) for first, second in spelling._pairs(np.array([3, 1, 2])) for a, b in zip(first, second, strict=True)]
    assert got == [(0, 1), (0, 2), (1, 2), (4, 5)]
