"""Toxic passages by maximum-scoring segment search.

Every word gets the log-odds of occurring in toxic rather than clean text.  The odds are
smoothed by a Dirichlet prior whose mean is the toxic share of all words with the same
first letters, so that unseen forms of a known word still score.  Ordinary words cost a
little.  A linear scan then finds all maximal segments of positive total, and
extreme-value statistics of clean text say how surprising each one is in a text of that
length.  A document's score is the calibrated sum of its passages' evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starloom.llm.common import fold, labelled_texts, logistic_fit, read_table, shingles, word_hashes

WORD = re.compile(r"[^\W_]+")
#: Letters of the word beginning that lends its toxic share to rare words.
STEM = 4
PASSAGES = "struct<evidence: double, passages: array<struct<start: int, end: int, score: double, surprise: double>>>"


class WordScores(dict):
    """Scores by word; a word without one takes its stem's, or else the cost of an ordinary word."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], cost: float):
        super().__init__(words)
        self.stems, self.cost, self.known = stems, cost, len(words)

    def __reduce__(self):
        return WordScores, (dict(list(self.items())[: self.known]), self.stems, self.cost)

    def __missing__(self, word: str) -> float:
        score = self.stems.get(word[:STEM], self.cost) if len(word) > STEM else self.cost
        if len(self) < self.known + 500_000:  # remembers so many unseen words at most
            self[word] = score
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, total) of a score sequence, in linear time.

    Follows Ruzzo and Tompa: each positive score starts a candidate, which joins earlier
    candidates as long as that raises their total.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int]] = []
    for at in np.flatnonzero(scores > 0):
        start, end = int(at), int(at) + 1
        while True:
            k = len(found) - 1
            while k >= 0 and total[found[k][0]] >= total[start]:
                k -= 1
            if k < 0 or total[found[k][1]] >= total[end]:
                break
            start = found[k][0]
            del found[k:]
        found.append((start, end))
    return [(s, e, float(total[e] - total[s])) for s, e in found]


def _count_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences in toxic and clean texts by word (``kind`` 0) and by stem (``kind`` 1)."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            seen[int(label > 0)].update(WORD.findall(text.lower()))
    for kind in (0, 1):
        by_kind = seen
        if kind:
            by_kind = (Counter(), Counter())
            for label in (0, 1):
                for word, n in seen[label].items():
                    if len(word) > STEM:
                        by_kind[label][word[:STEM]] += n
        keys = list(by_kind[0].keys() | by_kind[1].keys())
        if keys:
            yield pd.DataFrame({"kind": kind, "word": keys, "toxic": [by_kind[1][w] for w in keys], "clean": [by_kind[0][w] for w in keys]})


@F.pandas_udf(LongType())
def _copy_key(texts: pd.Series) -> pd.Series:
    """The least shingle hash of a text: copies and near copies nearly always share it."""
    return texts.map(lambda t: int(min(shingles(word_hashes(t)), default=0) >> np.uint64(1)))


def _logit(share):
    return np.log(share / (1 - share))


def _tail_rate(values: np.ndarray, weights: np.ndarray) -> float:
    """The positive rate r at which the mean of exp(r * value) is 1: how fast long lucky segments die out."""
    share, low, high = weights / weights.sum(), 0.0, 1.0
    mean = lambda r: float(share @ np.exp(r * values))
    while mean(high) < 1:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, prior: float = 5.0, word_cost: float = 0.3) -> dict:
    """Word scores, tail statistics and calibration from at most ``max_documents`` labelled documents.

    One of each group of near copies is used, so that a much-copied text does not teach
    its rare words.  ``prior`` is the weight of the prior in occurrences.  Without any
    toxic example every text scores the prior rate.
    """
    sample = labelled_texts(docs, labels, "toxic", max_documents)
    sample = sample.withColumn("copy", _copy_key("text")).dropDuplicates(["copy", "label"]).drop("copy")
    counts = (
        sample.mapInPandas(_count_words, "kind int, word string, toxic long, clean long")
        .groupBy("kind", "word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    sums = counts.where("kind = 0").agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = int(sums[0] or 0), int(sums[1] or 0)
    if not toxic or not clean:
        return {"scores": WordScores({}, {}, -word_cost), "rate": 1.0, "share": 1.0, "slope": 0.0, "offset": float(np.clip(_logit((toxic + 1) / (toxic + clean + 2)), -5, 5))}
    base = toxic / (toxic + clean)
    # only words and stems that could score even with a wholly toxic stem, which keeps the model small
    most = F.log((F.col("toxic") + prior) / F.greatest("clean", F.lit(1e-9))) - float(_logit(base)) - 1.64 / F.sqrt(F.col("toxic") + prior)
    table = counts.where(most > word_cost).where("toxic > 1").toPandas()
    def score(rows, mean):
        share = (rows["toxic"] + prior * mean) / (rows["toxic"] + rows["clean"] + prior)
        rows = rows.assign(score=_logit(share) - _logit(base))
        return rows[rows["score"] - 1.64 / np.sqrt(rows["toxic"] + prior * mean) > word_cost]
    stems = score(table[table["kind"] == 1], base)
    words = table[table["kind"] == 0]
    of_stem = dict(zip(stems["word"], (stems["toxic"] + prior * base) / (stems["toxic"] + stems["clean"] + prior), strict=True))
    words = score(words, words["word"].map(lambda w: of_stem.get(w[:STEM], base) if len(w) > STEM else base))
    scores = WordScores(dict(zip(words["word"], words["score"], strict=True)), dict(zip(stems["word"], stems["score"], strict=True)), -word_cost)
    lucky = words[words["clean"] > 0]
    share = (lucky["clean"].sum() + 1) / (clean + 1)
    values = np.concatenate((lucky["score"].to_numpy(float), [words["score"].max() if len(words) else 1.0, -word_cost]))
    weights = np.concatenate((lucky["clean"].to_numpy(float), [1.0, float(clean)]))
    model = {"scores": scores, "rate": _tail_rate(values, weights), "share": float(share)}
    judged = sample.select("label", _passages(model)("text")["evidence"].alias("evidence")).toPandas()
    slope, offset = logistic_fit(np.log1p(judged["evidence"].to_numpy()), judged["label"].to_numpy() > 0)
    return model | {"slope": slope, "offset": offset}


def _passages(model: dict, least: float = 0.5):
    """A UDF from text to its toxic passages: character range, score, and surprise (minus the log of the expected number)."""
    scores, rate, share = model["scores"], model["rate"], model["share"]

    def of(text: str | None):
        words = WORD.findall(text.lower()) if text else []
        values = np.fromiter(map(scores.__getitem__, words), float, len(words))
        if not len(values) or values.max() <= 0:
            return 0.0, []
        found = [(s, e, x, rate * x - np.log(share * len(words))) for s, e, x in maximal_segments(values)]
        found = [f for f in found if f[3] > least]
        # positions refer to the text as given; a rare letter whose lower case is longer shifts no word boundary
        where = [m.span() for m in WORD.finditer(text)] if found else []
        last = len(where) - 1
        return float(sum(f[3] for f in found)), [(where[min(s, last)][0], where[min(e - 1, last)][1], x, float(z)) for s, e, x, z in found]

    @F.pandas_udf(PASSAGES)
    def passages(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([of(t) for t in texts], columns=["evidence", "passages"])

    return passages


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``, which replace columns of those names.

    NULL and empty texts have no passage and get the score of a text without evidence.
    Equal texts get equal scores; all other columns and repeated rows are kept.
    """
    found = docs.withColumn("toxic_passages", _passages(model)("text"))
    chance = 1 / (1 + F.exp(-(F.lit(model["slope"]) * F.log1p("toxic_passages.evidence") + F.lit(model["offset"]))))
    return found.withColumn("toxicity", chance).withColumn("toxic_passages", F.col("toxic_passages.passages"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth of the ids."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = train(docs, labels.where(fold("doc_id", 5) != 0))
    return score(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("toxic_passages").alias("passages"),
    )
