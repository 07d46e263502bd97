"""Language identification with interpolated Kneser-Ney models of letters.

Every language has a model of letter triples.  The language whose model needs the fewest
bits per letter wins; a calibrated confidence lets callers reject doubtful texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import PIECE, fold, logistic_fit, read_table, saved

#: Letters are told apart by 8 bits, so a model has at most 2**24 triples, however large the corpus.
LETTERS = 256
DISCOUNT = 0.75
UNKNOWN = "und"


def letter_triples(text: str) -> np.ndarray:
    """A code for every three successive letters of a text; runs of other characters count as one space."""
    out = []
    for start in range(0, len(text), PIECE):
        piece = f" {text[start : start + PIECE].lower()} "
        code = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        # no language here is told by ASCII digits and signs; other scripts fold into the 8 bits
        letter = ((code >= 97) & (code <= 122)) | (code >= 0xAA) & (code != 0xD7) & (code != 0xF7)
        code = np.where(letter, np.where(code < LETTERS, code, code * 31 % 251 + 1), 0).astype(np.int64)
        code = code[(code > 0) | np.concatenate(([True], code[:-1] > 0))]
        if len(code) > 2:
            out.append((code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:])
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def _count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of letter triples by language, summed per batch."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            grams, n = np.unique(np.concatenate([letter_triples(t) for t in texts]), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})


def _tables(grams: np.ndarray, n: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probabilities of the triples ``keys``, and the pair model and back-off weights for all others."""
    pairs = LETTERS * LETTERS
    one = np.bincount(np.unique(grams % pairs) % LETTERS, minlength=LETTERS) + 1.0
    one = one / one.sum()
    follows = np.bincount(grams % pairs, minlength=pairs).reshape(LETTERS, LETTERS).astype(float)  # distinct letters before a pair
    total, kinds = follows.sum(1, keepdims=True), (follows > 0).sum(1, keepdims=True)
    two = np.where(total > 0, (np.maximum(follows - DISCOUNT, 0) + DISCOUNT * kinds * one) / np.maximum(total, 1), one).ravel()
    context = np.bincount(grams // LETTERS, n, pairs)
    back = np.where(context > 0, DISCOUNT * np.bincount(grams // LETTERS, minlength=pairs) / np.maximum(context, 1), 1.0)
    at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
    count = np.where(grams[at] == keys, n[at], 0)
    three = np.maximum(count - DISCOUNT, 0) / np.maximum(context[keys // LETTERS], 1) + back[keys // LETTERS] * two[keys % pairs]
    return np.log(three).astype(np.float32), np.log(two).astype(np.float32), np.log(back).astype(np.float32)


def train(docs: DataFrame, calibration_documents: int = 5_000) -> dict:
    """Models from all texts of ``docs`` with a ``lang``; the confidence is fitted on so many distinct ones, by hash of the text."""
    known = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = known.mapInPandas(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return {"languages": []}
    counts = counts.sort_values(["lang", "gram"])
    keys = np.unique(counts["gram"].to_numpy())
    languages = sorted(counts["lang"].unique())
    tables = [_tables(g["gram"].to_numpy(), g["n"].to_numpy(float), keys) for _, g in counts.groupby("lang")]
    model = {"languages": languages, "keys": keys, "slope": 1.0, "offset": 0.0} | {
        name: np.stack(part, 1) for name, part in zip(("three", "two", "back"), zip(*tables, strict=True), strict=True)
    }
    # the sample is chosen by hashes alone and stored, so that only its texts are moved and judged
    hashes = known.select(F.xxhash64("text").alias("key")).distinct().orderBy("key").limit(calibration_documents)
    last = hashes.agg(F.max("key")).first()[0]
    sample = known.where(F.xxhash64("text") <= last).groupBy(F.xxhash64("text"), "lang").agg(F.min("text").alias("text"))
    sample = saved(docs.sparkSession, sample.select("text", "lang"), "language-sample")
    judged = sample.select("lang", _identify(model)("text").alias("found")).select("lang", "found.*").where("language != 'und'").toPandas()
    slope, offset = logistic_fit(judged["margin"].to_numpy(float), (judged["lang"] == judged["language"]).to_numpy())
    return model | {"slope": slope, "offset": offset}


def _identify(model: dict):
    """A UDF from text to ``language``, ``margin`` over the runner-up and ``entropy`` per letter."""

    @F.pandas_udf("language string, margin double, entropy double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        def of(text: str | None):
            if not model["languages"] or not text or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, None
            grams, n = np.unique(letter_triples(text), return_counts=True)
            if not len(grams):
                return model["languages"][0], 0.0, None
            keys = model["keys"]
            at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
            unseen = model["back"][grams // LETTERS] + model["two"][grams % (LETTERS * LETTERS)]
            bits = -(n @ np.where((keys[at] == grams)[:, None], model["three"][at], unseen)) / n.sum()
            order = np.argsort(bits, kind="stable")
            margin = bits[order[1]] - bits[order[0]] if len(order) > 1 else 1.0
            return model["languages"][order[0]], float(np.log1p(margin * np.sqrt(n.sum()))), float(bits[order[0]])

        return pd.DataFrame([of(t) for t in texts], columns=["language", "margin", "entropy"])

    return identify


def identify(docs: DataFrame, model: dict, least_confidence: float = 0.5) -> DataFrame:
    """``docs`` with ``language``, ``language_confidence`` (0 to 1) and ``language_accepted``, replacing such columns.

    Texts that are NULL or have no letter are ``und`` with confidence 0, as is everything
    when no language was learnt.  Ties go to the first language in order of name.
    """
    found = docs.withColumn("language", _identify(model)("text"))
    chance = 1 / (1 + F.exp(-(F.lit(model.get("slope", 0.0)) * F.col("language.margin") + F.lit(model.get("offset", 0.0)))))
    found = found.withColumn("language_confidence", F.when(F.col("language.language") == UNKNOWN, 0.0).otherwise(chance))
    return found.withColumn("language_accepted", F.col("language_confidence") >= least_confidence).withColumn("language", F.col("language.language"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from those outside the held-out quarter of the ids."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.where(fold("doc_id", 4) != 2))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_confidence").alias("score")
    )
