"""Benchmark items leaked into documents: BM25 over an inverted index with block maxima.

Every document is read in overlapping passages, and each passage is a query against the
index of benchmark items.  Items come in blocks; a block is scored only if the sum of its
best term scores could reach the threshold.  A retrieved item counts as leaked if the
passage holds the greater part of both its halves, question and answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read_table, shingles, word_hashes

#: Halves of fewer words may differ in one word instead: it alone can break most of their five-word runs.
SHORT = 14
#: Items per block of the index, and items per index; a longer benchmark takes several indexes.
BLOCK, PER_INDEX = 16, 20_000


def _runs(words: np.ndarray, size: int = 0) -> tuple[int, np.ndarray]:
    size = size or len(words)
    return size, np.unique(shingles(words, size))


def edits(half: np.ndarray, words: np.ndarray) -> int:
    """The least number of words to change, insert or leave out to find ``half`` somewhere in ``words``."""
    at = np.arange(len(words) + 1)
    least = np.zeros(len(words) + 1, int)
    for word in half:
        step = least + 1
        step[1:] = np.minimum(step[1:], least[:-1] + (words != word))
        least = np.minimum.accumulate(step - at) + at
    return int(least.min())


def build_index(items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75) -> dict:
    """Postings sorted by term, with the best score of every term in every block of items."""
    items = sorted(((i, w) for i, w in ((i, word_hashes(t)) for i, t in items) if len(w) >= 5), key=lambda x: (len(x[1]), x[0]))
    lengths = np.array([len(w) for _, w in items], float)
    of, words = np.repeat(np.arange(len(items)), lengths.astype(int)), np.concatenate([w for _, w in items]) if items else np.zeros(0, np.uint64)
    terms, term = np.unique(words, return_inverse=True)
    pair, tf = np.unique(term * max(len(items), 1) + of, return_counts=True)
    term, of = np.divmod(pair, max(len(items), 1))
    df = np.bincount(term, minlength=len(terms))
    score = np.log1p((len(items) - df[term] + 0.5) / (df[term] + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[of] / lengths.mean())) if items else np.zeros(0)
    blocks = -(-len(items) // BLOCK)
    slot, where = np.unique(term * max(blocks, 1) + of // BLOCK, return_inverse=True)
    best = np.zeros(len(slot))
    np.maximum.at(best, where, score)
    whole = np.bincount(of, score, len(items))
    parts = [[(*_runs(w), None)] if len(w) < 10 else [(*_runs(half, 5), half if len(half) < SHORT else None) for half in (w[: len(w) // 2], w[len(w) // 2 :])] for _, w in items]
    return {
        "ids": [i for i, _ in items], "terms": terms, "item": of, "score": score, "start": np.searchsorted(term, np.arange(len(terms) + 1)), "whole": whole,
        "block": slot % max(blocks, 1), "best": best, "block_start": np.searchsorted(slot // max(blocks, 1), np.arange(len(terms) + 1)),
        "least": np.array([whole[k * BLOCK : (k + 1) * BLOCK].min() for k in range(blocks)]), "parts": parts, "longest": int(lengths.max(initial=0)),
    }


def _gather(start: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The positions of all postings of the terms ``found``."""
    n = start[found + 1] - start[found]
    return np.repeat(start[found] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())


def retrieve(index: dict, terms: np.ndarray, share: float) -> np.ndarray:
    """Items whose score for the distinct ``terms`` reaches ``share`` of the score of their own text."""
    at = _gather(index["block_start"], terms)
    bound = np.bincount(index["block"][at], index["best"][at], len(index["least"]))
    blocks = bound >= share * index["least"]
    if not blocks.any():
        return np.zeros(0, int)
    at = _gather(index["start"], terms)
    at = at[blocks[index["item"][at] // BLOCK]]
    return np.flatnonzero(np.bincount(index["item"][at], index["score"][at], len(index["whole"])) >= share * index["whole"] - 1e-9)


def leaked_items(text: str | None, index: dict, share: float, overlap: float) -> list[int]:
    """The benchmark items that a text contains."""
    words = word_hashes(text) if text and index["ids"] else np.zeros(0, np.uint64)
    if not len(words):
        return []
    term = np.minimum(np.searchsorted(index["terms"], words), len(index["terms"]) - 1)
    term = np.where(index["terms"][term] == words, term, -1)
    step, found = index["longest"], set()
    for start in range(0, max(len(words) - step, 1), step):  # passages of twice the longest item hold every item whole
        known = np.unique(term[start : start + 2 * step])
        runs = {}
        for item in retrieve(index, known[known >= 0], share):
            parts = index["parts"][item]
            for size, _, _ in parts:
                if size not in runs:
                    runs[size] = shingles(words[start : start + 2 * step], size)
            if all(np.isin(own, runs[size]).mean() >= overlap or (half is not None and edits(half, words[start : start + 2 * step]) <= 1) for size, own, half in parts):
                found.add(index["ids"][item])
    return sorted(found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """``docs`` with ``leaked_items``, the sorted ``item_id`` of every benchmark item found in the text; replaces such a column.

    A passage retrieves an item if its BM25 score reaches ``share`` of the score of the
    item's own text, and holds it if it has ``overlap`` of the five-word runs of both its
    halves; a half of under ``SHORT`` words may also differ in one word.  Items of under ten words must occur word for word; those of under five words,
    without text or without id cannot be told from ordinary text and are never reported.
    NULL and empty texts hold nothing; all rows are kept.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    groups = max(1, -(-items.count() // PER_INDEX))
    found = []
    for group in range(groups):  # one, unless the benchmark has very many items
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        found.append(_finder(build_index([tuple(r) for r in rows]), share, overlap)("text"))
    return docs.withColumn("leaked_items", F.array_sort(F.array_distinct(F.concat(*found))))


def _finder(index: dict, share: float, overlap: float):
    @F.pandas_udf("array<long>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([leaked_items(t, index, share, overlap) for t in texts], dtype=object)

    return find


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the benchmark items it contains."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id", "leaked_items", (F.size("leaked_items") > 0).alias("contaminated"))
