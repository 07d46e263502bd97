"""Helpers shared by the training-data operators: folds, label samples and word hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import work_database, work_folder

#: Longest piece of text hashed at once, in characters; longer texts are hashed in pieces.
PIECE = 1 << 20
#: Lets Spark remove the shuffle files of a query when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Scripts written without spaces: South-East Asian ones, kana, and Chinese characters.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
_POWERS = np.cumprod(np.full(64, _ODD, np.uint64))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(key: str, parts: int) -> Column:
    """The fold, 0 to ``parts`` - 1, that a key's text falls in; -1 for a NULL key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts, F.lit(-1))


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, bound: int) -> DataFrame:
    """Texts and labels (``text``, ``label``) of at most ``bound`` labelled documents, chosen by hash of their id.

    The bound makes the label side small enough to broadcast, so the documents are not
    shuffled.  Conflicting labels of one id count as the larger one; NULL ids, labels and
    texts are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
        .groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
    )
    return (
        docs.where(F.col("text").isNotNull()).select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id").select("text", "label")
    )


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _kinds() -> np.ndarray:
    """By code point: 0 between words, 1 in a word (letters, their marks and digits), 2 a word of its own."""
    kinds = np.array([chr(c).isalnum() or unicodedata.category(chr(c))[0] == "M" for c in range(0x110000)], np.uint8)
    for first, last in _UNSPACED:
        kinds[first : last + 1] *= 2
    return kinds


def _pieces(text: str):
    start = 0
    while len(text) - start > PIECE:
        cut = text.rfind(" ", start, start + PIECE)
        end = cut if cut > start else start + PIECE
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order.  Words are runs of letters and digits; case does not count.

    In scripts written without spaces every character is a word.
    """
    out = []
    for piece in _pieces(text):
        piece = piece.lower()
        raw = np.frombuffer(piece.encode("ascii"), np.uint8) if piece.isascii() else np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        kind = _kinds()[raw]
        inside = kind > 0
        starts = inside.copy()
        starts[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == 2)
        letters, first = raw[inside], np.flatnonzero(starts[inside])
        if len(first):
            lengths = np.diff(first, append=len(letters))
            offset = np.arange(len(letters)) - np.repeat(first, lengths)
            out.append(mix(np.add.reduceat(letters * _POWERS[offset % 64], first) + lengths.astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash of every run of ``size`` words; of all words together when there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _ODD + words[k : len(words) - size + 1 + k]
    return mix(total)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffle files of a query as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def saved(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written below the shared checkpoint folder and read back, which cuts its lineage.

    Once the table stands, the shuffle files behind it serve nothing, so Spark removes them at
    once; a long job then needs the disk of its largest step and not that of all steps together.
    """
    path = work_folder(spark, purpose)
    with _shuffles_removed(spark):
        table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def saved_by_key(spark: SparkSession, table: DataFrame, keys: list[str], purpose: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``table`` dealt out by ``keys``, then changed row by row, and saved as :func:`saved` does.

    The saved rows stay dealt out (as a bucketed table), so joining them by ``keys`` does not shuffle them again.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{work_database(spark, purpose)}.rows"
    with _shuffles_removed(spark):
        dealt = change(table.repartition(parts, *keys))
        dealt.write.format("parquet").option("compression", "zstd").bucketBy(parts, *keys).saveAsTable(name)
    return spark.table(name)


def logistic_fit(x: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from ``x`` to the chance of ``positive``, by damped Newton steps."""
    n = positive.sum()
    target = np.where(positive, (n + 1) / (n + 2), 1 / (len(positive) - n + 2))
    x, w = np.stack((x, np.ones(len(x))), 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
    return float(w[0]), float(w[1])
