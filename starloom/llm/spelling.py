"""Spelling variants: words that differ by one letter, and the commoner form that each belongs to.

Words with one difference share all but one third of their letters, so only words that share
the other two thirds meet.  They are compared in dense blocks of code points: the common
prefix and suffix together reach the longer length minus one exactly if one letter differs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import saved

#: Runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Most words of a block, and most code points compared at once.
BLOCK, CELLS = 1024, 1 << 20
_THIRDS = 3


def lower_ascii(word: Column) -> Column:
    """``word`` with only A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in ``text``; a NULL text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def word_counts(words: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """``word`` and ``n`` for words of at least ``letters`` letters that occur at least ``times`` times."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _cut(size: Column, third: int) -> Column:
    return F.floor(size * third / _THIRDS).cast("int")


def _blocks(counts: DataFrame) -> DataFrame:
    """``size``, ``third`` and ``words`` (``word``, ``n``, ``block``) of all words to compare, in blocks of bounded size.

    ``size`` is the length of the shorter word of a pair.  Words that share all but the given
    third meet; where more than :data:`BLOCK` do, every two of their blocks meet once.
    """
    sizes = counts.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    size = F.col("size")
    rest = [F.concat(F.substring("word", F.lit(1), _cut(size, k)), F.right("word", size - _cut(size, k + 1))) for k in range(_THIRDS)]
    keys = F.array(*[F.struct(F.lit(k).alias("third"), F.xxhash64(size, F.lit(k), r).alias("rest")) for k, r in enumerate(rest)])
    keyed = sizes.select("word", "n", "size", F.inline(keys))
    crowds = keyed.groupBy("size", "third", "rest").agg(F.count("*").alias("held")).where(F.col("held") > 1)
    met = keyed.join(crowds, ["size", "third", "rest"])
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    met = met.withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    tile = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return met.groupBy("size", "third", "rest", *tile).agg(F.collect_list(F.struct("word", "n", "block")).alias("words")).where(F.size("words") > 1).select(
        "size", "third", (F.col("low") < F.col("high")).alias("apart"), "words")


def one_letter_apart(words: list[str], size: int, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the pairs of ``words`` (positions ``first``, ``second``) differ by one letter, and where they first differ.

    Words have ``size`` or one more letters; pairs without a word of ``size`` letters don't count.
    """
    padded = lambda all_words: np.array(all_words, f"U{size + 1}").view(np.uint32).reshape(len(all_words), -1)
    forward, backward = padded(words), padded([w[::-1] for w in words])
    length = np.fromiter(map(len, words), int, len(words))
    near, prefix = np.zeros(len(first), bool), np.zeros(len(first), int)
    step = max(1, CELLS // (size + 1))
    for start in range(0, len(first), step):
        a, b = first[start : start + step], second[start : start + step]
        prefix[start : start + step] = (forward[a] != forward[b]).argmax(axis=1)
        suffix = (backward[a] != backward[b]).argmax(axis=1)
        longer = np.maximum(length[a], length[b])
        near[start : start + step] = (prefix[start : start + step] + suffix >= longer - 1) & (np.minimum(length[a], length[b]) == size)
    return near, prefix


def _pairs(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of every two members of consecutive groups of the given sizes, in bounded portions."""
    after = np.concatenate([np.arange(s - 1, -1, -1) for s in sizes])
    total = np.cumsum(after)
    start = 0
    while start < len(after):
        end = max(start + 1, int(np.searchsorted(total, total[start] - after[start] + CELLS // 8, "right")))
        some = after[start:end]
        first = np.repeat(np.arange(start, end), some)
        yield first, first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(some) - some, some)
        start = end


def _near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words (``word``, ``near``, ``near_n``) of all blocks, each pair in both directions."""
    for batch in batches:
        size, third, apart = (np.asarray(batch.column(c)) if c != "apart" else batch.column(c).to_numpy(zero_copy_only=False) for c in ("size", "third", "apart"))
        lists = batch.column("words")
        ends, members = np.asarray(lists.offsets), lists.values
        texts, counts, block = (members.field(i) for i in range(3))
        for kind in np.unique(size * _THIRDS + third):
            s, k = divmod(int(kind), _THIRDS)
            groups = np.flatnonzero((size == s) & (third == k))
            held = ends[groups + 1] - ends[groups]
            at = np.concatenate([np.arange(ends[g], ends[g + 1]) for g in groups])
            words, n, own = texts.take(pa.array(at)).to_pylist(), np.asarray(counts)[at], np.asarray(block)[at]
            across = np.repeat(apart[groups], held)
            for a, b in _pairs(held):
                keep = ~across[a] | (own[a] != own[b])
                a, b = a[keep], b[keep]
                near, prefix = one_letter_apart(words, s, a, b)
                place = np.minimum(prefix, s - 1)
                near &= (place >= s * k // _THIRDS) & (place < s * (k + 1) // _THIRDS)  # each pair in one third only
                a, b = np.concatenate((a[near], b[near])), np.concatenate((b[near], a[near]))
                yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in a], pa.string()), pa.array([words[i] for i in b], pa.string()), pa.array(n[b])], ["word", "near", "near_n"])


def near_words(counts: DataFrame) -> DataFrame:
    """Every word with each word that has one letter more, less or changed: ``word``, ``near``, ``near_n``."""
    return _blocks(counts).mapInArrow(_near_in_blocks, "word string, near string, near_n long")


def spelling_forms(spark: SparkSession, words: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """The commoner form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has a row for each occurrence of ``word``; NULL words and other columns are
    ignored.  Words count from ``letters`` letters and ``times`` occurrences on.  ``form`` is the
    commonest near word, the least of several, if it occurs at least twice as often as the word;
    else NULL.  ``root`` is the last form that following forms leads to, or the word itself.
    An empty table gives no rows.
    """
    counts = saved(spark, word_counts(words, letters, times), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    forms = counts.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n"))
    forms = saved(spark, forms, "word-forms")
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # every round doubles the length of the paths followed, and counts double along a path
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(spark, links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        moved = links.where("moved").limit(1).count()
        links = links.drop("moved")
        if not moved:
            break
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
