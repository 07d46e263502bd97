"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle sends arrivals at a rate equal to its count; each register keeps the
shingle that arrives first.  Two texts agree in a register with a chance equal to their
probability Jaccard similarity.  Texts that repeat shingles get a second signature with
equal rates, which does the same for the similarity of shingle sets.  Bands of registers
propose pairs, the exact similarities verify them, and connected texts form a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starloom.llm.common import mix, read_table, saved, shingles, word_hashes

REGISTERS = 256
#: 42 bands of 6 registers miss a pair of similarity 0.8 about three times in a million.
BANDS, ROWS = 42, 6
#: Texts of a band up to which all pairs are compared.
SMALL = 32
#: Slots in which shingles are counted to tell rare ones, a power of two; they bound what the Spark driver receives.
SLOTS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def first_arrivals(items: np.ndarray, rates: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The item that arrives first in each register (a power of two of them, 2,048 at most).

    Arrivals of an item form a Poisson process; an item is dropped as soon as its next
    arrival would come after every register's first one.
    """
    best, winner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    clock, done = np.zeros(len(items)), 0
    while len(items):
        step = max(1, int(registers * (np.log(registers) + 3) / len(items)))
        seeds = mix(items[:, None] + np.arange(done + 1, done + step + 1, dtype=np.uint64) * _STEP)
        gaps = -np.log(((seeds >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / rates[:, None]
        times = clock[:, None] + np.cumsum(gaps, axis=1)
        slots = (seeds & np.uint64(registers - 1)).astype(int)
        row, column = np.nonzero(times < best[slots])
        order = np.argsort(-times[row, column], kind="stable")  # the earliest is written last and stays
        row, column = row[order], column[order]
        best[slots[row, column]] = times[row, column]
        winner[slots[row, column]] = items[row]
        going = times[:, -1] < best.max()
        items, rates, clock, done = items[going], rates[going], times[going, -1], done + step
    return winner


def _band_keys(items: np.ndarray, rates: np.ndarray) -> np.ndarray:
    rows = first_arrivals(items, rates)[: BANDS * ROWS].reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * _STEP + column)
    return key


def _bands(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The band keys of every text that has words."""
    for batch in batches:
        out = []
        for text in batch["text"]:
            found, counts = np.unique(shingles(word_hashes(text)), return_counts=True)
            if not len(found):
                out.append(None)
                continue
            keys = [_band_keys(found, counts.astype(float))]
            if counts.min() < counts.max():  # with equal counts both signatures are the same
                keys.append(_band_keys(found, np.ones(len(found))))
            out.append(np.unique(np.concatenate(keys)).view(np.int64))
        yield pd.DataFrame({"node": batch["node"], "bands": out}).dropna()


def _shingle_sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct shingles of every text, 8 bytes each, followed by their counts, 4 bytes each."""
    for batch in batches:
        found = [np.unique(shingles(word_hashes(t)), return_counts=True) for t in batch["text"]]
        yield pd.DataFrame({"node": batch["node"], "shingles": [s.tobytes() + n.astype(np.uint32).tobytes() for s, n in found]})


def similarities(x: np.ndarray, x_counts: np.ndarray, y: np.ndarray, y_counts: np.ndarray) -> tuple[float, float]:
    """Jaccard similarity of two shingle sets, and probability Jaccard similarity of their counts."""
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    of_sets = len(both) / (len(x) + len(y) - len(both))
    a, b = x_counts[i].astype(float), y_counts[j].astype(float)
    order = np.argsort(a / b, kind="stable")
    a, b = a[order], b[order]
    # a shingle comes first in both texts against those of larger ratio in x and of smaller ratio in y
    above = x_counts.sum() - np.concatenate(([0.0], np.cumsum(a)))[:-1]
    below = y_counts.sum() - b.sum() + np.concatenate(([0.0], np.cumsum(b)))[:-1]
    return of_sets, float((1 / (above / a + below / b)).sum())


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    def read(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        n = len(packed) // 12
        return np.frombuffer(packed, np.uint64, n), np.frombuffer(packed, np.uint32, n, 8 * n)

    return pd.Series([max(similarities(*read(a), *read(b))) for a, b in zip(left, right, strict=True)], dtype=float)


def _similar(spark: SparkSession, texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets or counts are at least so similar."""
    pairs = saved(spark, pairs.distinct(), "near-candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = texts.join(wanted, "node", "left_semi").mapInPandas(_shingle_sets, "node long, shingles binary").dropDuplicates(["node"])
    sets = saved(spark, sets, "near-shingles")
    return saved(
        spark,
        pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        .where(_similarity("left", "right") >= similarity).select("a", "b"),
        "near-links",
    )


def _slot_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many distinct shingles of the texts fall in each of ``SLOTS`` slots."""
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(total, _slots(np.unique(shingles(word_hashes(text)))), 1)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"slot": used, "n": total[used]})


def _slots(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64(SLOTS - 1)).astype(np.int64)


def _rare_first(frequency: np.ndarray, similarity: float):
    """Lists the rare shingles of every text, of which two texts so similar share at least one.

    With each shingle come the shares of the text's counts (``mass``) and of its set
    (``rest``) from that shingle on, which bound what two texts can still have in common.
    """

    def of(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, text in zip(batch["node"], batch["text"], strict=True):
                found, counts = np.unique(shingles(word_hashes(text)), return_counts=True)
                order = np.lexsort((found, frequency[_slots(found)]))
                mass = 1 - (np.cumsum(counts[order]) - counts[order]) / max(counts.sum(), 1)
                rest = 1 - np.arange(len(found)) / max(len(found), 1)
                held = np.maximum(mass, rest) >= similarity - 1e-9
                yield pd.DataFrame({"node": node, "shingle": found[order][held].view(np.int64), "mass": mass[held], "rest": rest[held] * len(found), "size": float(len(found))})

    return of


def _pairs_by_rare_shingles(spark: SparkSession, texts: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs of ``nodes`` of different ``root``, among them all that are at least so similar.

    Shingles are ordered by their frequency in all these texts, counted in a fixed number of
    slots; any order finds all pairs, and this one keeps the texts that share a listed shingle few.
    """
    held = texts.join(nodes, "node", "left_semi")
    slots = held.mapInPandas(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(SLOTS, np.int64)
    frequency[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    listed = "node long, shingle long, mass double, rest double, size double"
    found = held.mapInPandas(_rare_first(frequency, similarity), listed).dropDuplicates(["shingle", "node"])
    found = saved(spark, found.join(nodes, "node"), "near-rare")
    shared = found.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    found = found.join(shared, "shingle")
    x, y = found.alias("x"), found.alias("y")
    # the first shared shingle of a similar pair meets the bound of sets or that of counts
    t = similarity
    alike = (F.col("x.rest") >= t / (1 + t) * (F.col("x.size") + F.col("y.size")) - 1e-6) & (F.col("y.rest") >= t / (1 + t) * (F.col("x.size") + F.col("y.size")) - 1e-6)
    alike = alike | ((F.col("x.mass") + F.col("y.mass") >= 3 * t - t * t - 1e-9) & (F.least("x.mass", "y.mass") >= t - 1e-9))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root")) & alike).select("x.node", "y.node").distinct()


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The group (``root``) of every node that has a link (``a``, ``b``).

    Every node moves to its least neighbour and links are drawn anew between the places
    reached, until none is left; nothing but the loop's end is decided on the Spark driver.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    links = saved(spark, both(links), "near-edges")
    places = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not links.isEmpty():
        moves = saved(spark, links.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "near-moves")
        places = saved(
            spark, places.join(moves, places["root"] == moves["a"], "left").select("node", F.coalesce("to", "root").alias("root")), "near-places"
        )
        drawn = links.join(moves, "a").select("b", F.col("to").alias("x")).join(moves.withColumnRenamed("a", "b"), "b")
        links = saved(spark, both(drawn.select(F.col("x").alias("a"), F.col("to").alias("b"))), "near-edges")
    return places


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are not in one group yet."""
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")), side, "left")
    return pairs.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")


def text_groups(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Groups (``node``, ``root``) of different texts, a node being the ``xxhash64`` of a text.

    Every text is first compared with the least text of all its bands, then with the least
    text of each band that is still in another group.  Bands whose
    texts are then still in different groups are looked at again: every pair across groups
    in bands of up to ``SMALL`` texts, and in larger ones every pair that rare shingles do
    not rule out.  Such large bands come from passages that very many texts share.
    """
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("node"), "text")
    keys = saved(
        spark, texts.mapInPandas(_bands, "node long, bands array<long>").groupBy("node").agg(F.first("bands").alias("bands")), "near-bands"
    ).select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").drop("last")
    shared = saved(spark, keys.join(shared, "band"), "near-shared")
    pairs = shared.where("a != node").select("a", F.col("node").alias("b"))
    links = _similar(spark, texts, pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), similarity)
    links = links.union(_similar(spark, texts, _apart(pairs.distinct(), connected(spark, links)), similarity))
    groups = connected(spark, links)

    placed = shared.join(groups, "node", "left").select("band", "a", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").drop("low", "high")
    mixed = saved(spark, placed.join(mixed, "band"), "near-mixed")
    small, large = mixed.where(F.col("n") <= SMALL), mixed.where(F.col("n") > SMALL)
    left = small.where("node != a").select("band", F.col("node").alias("x"), F.col("root").alias("of_x"))
    pairs = left.join(small, "band").where("x < node and of_x != root").select("x", "node")
    large = saved(spark, large.select("node", "root").distinct(), "near-large")
    if not large.isEmpty():
        pairs = pairs.union(_pairs_by_rare_shingles(spark, texts, large, similarity))
    more = _similar(spark, texts, pairs.toDF("a", "b"), similarity)
    return groups if more.isEmpty() else connected(spark, links.union(more))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, its group (the least ``doc_id`` in it) and the group's number of documents.

    Copies and texts linked by a similarity of ``similarity`` or more, of their shingle
    sets or of their shingle counts, share a group.  A text that is NULL or has no words is alone.  A document without an id takes
    its group's id; repeated rows stay repeated.
    """
    nodes = saved(spark, docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(False)).alias("words")), "near-documents")
    groups = text_groups(spark, docs, similarity)
    per_text = nodes.where("words").groupBy("text_key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    per_text = per_text.join(groups, F.col("text_key") == groups["node"], "left").select("text_key", "least", "n", F.coalesce("root", "text_key").alias("root"))
    per_text = saved(spark, per_text, "near-texts")
    whole = per_text.groupBy("root").agg(F.min("least").alias("group_id"), F.sum("n").alias("group_size"))
    found = per_text.join(whole, "root").select("text_key", "root", "group_id", "group_size", F.lit(True).alias("words"))
    return nodes.join(found, ["text_key", "words"], "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_key", "root"
    )


def one_per_group(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least id, or a single row of it if repeated."""
    groups = near_duplicate_groups(spark, docs, similarity).where("group_size > 1")
    # groups are told apart by their root: two of them can have the same least id, or none
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")).alias("kept"))
    grouped = saved(
        spark,
        groups.select("text_key", "root").distinct().join(first, "root").select("text_key", "root", F.col("kept.doc_id").alias("id"), F.col("kept.text_key").alias("key")),
        "near-kept",
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_key"))
    alone = rows.join(grouped, "text_key", "left_anti")
    kept = rows.join(grouped.where("text_key = key"), "text_key").where(F.col("row.doc_id").eqNullSafe(F.col("id"))).dropDuplicates(["root"])
    return alone.select("row.*").union(kept.select("row.*"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark, read_table(spark, sf_dir, "documents")).drop("text_key", "root")
