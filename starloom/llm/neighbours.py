"""Nearest neighbours by inner product with learned partitions.

The neighbour graph of a sample is cut into balanced parts that keep neighbours together.
A softmax classifier learns the parts and places every vector; queries go to their most
probable parts, as many as the sample needs for the wanted recall, and are ranked exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read_table, saved

#: Most candidates and most queries that meet in one task.
CANDIDATES, QUERIES = 20_000, 2_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def balanced_parts(near: np.ndarray, start: np.ndarray, parts: int, slack: float = 1.1, rounds: int = 10) -> np.ndarray:
    """Parts of a graph (row: a vertex's neighbours) of at most ``slack`` times the mean size, with few links between them."""
    n, part = len(near), start
    room = int(np.ceil(slack * n / parts))
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        votes[np.arange(n), part] += 0.5
        free, part = np.full(parts, room), part.copy()
        for v in np.argsort(-votes.max(1), kind="stable"):  # the surest vertices choose first
            part[v] = max(np.flatnonzero(free), key=lambda p: votes[v, p])
            free[part[v]] -= 1
    return part


def fit(sample: np.ndarray, parts: int = 16, neighbours: int = 20, recall: float = 0.97) -> dict:
    """A router from a sample of vectors: classifier weights and the number of parts to search."""
    x = sample / np.linalg.norm(sample, axis=1).mean()
    parts = max(1, min(parts, len(x) // (2 * neighbours)))
    if parts == 1:
        return {"weights": np.zeros((x.shape[1] + 1, 1)), "probes": 1}
    scores = (x @ x.T).astype(np.float32)
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, neighbours, axis=1)[:, :neighbours]
    random = np.random.default_rng(5)
    start = (np.argsort(np.argsort(x @ random.normal(size=x.shape[1]), kind="stable")) * parts) // len(x)
    part = balanced_parts(near, start, parts)
    inputs, wanted = np.column_stack((x, np.ones(len(x)))), np.eye(parts)[part]
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(400):
        odds = inputs @ weights
        odds = np.exp(odds - odds.max(1, keepdims=True))
        speed = 0.9 * speed + inputs.T @ (wanted - odds / odds.sum(1, keepdims=True)) / len(x) - 1e-4 * weights
        weights = weights + 2.0 * speed
    order = np.argsort(-(inputs @ weights), axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    needed = np.sort(np.take_along_axis(rank, order[:, 0][near], axis=1).ravel())
    weights[:-1] /= np.linalg.norm(sample, axis=1).mean()
    return {"weights": weights, "probes": int(needed[int(recall * (len(needed) - 1))]) + 1}


def _route(router: dict, count: int):
    @F.pandas_udf("array<int>")
    def route(vectors: pd.Series) -> pd.Series:
        x = np.stack(vectors).astype(float) if len(vectors) else np.zeros((0, len(router["weights"]) - 1))
        odds = x @ router["weights"][:-1] + router["weights"][-1]
        return pd.Series(list(np.argsort(-odds, axis=1, kind="stable")[:, :count].astype(np.int32)), dtype=object)

    return route


def _rank(k: int):
    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        queries, candidates, out = rows[rows["asks"]], rows[~rows["asks"]], []
        if len(queries) and len(candidates):
            c, ids = np.stack(candidates["vector"]).astype(float), candidates["vec_id"].to_numpy()
            for start in range(0, len(queries), 128):
                some = queries.iloc[start : start + 128]
                q = np.stack(some["vector"]).astype(float)
                rough = q @ c.T
                for own, vector, row in zip(some["vec_id"], q, rough, strict=True):
                    row[ids == own] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    # equal vectors must get equal scores, which a matrix product does not promise
                    at = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (ids != own)) if np.isfinite(least) else np.flatnonzero(ids != own)
                    exact = (c[at] * vector).sum(axis=1)
                    best = np.lexsort((ids[at], -exact))[:k]
                    out.append(pd.DataFrame({"query_id": own, "vec_id": ids[at][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return rank


def nearest(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20, sample: int = 4_096, parts: int = 16) -> DataFrame:
    """The ``k`` nearest vectors of every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  The router is
    fitted on at most ``sample`` vectors, chosen by hash; every vector is indexed.  Unusable
    vectors, those of another length than most of the sample, and NULL ids take no part.  Of
    rows that repeat an id the one with the least vector counts.  Ties go to the smaller id.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("vector"))
    rows = saved(spark, rows.withColumn("asks", F.coalesce(is_query, F.lit(False))), "vectors")
    chosen = [np.array(r[0], float) for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()]
    sizes = pd.Series([len(v) for v in chosen], dtype=int)
    length = int(sizes.mode().iloc[0]) if len(sizes) else 1
    router = fit(np.stack([v for v in chosen if len(v) == length]), parts, k) if chosen else {"weights": np.zeros((2, 1)), "probes": 1}
    routed = rows.where(F.size("vector") == length).withColumn("parts", _route(router, router["probes"])("vector"))
    routed = saved(spark, routed, "routed-vectors")

    held = routed.groupBy(F.get("parts", F.lit(0)).alias("part")).agg(F.ceil(F.count("*") / CANDIDATES).cast("int").alias("c_blocks"))
    asked = routed.where("asks").select(F.explode("parts").alias("part")).groupBy("part").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("q_blocks"))
    blocks = F.broadcast(held.join(asked, "part"))  # one row per part
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    candidates = routed.select("vec_id", "vector", F.get("parts", F.lit(0)).alias("part")).join(blocks, "part")
    candidates = candidates.select("part", block("c_blocks").alias("c"), every("q_blocks").alias("q"), "vec_id", "vector", F.lit(False).alias("asks"))
    queries = routed.where("asks").select("vec_id", "vector", F.explode("parts").alias("part")).join(blocks, "part")
    queries = queries.select("part", every("c_blocks").alias("c"), block("q_blocks").alias("q"), "vec_id", "vector", F.lit(True).alias("asks"))
    found = queries.union(candidates).groupBy("part", "c", "q").applyInPandas(_rank(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark, read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
