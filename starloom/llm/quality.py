"""Text quality from document statistics: ridge regression on random Fourier features.

The features approximate a Gaussian kernel over statistics such as word length,
repetition and punctuation.  Every task sums its part of the normal equations; isotonic
regression turns the fitted value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import fold, labelled_texts, read_table, shingles, word_hashes


def statistics(text: str | None) -> np.ndarray:
    """Measures of a text that do not depend on its topic; all are 0 for an empty one."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = word_hashes(text or "")
    if not len(raw) or not len(words):
        return np.zeros(16)
    n, counts = len(raw), np.bincount(raw, minlength=256)
    share = lambda chars: sum(int(counts[ord(c)]) for c in chars) / n
    _, times = np.unique(words, return_counts=True)
    lines = int(counts[10]) + 1
    upper, digits = counts[65:91].sum() / n, counts[48:58].sum() / n
    marks = share("!?*#%&$@+=~^_")
    return np.array([
        np.log1p(len(words)), n / len(words), len(times) / len(words), np.log(times.max() / len(words)), (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0,
        len(np.unique(shingles(words, 3))) / max(1, len(words) - 2), upper, digits, np.sqrt(marks), np.sqrt(share("|<>{}[]\\/")), share("."), share(","),
        np.log(len(words) / lines), np.sqrt(share(":;\"'()-")), share(" "), (counts[128:].sum()) / n,
    ])


def _features(texts: Iterable[str | None], model: dict) -> np.ndarray:
    x = (np.stack([statistics(t) for t in texts]) - model["mean"]) / model["spread"]
    waves = np.clip(x, -8, 8) @ model["directions"] + model["phases"]
    return np.hstack((np.cos(waves) * np.sqrt(2 / waves.shape[1]), np.ones((len(x), 1))))


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step curve closest to ``y``, by pooling neighbours out of order.

    Equal ``x`` form one pool from the start, so the order of the rows doesn't matter.
    """
    places, at = np.unique(x, return_inverse=True)
    pools: list[list[float]] = []
    for place, value, times in zip(places, np.bincount(at, y), np.bincount(at), strict=True):
        pools.append([place, place, float(value), float(times)])
        while len(pools) > 1 and pools[-2][2] / pools[-2][3] >= pools[-1][2] / pools[-1][3]:
            _, end, total, n = pools.pop()
            pools[-1] = [pools[-1][0], end, pools[-1][2] + total, pools[-1][3] + n]
    # one more example of each kind keeps small pools away from 0 and 1
    return np.array([p[k] for p in pools for k in (0, 1)]), np.array([(p[2] + 0.5) / (p[3] + 1) for p in pools for _ in (0, 1)])


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, waves: int = 256, width: float = 3.0, ridge: float = 0.3) -> dict:
    """A model from at most ``max_documents`` labelled documents; without any, every text scores 0.5."""
    sample = labelled_texts(docs, labels, "quality", max_documents)

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [statistics(t) for t in batch["text"]]})

    measured = sample.mapInPandas(measure, "x array<double>").select(F.posexplode("x"))
    table = measured.groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("spread")).orderBy("pos").toPandas()
    if table.empty:
        return {"weights": None}
    random = np.random.default_rng(7)
    model = {"mean": table["mean"].to_numpy(), "spread": np.maximum(table["spread"].to_numpy(), 1e-6)}
    model |= {"directions": random.normal(size=(len(table), waves)) / width, "phases": random.uniform(0, 2 * np.pi, waves)}

    def equations(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """This task's share of the normal equations, a row of the matrix each; the last column is the right side."""
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            z = _features(batch["text"], model)
            total += z.T @ np.column_stack((z, batch["label"] > 0))
        yield pd.DataFrame({"row": np.arange(waves + 1), "part": list(total)})

    add = lambda rows: pd.DataFrame({"row": rows["row"][:1], "part": [np.sum(np.stack(rows["part"]), axis=0)]})
    parts = sample.mapInPandas(equations, "row int, part array<double>").groupBy("row").applyInPandas(add, "row int, part array<double>")
    total = np.stack(parts.orderBy("row").toPandas()["part"])
    model["weights"] = np.linalg.solve(total[:, :-1] + ridge * np.eye(waves + 1), total[:, -1])
    judged = sample.select("label", _raw(model)("text").alias("value")).toPandas()
    model["at"], model["chance"] = isotonic(judged["value"].to_numpy(), (judged["label"] > 0).to_numpy())
    return model


def _raw(model: dict, calibrated: bool = False):
    @F.pandas_udf("double")
    def value(texts: pd.Series) -> pd.Series:
        if model["weights"] is None:
            return pd.Series(0.5, index=texts.index)
        fitted = _features(texts, model) @ model["weights"] if len(texts) else np.zeros(0)
        return pd.Series(np.interp(fitted, model["at"], model["chance"]) if calibrated else fitted)

    return value


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1), replacing such a column.  NULL texts score as empty ones; rows are kept."""
    return docs.withColumn("quality_score", _raw(model, calibrated=True)("text"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels outside the held-out third of the ids."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = train(docs, labels.where(fold("doc_id", 3) != 1))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    )
