"""Mix sources to target weights: tempered shares realised as permutations of blocks.

A source's weight is its share of all tokens raised to an exponent and normalised.  The
largest exponent that meets the wanted entropy and the repetition limit is found by
bisection.  Each source is dealt into blocks by hash; whole passes and then whole blocks
in permuted order fill its budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCKS = 1024


def tempered_weights(tokens: np.ndarray, budget: float, entropy: float, max_passes: float) -> np.ndarray:
    """Weights of sources with so many tokens each.

    ``entropy`` is the least wanted entropy as a share of the greatest possible one.  Flatter
    weights repeat small sources more; where both wishes conflict, the repetition limit
    (``max_passes`` over a source, or the budget's own number if larger) wins.
    """
    share = tokens / tokens.sum()

    def weights(exponent: float) -> np.ndarray:
        w = share**exponent
        return w / w.sum()

    def bisect(meets) -> float:
        """Between 0 (even weights) and 1 (natural ones), where ``meets`` turns from False to True."""
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if meets(middle) else (middle, high)
        return high

    even = max(np.log(len(tokens)), 1e-12)
    spread = lambda e: -(weights(e) * np.log(weights(e))).sum() / even
    flat_enough = 1.0 if spread(1.0) >= entropy else bisect(lambda e: spread(e) < entropy)
    limit = max(max_passes, budget / tokens.sum() * (1 + 1e-9))
    repeats = lambda e: (weights(e) * budget / tokens).max()
    return weights(max(flat_enough, 0.0 if repeats(0.0) <= limit else bisect(lambda e: repeats(e) <= limit)))


def mix_sources(docs: DataFrame, budget: float | None = None, entropy: float = 0.98, max_passes: float = 4.0) -> DataFrame:
    """``docs`` repeated or thinned to the weights, with ``mix_pass`` (from 0), ``mix_block`` and ``mix_weight``.

    ``budget`` is the number of tokens (words) wanted, all tokens of ``docs`` by default.
    Each source takes whole blocks and draws the rest from one more, so it meets its share but for
    the chance of those draws, also when many of its rows are the same.  NULL is a source of its own.  Texts without words cost nothing and come in every whole pass, at
    least once.  Columns named like the new ones are replaced; repeated rows count singly.
    An empty table stays empty.
    """
    docs = docs.drop("mix_pass", "mix_block", "mix_weight")
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("origin"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).alias("block"),
    )
    blocks = rows.groupBy("origin", "block").agg(F.sum("tokens").alias("tokens"))
    sources = blocks.groupBy("origin").agg(F.sum("tokens").alias("tokens")).orderBy("origin").toPandas()  # one row per source
    held = sources[sources["tokens"] > 0]
    tokens = held["tokens"].to_numpy(float)
    wanted = float(budget or tokens.sum())
    weights = tempered_weights(tokens, wanted, entropy, max_passes) if len(held) else tokens
    plan = [(o, float(w), float(w * wanted / t), float(t)) for o, w, t in zip(held["origin"], weights, tokens, strict=True)]
    plan += [(o, 0.0, 1.0, 0.0) for o in sources.loc[sources["tokens"] == 0, "origin"]]
    weighted = F.broadcast(docs.sparkSession.createDataFrame(plan, "origin string, weight double, passes double, total double"))
    # at most BLOCKS rows per source are ordered here, whatever the number of documents
    order = Window.partitionBy("origin").orderBy(F.xxhash64("origin", "block"), "block")
    filled = blocks.withColumn("before", F.sum("tokens").over(order) - F.col("tokens")).join(weighted, "origin")
    part = (F.col("passes") - F.floor("passes")) * F.col("total") - F.col("before")
    filled = filled.select(
        "origin", "block", "weight", F.floor("passes").alias("whole"),
        F.when(F.col("tokens") > 0, F.least(F.greatest(part / F.col("tokens"), F.lit(0.0)), F.lit(1.0))).otherwise(0.0).alias("share"),
    )
    # within the one block that is taken in part every row is drawn on its own, so that rows that repeat a document are too
    times = F.when(F.col("tokens") == 0, F.greatest("whole", F.lit(1))).otherwise(F.col("whole") + (F.rand(7) < F.col("share")).cast("long"))
    dealt = rows.join(F.broadcast(filled), ["origin", "block"]).withColumn("times", times).where("times > 0")
    return dealt.select("row", F.explode(F.sequence(F.lit(0), F.col("times").cast("int") - 1)).alias("mix_pass"), F.col("block").cast("int").alias("mix_block"), F.col("weight").alias("mix_weight")).select(
        "row.*", "mix_pass", "mix_block", "mix_weight"
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents mixed to flatter source weights."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
