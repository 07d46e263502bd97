"""From raw documents to a training mix: filter, deduplicate, decontaminate and weight.

Each stage takes a session, the documents kept so far and the folder of raw tables
(``labels`` and ``benchmark`` are read from it).  Its result is written to a table in the
shared checkpoint folder before the next stage reads it, so a lost executor repeats little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, mixing, near_duplicates, repeated_passages, toxicity
from starloom.llm.common import read_table, saved


def _kept(docs: DataFrame, judge, keep: Column) -> DataFrame:
    """The documents whose judged text meets ``keep``, with their own columns, whatever the judge adds."""
    judged = judge(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text"))
    return judged.where(keep).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return _kept(docs, lambda d: toxicity.score(d, model), F.col("toxicity") < 0.5)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with earlier ones."""
    return repeated_passages.remove_repeated_passages(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_per_group(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _kept(docs, lambda d: decontamination.find_leaks(d, benchmark), F.size("leaked_items") == 0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
