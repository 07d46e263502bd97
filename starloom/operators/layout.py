"""Query-shaped table layout: one row per full key, grouped by partition key, sorted by clustering key.

A keyed table is written as Parquet files that each hold whole partition keys, in
key order, so a lookup by partition key touches one file and Parquet min/max
statistics skip the rest.  There is no folder per key: keys such as sessions or
titles are far too many for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.operators.loads import replace_table


def keyed_layout(df: DataFrame, partition_key: Sequence[str], clustering: Sequence[str], split_keys: bool = False) -> DataFrame:
    """Range-partition by the partition key and sort each partition by partition, then clustering key.

    Range partitioning keeps every row of one partition key in one task, and so in
    one file; adaptive execution may merge neighbouring ranges, never split them.  With
    ``split_keys`` ranges follow the clustering key too, so that a partition key with very many
    rows spans several neighbouring files.
    """
    return df.repartitionByRange(*partition_key, *(clustering if split_keys else ())).sortWithinPartitions(*partition_key, *clustering)


def write_keyed_table(
    df: DataFrame,
    table: str,
    partition_key: Sequence[str],
    clustering: Sequence[str],
    observation: Observation | None = None,
    split_keys: bool = False,
) -> None:
    """Make ``df`` (already one row per full key) the content of ``table``, in keyed layout.

    The same rows written again give the same content.  ``observation``, when
    given, receives the written row count as ``rows``.
    """
    def arrange(rows: DataFrame) -> DataFrame:
        rows = keyed_layout(rows, partition_key, clustering, split_keys)
        return rows if observation is None else rows.observe(observation, F.count(F.lit(1)).alias("rows"))

    # No file-size cap: a cap would split a partition key over several files.
    replace_table(df, table, arrange=arrange, options={"maxRecordsPerFile": "0"})
