"""Row-level operators: one row per key, whole-row dedupe, empty-row removal, batch union.

"First" and "last" rows are always stated with explicit order columns; the order
of files in a folder is never relied upon.  Picking one row per key is written as
an aggregate of ``min``/``max`` over a struct whose leading fields are the order
columns.  The aggregate combines rows inside each task before the shuffle, so a
key that holds a large share of all rows reaches the reducer as one row per task
instead of as the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str] | None, pick) -> DataFrame:
    key = list(key)
    if values is None:
        values = [c for c in df.columns if c not in key]
    packed = F.struct(
        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
        F.struct(*[F.col(c) for c in values]).alias("_values"),
    )
    picked = df.groupBy(*key).agg(pick(packed).alias("_picked"))
    return picked.select(*key, *[F.col(f"_picked._values.{c}").alias(c) for c in values])


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the last row in ``order`` (ascending), NULLs included.

    Ties on the order columns are broken by the values themselves, so the result does
    not depend on partitioning.
    """
    return _pick_per_key(df, key, order, values, F.max)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the first row in ``order`` (ascending)."""
    return _pick_per_key(df, key, order, values, F.min)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed, NULL equal to NULL.

    Rows are dealt out first: where few rows repeat, a task would else keep nearly all
    the rows of its input split in memory before the shuffle.  Columns that hold fractions
    are left out of that, since Spark compares them in another form than it hashes them.
    """
    plain = [c for c, kind in df.dtypes if kind in ("string", "bigint", "int", "date", "timestamp", "boolean")]
    return df.repartition(*plain).distinct() if plain else df.distinct()


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Rows in which every column is NULL (or NaN) are removed."""
    return df.dropna(how="all")


def drop_incomplete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with NULL in any of the ``required`` columns are removed (NaN is a value here)."""
    for c in required:
        df = df.where(F.col(c).isNotNull())
    return df


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns become NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``: a checkable preview instead of "any n rows"."""
    return df.orderBy(*order).limit(n)
