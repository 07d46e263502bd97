"""Load modes for tables: replace, append by position, upsert, insert-ignore, new keys only, dense
ids and per-partition replacement.

Tables are Spark's own, named ``database.table``; their names survive the session when it has a
persistent catalog.  Spark checks column counts and types before it writes anything, so a
mistyped load leaves its target alone.  Content that replaces an existing table is computed in
full first, in the shared checkpoint folder, so a query that fails leaves the table as it was
(and may read the table that it replaces).  A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.rows import first_per_key, latest_per_key
from starloom.session import work_folder

LOAD_MODES = ("append", "replace")


class LoadError(ValueError):
    """A load that was rejected before touching its target."""


def stored_copy(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: computed once, however often it is used."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current(spark: SparkSession, table: str) -> DataFrame:
    """``table`` as last written, also when another session (such as a stream's) wrote it."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = (), arrange: Callable[[DataFrame], DataFrame] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Make ``df`` the content of ``table``, creating the table when it is missing.

    A partitioned table gets a few files per partition: rows are gathered by partition, and
    large partitions are split.  ``arrange`` lays the rows out in another way for the write;
    ``options`` go to the Parquet writer.
    """
    if df.sparkSession.catalog.tableExists(table):
        df = stored_copy(df, "replacement")
    df = arrange(df) if arrange else df.hint("rebalance", *partition_by) if partition_by else df
    writer = df.write.format("parquet").mode("overwrite").options(**(options or {}))
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(table)


def replace_tables(tables: dict[str, tuple[DataFrame, Sequence[str]]], database: str) -> None:
    """Replace several tables of ``database``; all contents are computed before the first table changes.

    ``tables`` maps a table name to (content, partition columns).
    """
    ready = {name: (stored_copy(df, name), parts) for name, (df, parts) in tables.items()}
    for name, (df, parts) in ready.items():
        df = df.hint("rebalance", *parts) if parts else df
        writer = df.write.format("parquet").mode("overwrite")
        (writer.partitionBy(*parts) if parts else writer).saveAsTable(f"{database}.{name}")


def append_table(df: DataFrame, table: str) -> None:
    """Add the rows of ``df`` to ``table`` by column name, creating the table when it is missing."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.select(*spark.table(table).columns).write.insertInto(table)
    else:
        replace_table(df, table)


def to_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``df`` matched to ``schema`` by position, renamed and cast to the declared types.

    The cast is strict: a value the declared type cannot hold fails the load rather than
    turning into NULL.
    """
    if len(df.columns) != len(schema.fields):
        raise LoadError(f"query has {len(df.columns)} columns, table declares {len(schema.fields)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def load(df: DataFrame, table: str, mode: str, columns: Sequence[str] | None = None) -> None:
    """Load a query result into ``table``: ``append`` adds rows by position, ``replace`` swaps the content.

    The mode is checked before anything is written, so a mistyped mode never empties
    the target.  ``columns`` renames the result's columns by position.
    """
    if mode not in LOAD_MODES:
        raise LoadError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    if columns is not None:
        if len(df.columns) != len(columns):
            raise LoadError(f"query has {len(df.columns)} columns, target has {len(columns)}")
        df = df.toDF(*columns)
    if mode == "append" and df.sparkSession.catalog.tableExists(table):
        df.write.insertInto(table)
    else:
        replace_table(df, table)


@contextmanager
def _only_partitions_with_rows(spark: SparkSession) -> Iterator[None]:
    """Inside, an overwriting insert replaces only the partitions that it has rows for."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def replace_partitions(df: DataFrame, table: str, partition: str, loaded: Sequence = ()) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for, in one job; others stay as they are.

    Partitions named in ``loaded`` that have no rows any more are dropped.  The table is
    created when it is missing.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        replace_table(df, table, (partition,))
        return
    df = stored_copy(df.select(*spark.table(table).columns), "partitions")
    if loaded:
        held = {r[0] for r in df.select(partition).distinct().collect()}  # one row for each partition
        for value in set(loaded) - held:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition} = :value)", {"value": value})
    with _only_partitions_with_rows(spark):
        df.hint("rebalance", partition).write.insertInto(table, overwrite=True)


#: Bytes that a compacted data file holds, at most.
FILE_BYTES = 128 << 20


def _files(spark: SparkSession, table: str, parts: Sequence[str]) -> DataFrame:
    """The data files of each partition, and how many would hold their bytes."""
    files = current(spark, table).select(*parts, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.groupBy(*parts).agg(F.count("*").alias("files"), F.greatest(F.lit(1), F.ceil(F.sum("size") / FILE_BYTES)).cast("int").alias("needed"))


def _contents(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    """The number of rows of each partition and a sum of their hashes, which tell whether two tables hold the same rows."""
    return df.groupBy(*parts).agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("hash"))


def compact_partitions(spark: SparkSession, table: str, parts: Sequence[str]) -> DataFrame:
    """Rewrite the partitions of ``table`` that have more files than their bytes need; others keep their files.

    Returns the partition columns with ``files_before`` and ``files_after``.  The rows are copied
    to the shared checkpoint folder first and compared there, and once more after the write: a
    difference fails the job, and the copy still has every row.
    """
    before = stored_copy(_files(spark, table, parts), "files")
    crowded = before.where("files > needed").select(*parts, "needed")
    columns = current(spark, table).columns
    rows = stored_copy(current(spark, table).join(crowded, list(parts), "left_semi").select(*columns), "compaction")
    held = _contents(current(spark, table).join(crowded, list(parts), "left_semi").select(*columns), parts)
    if not held.exceptAll(_contents(rows, parts)).isEmpty():
        raise LoadError(f"{table} changed while it was copied for compaction")
    if not crowded.isEmpty():
        file = F.pmod(F.xxhash64(*columns), F.col("needed"))
        spread = rows.join(crowded, list(parts)).repartition(*parts, file).select(*columns)
        with _only_partitions_with_rows(spark):
            spread.write.insertInto(table, overwrite=True)
        written = current(spark, table).join(crowded, list(parts), "left_semi").select(*columns)
        if not _contents(rows, parts).exceptAll(_contents(written, parts)).isEmpty():
            raise LoadError(f"compaction changed rows of {table}")
    after = _files(spark, table, parts).select(*parts, F.col("files").alias("files_after"))
    return before.select(*parts, F.col("files").alias("files_before")).join(after, list(parts))


# ---------------------------------------------------------------- keyed merges (pure DataFrame operators)

def upsert_latest(target: DataFrame | None, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """New content of a keyed table after upserting ``batch``: per key, the last row by ``order``.

    Every attribute of a known key is overwritten, NULLs included, when the batch row
    comes later in ``order``; ``order`` columns are kept in the table so that a late,
    older row never overwrites a newer one.  Upserting the same batch twice changes nothing.
    """
    rows = batch if target is None else target.unionByName(batch)
    return latest_per_key(rows, key, order, [c for c in batch.columns if c not in key]).select(*batch.columns)


def insert_ignore(target: DataFrame | None, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` to add to a keyed table that keeps the first row per key.

    Within the batch the first row by ``order`` wins; keys already in ``target`` are skipped.
    """
    firsts = first_per_key(batch, key, order, [c for c in batch.columns if c not in key]).select(*batch.columns)
    if target is None:
        return firsts
    return firsts.join(target.select(*key).distinct(), list(key), "left_anti")


def dense_ids(df: DataFrame, order: Sequence[str], bucket: str, start: int = 1, name: str = "id") -> DataFrame:
    """Number the rows of ``df`` start, start+1, ... in ``order`` without a single-task global sort.

    ``bucket`` names a column that never decreases along ``order`` (for time order, the
    minute of the timestamp).  Rows are numbered within each bucket in parallel, and
    each bucket is offset by the number of rows in the buckets before it.  Only the
    per-bucket counts (one row per bucket) meet in one task.
    """
    counts = df.groupBy(bucket).count()
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(bucket).orderBy(*order)
    numbered = df.join(offsets, bucket).withColumn(
        name, F.lit(start - 1) + F.col("_offset") + F.row_number().over(within)
    )
    return numbered.drop("_offset")


def next_start(spark: SparkSession, table: str, name: str = "id") -> int:
    """One past the largest id of ``table`` (1 for a missing or empty table)."""
    if not spark.catalog.tableExists(table):
        return 1
    top = spark.table(table).agg(F.max(name)).collect()[0][0]
    return 1 if top is None else top + 1
