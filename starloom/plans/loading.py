"""Repeatable loads of play-star tables: partitioned writes, append, replace, upsert,
insert-ignore, dense play ids and new-keys-only inserts.

Each job writes to a table of a new database and returns what it stored, read back.  Batches that the original loaders ran one
file at a time are loaded in one job here with the same ordering rule, which gives
the same table: the order columns (file, then time, then line) decide which row
wins, not the order in which jobs ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.temporal import epoch_millis
from starloom.functions.text import digits_to_bigint
from starloom.operators.joins import new_keys_only as anti_join_new_keys
from starloom.operators.loads import (
    append_table,
    compact_partitions,
    current,
    dense_ids,
    load,
    next_start,
    replace_table,
)
from starloom.operators.loads import insert_ignore as insert_first_rows
from starloom.operators.loads import upsert_latest as upsert_rows
from starloom.plans import plays
from starloom.plans.plays import PLAY_PAGE
from starloom.session import prepare, work_database
from starloom.sources.staging import busiest_run_date, stage_run_slice
from starloom.sources.tables import read_table

# Target columns of the plays table loaded by position.
APPEND_COLUMNS = ("start_time", "user_id", "level", "session_id", "location", "user_agent")

USER_COLUMNS = ("user_id", "first_name", "last_name", "gender", "level")
SONG_COLUMNS = ("song_id", "title", "artist_id", "year", "duration")

# Width, in milliseconds, of the time buckets dense play ids are numbered in.
ID_BUCKET_MILLIS = 60_000


def log_file_date(file_name: str = "file_name") -> F.Column:
    """The date in a log file's name (``.../yyyy-MM-dd-events...``)."""
    return F.to_date(F.regexp_extract(F.col(file_name), r"(\d{4}-\d{2}-\d{2})-events", 1))


def song_batch(file_name: str = "file_name") -> F.Column:
    """The first folder below ``song_data`` in a song file's path: the catalog's load batch."""
    return F.regexp_extract(F.col(file_name), r"song_data/([^/]+)/", 1)


def partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """songplays written with one folder per year and month of start time, then read back whole."""
    prepare(spark)
    fact = plays.fact_songplays(spark, root)
    fact = fact.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})
    table = f"{work_database(spark, 'partitioned')}.songplays"
    replace_table(fact, table, partition_by=("year", "month"))
    back = spark.table(table)
    return back.select(*plays.FACT_COLUMNS, F.col("year").cast("int"), F.col("month").cast("int"))


def compact_plays(spark: SparkSession, table: str) -> DataFrame:
    """Compact the stored plays of ``table``, partitioned by year and month, and report the plays and files of each month."""
    files = compact_partitions(spark, table, ("year", "month"))
    months = current(spark, table).groupBy("year", "month").agg(
        F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners"), F.count("song_id").alias("resolved"))
    return months.join(files, ["year", "month"]).select("year", "month", "plays", "listeners", "resolved", "files_before", "files_after")


def append_load(spark: SparkSession, root: str) -> DataFrame:
    """Play lines appended by position to an empty plays table; every line kept, repeats included."""
    prepare(spark)
    lines = plays.play_lines(read_table(spark, root, "activity_log")).select(
        epoch_millis("ts"), digits_to_bigint("userId"), "level", "sessionId", "location", "userAgent"
    )
    table = f"{work_database(spark, 'appended')}.plays"
    load(lines, table, "append", columns=APPEND_COLUMNS)
    return spark.table(table)


def replace_load(spark: SparkSession, root: str) -> DataFrame:
    """users loaded from November's files, then replaced by the users of the whole log."""
    prepare(spark)
    log = read_table(spark, root, "activity_log")
    table = f"{work_database(spark, 'replaced')}.users"
    november = log.where((F.year(log_file_date()) == 2018) & (F.month(log_file_date()) == 11))
    load(plays.build_dim_users(november), table, "replace")
    load(plays.build_dim_users(log), table, "replace")
    return spark.table(table)


def build_user_upserts(log: DataFrame) -> DataFrame:
    """users after upserting each log file's user plays in file order (within a file by ts, line)."""
    lines = plays.user_play_lines(log).select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
        "file_name", "ts", "line_no",
    )
    merged = upsert_rows(None, lines, ["user_id"], ["file_name", "ts", "line_no"])
    return merged.select(*USER_COLUMNS)


def upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """users after upserting every log file's user plays in file order."""
    return build_user_upserts(read_table(spark, root, "activity_log"))


def build_song_inserts(catalog: DataFrame) -> DataFrame:
    """songs after inserting catalog batches (first folder below song_data) in order, first row per id."""
    rows = catalog.withColumn("_batch", song_batch())
    firsts = insert_first_rows(None, rows, ["song_id"], ["_batch", "file_name", *plays.CATALOG_ORDER])
    return firsts.select(*SONG_COLUMNS)


def insert_ignore(spark: SparkSession, root: str) -> DataFrame:
    """songs after inserting every catalog folder in order, first row per song id."""
    return build_song_inserts(read_table(spark, root, "song_catalog"))


def build_dense_play_ids(log: DataFrame, start: int = 1) -> DataFrame:
    """Distinct plays numbered start, start+1, ... in order of ts, sessionId, itemInSession."""
    keys = plays.play_lines(log).select("ts", "sessionId", "itemInSession").distinct()
    keys = keys.withColumn("_minute", F.floor(F.col("ts") / F.lit(ID_BUCKET_MILLIS)))
    numbered = dense_ids(keys, ["ts", "sessionId", "itemInSession"], "_minute", start=start, name="songplay_id")
    return numbered.select(
        "songplay_id", epoch_millis("ts").alias("start_time"),
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
    )


def load_dense_play_ids(log: DataFrame, table: str) -> None:
    """Add the log's plays that ``table`` lacks, numbered on from its largest id
    in time order; ids already given never change."""
    spark = log.sparkSession
    plays_in = build_dense_play_ids(log, start=1).drop("songplay_id")
    if spark.catalog.tableExists(table):
        known = spark.table(table).select("start_time", "session_id", "item_in_session")
        plays_in = plays_in.join(known, ["start_time", "session_id", "item_in_session"], "left_anti")
    keys = plays_in.select(
        F.unix_millis("start_time").alias("ts"), F.col("session_id").alias("sessionId"),
        F.col("item_in_session").alias("itemInSession"), F.lit(PLAY_PAGE).alias("page"),
    )
    append_table(build_dense_play_ids(keys, start=next_start(spark, table, "songplay_id")), table)


def dense_sequence_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plays numbered 1 to N in time order."""
    return build_dense_play_ids(read_table(spark, root, "activity_log"))


def build_new_keys_only(log: DataFrame) -> DataFrame:
    """December play lines whose session id never occurs in November's play lines."""
    lines = plays.play_lines(log).withColumn("_month", F.date_trunc("month", log_file_date()).cast("date"))
    target = lines.where(F.col("_month") == F.lit("2018-11-01").cast("date"))
    batch = lines.where(F.col("_month") == F.lit("2018-12-01").cast("date"))
    kept = anti_join_new_keys(batch, target, "sessionId")
    return kept.select("file_name", "line_no", F.col("sessionId").alias("session_id"))


def new_keys_only(spark: SparkSession, root: str) -> DataFrame:
    """December play lines of sessions that November never saw."""
    return build_new_keys_only(read_table(spark, root, "activity_log"))


# ---------------------------------------------------------------- DuckDB statements of the same results

PARTITIONED_WRITE_SQL = f"""
SELECT *, CAST(year(start_time) AS INTEGER) AS "year", CAST(month(start_time) AS INTEGER) AS "month"
FROM ({plays.FACT_SONGPLAYS_SQL})
"""

APPEND_LOAD_SQL = """
SELECT epoch_ms(ts) AS start_time, TRY_CAST(trim(userId) AS BIGINT) AS user_id, level,
       sessionId AS session_id, location, userAgent AS user_agent
FROM activity_log WHERE page = 'NextSong'
"""

REPLACE_LOAD_SQL = plays.DIM_USERS_SQL

UPSERT_LATEST_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT TRY_CAST(trim(userId) AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(trim(userId) AS BIGINT)
                            ORDER BY file_name DESC NULLS LAST, ts DESC NULLS LAST, line_no DESC NULLS LAST,
                                     firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                                     gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM activity_log WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS BIGINT) IS NOT NULL)
WHERE rn = 1
"""

INSERT_IGNORE_SQL = plays.DIM_SONGS_SQL

DENSE_SEQUENCE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession) AS songplay_id,
       epoch_ms(ts) AS start_time, sessionId AS session_id, itemInSession AS item_in_session
FROM (SELECT DISTINCT ts, sessionId, itemInSession FROM activity_log WHERE page = 'NextSong')
"""

NEW_KEYS_ONLY_SQL = """
WITH lines AS (SELECT *, regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS d
               FROM activity_log WHERE page = 'NextSong')
SELECT file_name, line_no, sessionId AS session_id FROM lines
WHERE d LIKE '2018-12-%' AND sessionId IS NOT NULL
  AND sessionId NOT IN (SELECT sessionId FROM lines WHERE d LIKE '2018-11-%' AND sessionId IS NOT NULL)
"""


def run_slice_stage(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Staging replaced with the log files of one run date; by default the busiest date."""
    prepare(spark)
    log = read_table(spark, root, "activity_log")
    if run_date is None:
        run_date = busiest_run_date(log)
    return stage_run_slice(log, run_date, f"{work_database(spark, 'staging')}.staging_events")


RUN_SLICE_STAGE_SQL = """
WITH d AS (SELECT regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS d, count(*) AS n
           FROM activity_log WHERE regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-events', 1) <> ''
           GROUP BY 1 ORDER BY n DESC, d LIMIT 1)
SELECT * FROM activity_log
WHERE starts_with(file_name, 'log_data/' || substr((SELECT d FROM d), 1, 4) || '/' || substr((SELECT d FROM d), 6, 2)
                              || '/' || (SELECT d FROM d) || '-events')
"""
