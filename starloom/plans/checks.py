"""Quality checks of the play star and of the raw play inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.loads import stored_copy
from starloom.operators.quality import (
    duplicate_key_count,
    missing_any,
    require_rows,
    row_count_report,
    rows_where_count,
    violation_report,
)
from starloom.plans import arrivals, plays
from starloom.sources.tables import read_table

STAR_TABLES = ("songplays", "users", "songs", "artists", "time")


def play_star(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five play-star tables by name."""
    return {
        "songplays": plays.build_fact_songplays(log, catalog),
        "users": plays.build_dim_users(log),
        "songs": plays.build_dim_songs(catalog),
        "artists": plays.build_dim_artists(catalog),
        "time": plays.build_dim_time(log),
    }


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count and pass/fail per play-star table; failures are reported, not raised."""
    return row_count_report(play_star(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog")))


def check_not_empty(spark: SparkSession, root: str, table: str = "songplays") -> DataFrame:
    """Fail when the named play-star table is missing or empty; otherwise return its row count."""
    tables = play_star(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog"))
    return require_rows(spark, table, tables.get(table))


def build_constraint_violations(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Key and required-value violations of the raw catalog and play lines."""
    lines = plays.play_lines(log)
    return violation_report([
        ("song_catalog", "songs_duplicate_key", duplicate_key_count(catalog, ["song_id"])),
        ("song_catalog", "songs_missing_required", rows_where_count(catalog, missing_any(["title", "artist_id", "duration"]))),
        ("activity_log", "plays_duplicate_key", duplicate_key_count(lines, ["sessionId", "itemInSession", "ts"])),
        ("activity_log", "plays_missing_user", rows_where_count(lines, F.col("userId").isNull() | ~F.col("userId").rlike(r"\S"))),
        ("activity_log", "plays_missing_start", rows_where_count(lines, F.col("ts").isNull())),
    ])


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key and required-value violations of the raw catalog and play lines."""
    return build_constraint_violations(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog"))


#: References between the tables of both stars: table, column, the table that it refers to and the column there.
REFERENCES = [
    ("songplays", "start_time", "time", "start_time"), ("songplays", "user_id", "users", "user_id"),
    ("songplays", "song_id", "songs", "song_id"), ("songplays", "artist_id", "artists", "artist_id"), ("songs", "artist_id", "artists", "artist_id"),
    ("immigration_fact", "arrdate", "immigration_calendar", "arrdate"), ("immigration_fact", "visa_type_key", "visatype", "visa_type_key"),
    ("immigration_fact", "country_residence_cd", "country", "country_code"), ("immigration_fact", "state_cd", "demographics", "state_code"),
]


def build_reference_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key is NULL or points to no row of the table that it refers to, for each of :data:`REFERENCES`.

    Keys are counted before they are looked up, so a key that many rows share is looked up once.
    """
    reports = []
    for table, column, target, key in REFERENCES:
        counts = tables[table].groupBy(F.col(column).alias("_key")).agg(F.count("*").alias("n"))
        known = tables[target].select(F.col(key).alias("_key"), F.lit(True).alias("_known")).distinct()
        orphan = F.col("_key").isNotNull() & F.col("_known").isNull()
        total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
        reports.append(counts.join(known, "_key", "left").agg(
            total(F.lit(True)).alias("rows"), total(F.col("_key").isNull()).alias("empty"), total(orphan).alias("orphans"), F.count_if(orphan).alias("orphan_keys"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("refers_to"), "*"))
    return reduce(DataFrame.unionByName, reports)


def star_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned keys of both stars; nothing is raised."""
    clean = arrivals.build_clean_arrivals(read_table(spark, root, "arrivals"))
    codes, temperatures = read_table(spark, root, "code_lists"), read_table(spark, root, "temperatures")
    visa_types = stored_copy(arrivals.build_dim_visa_type(clean), "visatype")
    tables = play_star(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog")) | {
        "immigration_fact": arrivals.build_fact_arrivals(clean, visa_types),
        "visatype": visa_types,
        "immigration_calendar": arrivals.build_dim_arrival_calendar(clean),
        "country": arrivals.build_dim_country(clean, codes, temperatures),
        "demographics": arrivals.dim_demographics(spark, root),
    }
    return build_reference_check(tables | {"songplays": stored_copy(tables["songplays"], "songplays")})


# ---------------------------------------------------------------- DuckDB statements of the same results

TABLE_ROW_COUNTS_SQL = f"""
WITH counts AS (
  SELECT 'songplays' AS table_name, count(*) AS n FROM ({plays.FACT_SONGPLAYS_SQL})
  UNION ALL SELECT 'users', count(*) FROM ({plays.DIM_USERS_SQL})
  UNION ALL SELECT 'songs', count(*) FROM ({plays.DIM_SONGS_SQL})
  UNION ALL SELECT 'artists', count(*) FROM ({plays.DIM_ARTISTS_SQL})
  UNION ALL SELECT 'time', count(*) FROM ({plays.DIM_TIME_SQL}))
SELECT table_name, CAST(n AS BIGINT) AS "rows", n > 0 AS passed FROM counts
"""

CHECK_NOT_EMPTY_SQL = f"""
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM ({plays.FACT_SONGPLAYS_SQL})
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'song_catalog' AS table_name, 'songs_duplicate_key' AS rule,
       CAST((SELECT count(*) FROM (SELECT song_id FROM song_catalog GROUP BY song_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'song_catalog', 'songs_missing_required',
       CAST((SELECT count(*) FROM song_catalog WHERE title IS NULL OR artist_id IS NULL OR duration IS NULL) AS BIGINT)
UNION ALL SELECT 'activity_log', 'plays_duplicate_key',
       CAST((SELECT count(*) FROM (SELECT 1 FROM activity_log WHERE page = 'NextSong'
                                   GROUP BY sessionId, itemInSession, ts HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'activity_log', 'plays_missing_user',
       CAST((SELECT count(*) FROM activity_log WHERE page = 'NextSong'
             AND (userId IS NULL OR NOT regexp_matches(userId, '\\S'))) AS BIGINT)
UNION ALL SELECT 'activity_log', 'plays_missing_start',
       CAST((SELECT count(*) FROM activity_log WHERE page = 'NextSong' AND ts IS NULL) AS BIGINT)
"""

_STAR_SQL = {
    "songplays": plays.FACT_SONGPLAYS_SQL, "users": plays.DIM_USERS_SQL, "songs": plays.DIM_SONGS_SQL, "artists": plays.DIM_ARTISTS_SQL, "time": plays.DIM_TIME_SQL,
    "country": arrivals.DIM_COUNTRY_SQL, "demographics": f"SELECT StateCode AS state_code FROM ({arrivals.CLEAN_DEMOGRAPHICS_SQL})",
    "visatype": f"SELECT DISTINCT visatype AS visa_type_key FROM ({arrivals.CLEAN_ARRIVALS_SQL})",
}
_STAR_SQL["immigration_fact"] = f"""SELECT visatype AS visa_type_key, i94res AS country_residence_cd, i94addr AS state_cd,
    CASE WHEN arrdate <> 0 AND NOT isnan(arrdate) THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrdate FROM ({arrivals.CLEAN_ARRIVALS_SQL})"""
_STAR_SQL["immigration_calendar"] = f"SELECT DISTINCT arrdate FROM ({_STAR_SQL['immigration_fact']})"

STAR_REFERENCE_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS refers_to, count(*) AS rows, count(*) FILTER (f.{column} IS NULL) AS empty,
       count(*) FILTER (f.{column} IS NOT NULL AND d.k IS NULL) AS orphans, count(DISTINCT f.{column}) FILTER (d.k IS NULL) AS orphan_keys
FROM ({_STAR_SQL[table]}) f LEFT JOIN (SELECT DISTINCT {key} AS k FROM ({_STAR_SQL[target]})) d ON f.{column} = d.k""" for table, column, target, key in REFERENCES)
