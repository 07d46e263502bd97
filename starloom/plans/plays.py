"""The play star: songs, artists, users and time dimensions and the songplays fact.

Builders (``build_*``) take DataFrames and return DataFrames; the functions named
after a table take a session and the folder holding the raw tables.  A play is a
log line whose page is exactly ``NextSong``.  Every builder scans only the columns
it needs and keeps one row per key with a per-task combining aggregate, so the
user that holds a large share of all lines does not pile up in one task.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named after
the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import hourly_play_key, play_key
from starloom.functions.temporal import calendar_parts, epoch_millis, epoch_seconds, weekday_monday0
from starloom.functions.text import blank_to_null, digits_to_bigint
from starloom.operators.joins import match_catalog, resolve_song
from starloom.operators.rows import distinct_rows, first_per_key, latest_per_key
from starloom.sources.tables import read_table

# The page value that marks a song play in the event log.
PLAY_PAGE = "NextSong"

# Catalog columns other than file_name, in table order: the tie-break order for
# "first" and "last" catalog rows after file_name.
CATALOG_ORDER = (
    "song_id", "num_songs", "artist_id", "artist_latitude", "artist_longitude",
    "artist_location", "artist_name", "title", "duration", "year",
)

FACT_COLUMNS = ("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")


def play_lines(log: DataFrame) -> DataFrame:
    """Log lines that are song plays."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


# ---------------------------------------------------------------- dimensions

def build_dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per song_id from its first catalog row by file_name, then the other columns."""
    songs = first_per_key(
        catalog, ["song_id"], order=["file_name", *CATALOG_ORDER],
        values=["title", "artist_id", "year", "duration"],
    )
    return songs.select("song_id", "title", "artist_id", "year", "duration")


def build_dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist_id from its last catalog row by file_name, then the other columns.

    All four attributes come from that one row, NULLs included; a blank location is NULL.
    """
    artists = latest_per_key(
        catalog, ["artist_id"], order=["file_name", *CATALOG_ORDER],
        values=["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )
    return artists.select(
        "artist_id", "artist_name", blank_to_null("artist_location").alias("artist_location"),
        "artist_latitude", "artist_longitude",
    )


def user_play_lines(log: DataFrame) -> DataFrame:
    """Plays with a user id, the id as bigint in ``user_id``."""
    return play_lines(log).withColumn("user_id", digits_to_bigint("userId")).where(F.col("user_id").isNotNull())


def build_dim_users(log: DataFrame) -> DataFrame:
    """One row per user from the user's last play by ts, file_name, line_no (NULLs overwrite)."""
    users = latest_per_key(
        user_play_lines(log), ["user_id"], order=["ts", "file_name", "line_no"],
        values=["firstName", "lastName", "gender", "level"],
    )
    return users.select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
    )


def time_parts(start_time: str = "start_time") -> list:
    """hour, day, ISO week, month, year and weekday (Monday 0) of ``start_time``."""
    parts = calendar_parts(start_time)
    return [parts[k].alias(k) for k in ("hour", "day", "week", "month", "year")] + [
        weekday_monday0(start_time).alias("weekday")
    ]


def build_dim_time(log: DataFrame) -> DataFrame:
    """One row per distinct play start time (UTC, milliseconds kept) with its calendar parts."""
    starts = play_lines(log).select(epoch_millis("ts").alias("start_time")).distinct()
    return starts.select("start_time", *time_parts())


# ---------------------------------------------------------------- fact

def distinct_plays(log: DataFrame, values: list[str]) -> DataFrame:
    """One row per play (sessionId, itemInSession, ts), values from its last line by file_name, line_no."""
    return latest_per_key(play_lines(log), ["sessionId", "itemInSession", "ts"], order=["file_name", "line_no"], values=values)


def build_fact_songplays(log: DataFrame, catalog: DataFrame, with_order: bool = False) -> DataFrame:
    """One row per distinct play, resolved to the catalog song equal in title, artist and duration.

    Plays are deduplicated before the lookup join, so the join sees each play once.
    ``with_order`` adds ``_order``, the file and line that the play's values come from.
    """
    line = ["file_name", "line_no"] if with_order else []
    plays = distinct_plays(log, ["userId", "level", "song", "artist", "length", "location", "userAgent", *line])
    resolved = resolve_song(plays, catalog)
    return resolved.select(
        play_key().alias("songplay_id"),
        epoch_millis("ts").alias("start_time"),
        digits_to_bigint("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *([F.struct(*line).alias("_order")] if line else []),
    )


def build_heard_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The songplays fact's user, session and song of every play that resolves to a song; other values are never gathered."""
    plays = distinct_plays(log, ["userId", "song", "artist", "length"])
    heard = resolve_song(plays, catalog).where(F.col("song_id").isNotNull())
    return heard.select(digits_to_bigint("userId").alias("user_id"), F.col("sessionId").alias("session_id"), "song_id")


def build_song_lookup_resolve(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play line, duplicates kept, with the song and artist id it resolves to (or NULL)."""
    plays = play_lines(log).select("file_name", "line_no", "song", "artist", "length")
    return resolve_song(plays, catalog).select("file_name", "line_no", "song", "artist", "length", "song_id", "artist_id")


def build_songplay_hash_key(log: DataFrame) -> DataFrame:
    """Every play line with the hourly loader's key: MD5 of session id and start second."""
    plays = play_lines(log).select("file_name", "line_no", "sessionId", "ts")
    return plays.select(
        "file_name", "line_no", F.col("sessionId").alias("session_id"),
        epoch_seconds("ts").alias("start_time"), hourly_play_key().alias("songplay_id"),
    )


def build_catalog_matches(log: DataFrame, catalog: DataFrame, on: str) -> DataFrame:
    """Play lines paired with matching catalog rows: ``exact`` and ``title`` keep matches only,
    ``rounded`` also keeps unmatched plays once with NULL ids."""
    plays = play_lines(log).select("file_name", "line_no", "song", "artist", "length")
    how = "left" if on == "rounded" else "inner"
    return match_catalog(plays, catalog, on=on, how=how).select("file_name", "line_no", "song_id", "artist_id")


# ---------------------------------------------------------------- jobs on a folder of raw tables

def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension of the catalog."""
    return build_dim_songs(read_table(spark, root, "song_catalog"))


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension of the catalog."""
    return build_dim_artists(read_table(spark, root, "song_catalog"))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension of the log."""
    return build_dim_users(read_table(spark, root, "activity_log"))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of the log's plays."""
    return build_dim_time(read_table(spark, root, "activity_log"))


def fact_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Songplays fact: distinct plays resolved to catalog songs."""
    return build_fact_songplays(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog"))


def heard_songs(spark: SparkSession, root: str) -> DataFrame:
    """User, session and song of every play of a catalog song."""
    return build_heard_songs(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog"))


def song_lookup_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Every play line with the catalog song it resolves to."""
    return build_song_lookup_resolve(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog"))


def songplay_hash_key(spark: SparkSession, root: str) -> DataFrame:
    """Every play line with the hourly loader's hash key."""
    return build_songplay_hash_key(read_table(spark, root, "activity_log"))


def exact_catalog_match(spark: SparkSession, root: str) -> DataFrame:
    """Play lines paired with catalog rows equal in artist, title and duration."""
    return build_catalog_matches(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog"), "exact")


def rounded_catalog_match(spark: SparkSession, root: str) -> DataFrame:
    """Play lines paired with catalog rows equal in artist, title and whole-second duration."""
    return build_catalog_matches(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog"), "rounded")


def title_only_match(spark: SparkSession, root: str) -> DataFrame:
    """Play lines paired with catalog rows of the same title."""
    return build_catalog_matches(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog"), "title")


def log_exact_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The raw log with whole-row duplicates removed (a file read twice)."""
    return distinct_rows(read_table(spark, root, "activity_log"))


# ---------------------------------------------------------------- DuckDB statements of the same results

_CATALOG_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in ("file_name",) + CATALOG_ORDER)
_CATALOG_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in ("file_name",) + CATALOG_ORDER)

DIM_SONGS_SQL = f"""
SELECT song_id, title, artist_id, year, duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY {_CATALOG_ASC}) AS rn FROM song_catalog)
WHERE rn = 1
"""

DIM_ARTISTS_SQL = f"""
SELECT artist_id, artist_name,
       CASE WHEN regexp_matches(artist_location, '\\S') THEN artist_location END AS artist_location,
       artist_latitude, artist_longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY {_CATALOG_DESC}) AS rn FROM song_catalog)
WHERE rn = 1
"""

DIM_USERS_SQL = """
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (
  SELECT TRY_CAST(trim(userId) AS BIGINT) AS user_id, firstName, lastName, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(trim(userId) AS BIGINT)
                            ORDER BY ts DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
                                     firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                                     gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM activity_log
  WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS BIGINT) IS NOT NULL
)
WHERE rn = 1
"""

DIM_TIME_SQL = """
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS "hour",
       CAST(day(start_time) AS INTEGER) AS "day",
       CAST(weekofyear(start_time) AS INTEGER) AS "week",
       CAST(month(start_time) AS INTEGER) AS "month",
       CAST(year(start_time) AS INTEGER) AS "year",
       CAST(isodow(start_time) - 1 AS INTEGER) AS "weekday"
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM activity_log WHERE page = 'NextSong')
"""

SONG_LOOKUP_SQL = """
SELECT title, artist_name, duration, song_id, artist_id
FROM (SELECT title, artist_name, duration, song_id, artist_id,
             row_number() OVER (PARTITION BY title, artist_name, duration
                                ORDER BY song_id NULLS FIRST, artist_id NULLS FIRST) AS rn
      FROM song_catalog)
WHERE rn = 1
"""

FACT_SONGPLAYS_SQL = f"""
WITH plays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts
                                 ORDER BY file_name DESC NULLS LAST, line_no DESC NULLS LAST,
                                          userId DESC NULLS LAST, level DESC NULLS LAST, song DESC NULLS LAST,
                                          artist DESC NULLS LAST, length DESC NULLS LAST,
                                          location DESC NULLS LAST, userAgent DESC NULLS LAST) AS rn
    FROM activity_log WHERE page = 'NextSong')
  WHERE rn = 1
), lookup AS ({SONG_LOOKUP_SQL})
SELECT md5(concat_ws('|', CAST(p.sessionId AS VARCHAR), CAST(p.itemInSession AS VARCHAR), CAST(p.ts AS VARCHAR))) AS songplay_id,
       epoch_ms(p.ts) AS start_time,
       TRY_CAST(trim(p.userId) AS BIGINT) AS user_id,
       p.level, l.song_id, l.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p
LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
"""

SONG_LOOKUP_RESOLVE_SQL = f"""
WITH lookup AS ({SONG_LOOKUP_SQL})
SELECT p.file_name, p.line_no, p.song, p.artist, p.length, l.song_id, l.artist_id
FROM activity_log p
LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
WHERE p.page = 'NextSong'
"""

SONGPLAY_HASH_KEY_SQL = """
SELECT file_name, line_no, sessionId AS session_id,
       make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS start_time,
       md5(CAST(sessionId AS VARCHAR) || strftime(make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM activity_log WHERE page = 'NextSong'
"""

EXACT_CATALOG_MATCH_SQL = """
SELECT p.file_name, p.line_no, c.song_id, c.artist_id
FROM activity_log p
JOIN song_catalog c ON p.artist = c.artist_name AND p.song = c.title AND p.length = c.duration
WHERE p.page = 'NextSong'
"""

ROUNDED_CATALOG_MATCH_SQL = """
SELECT p.file_name, p.line_no, c.song_id, c.artist_id
FROM (SELECT * FROM activity_log WHERE page = 'NextSong') p
LEFT JOIN song_catalog c
  ON p.artist = c.artist_name AND p.song = c.title AND round(p.length, 0) = round(c.duration, 0)
"""

TITLE_ONLY_MATCH_SQL = """
SELECT p.file_name, p.line_no, c.song_id, c.artist_id
FROM activity_log p
JOIN song_catalog c ON p.song = c.title
WHERE p.page = 'NextSong'
"""

LOG_EXACT_DEDUPE_SQL = "SELECT DISTINCT * FROM activity_log"
