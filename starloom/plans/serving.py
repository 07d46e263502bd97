"""Questions answered from the play star: star joins and single-table lookups.

Each question takes its parameters explicitly; given parameters become literal
filters, which Catalyst pushes to the scans.  The jobs on a folder of raw tables
pick a default from the data when none is given (the session with the most resolved
plays, the most played title, ...): the choice is a one-row top-1 DataFrame joined
back as a semi-join, so the whole question still runs as a single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import plays
from starloom.sources.tables import read_table


def tracks_of(fact: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct artist name, title and duration of the catalog songs of the given fact rows."""
    return (
        fact.select("song_id", "artist_id")
        .join(artists.select("artist_id", "artist_name"), "artist_id")
        .join(songs.select("song_id", "title", "duration"), "song_id")
        .select("artist_name", "title", "duration")
        .distinct()
    )


def titles_of(fact: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct titles of the given fact rows with the names of their users."""
    return (
        fact.select("user_id", "song_id")
        .join(songs.select("song_id", "title"), "song_id")
        .join(users.select("user_id", "first_name", "last_name"), "user_id")
        .select("title", "first_name", "last_name")
        .distinct()
    )


def audience_of(fact: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct user names of the given fact rows, for the given songs (namesakes merge)."""
    return (
        fact.select("song_id", "user_id")
        .join(songs.select("song_id"), "song_id")
        .join(users.select("user_id", "first_name", "last_name"), "user_id")
        .select("first_name", "last_name")
        .distinct()
    )


def session_tracks_of(fact: DataFrame, artists: DataFrame, songs: DataFrame, session_id: int) -> DataFrame:
    """Distinct artist name, title and duration of the catalog songs played in one session."""
    return tracks_of(fact.where(F.col("session_id") == session_id), artists, songs)


def user_session_titles_of(fact: DataFrame, users: DataFrame, songs: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Distinct titles one user played in one session, with the user's names."""
    return titles_of(fact.where((F.col("user_id") == user_id) & (F.col("session_id") == session_id)), users, songs)


def title_audience_of(fact: DataFrame, users: DataFrame, songs: DataFrame, title: str) -> DataFrame:
    """Distinct user names that played catalog songs with this title (namesakes merge)."""
    return audience_of(fact, users, songs.where(F.col("title") == title))


def most_frequent(df: DataFrame, cols: list[str]) -> DataFrame:
    """The most frequent combination of ``cols`` (ties: smallest), as a one-row DataFrame.

    Kept lazy: joining it back as a semi-join lets the whole question run as one plan,
    and its size is fixed at one row, so it is always safe to broadcast.
    """
    counts = df.dropna(subset=cols).groupBy(*cols).count()
    return F.broadcast(counts.orderBy(F.desc("count"), *cols).limit(1).select(*cols))


def _star(spark: SparkSession, root: str):
    log = read_table(spark, root, "activity_log")
    catalog = read_table(spark, root, "song_catalog")
    return log, catalog, plays.build_fact_songplays(log, catalog)


def _resolved(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("song_id").isNotNull())


def session_tracks(spark: SparkSession, root: str, session_id: int | None = None) -> DataFrame:
    """Tracks of one session; by default the session with the most resolved plays."""
    log, catalog, fact = _star(spark, root)
    artists, songs = plays.build_dim_artists(catalog), plays.build_dim_songs(catalog)
    if session_id is not None:
        return session_tracks_of(fact, artists, songs, session_id)
    chosen = fact.join(most_frequent(_resolved(fact), ["session_id"]), "session_id", "left_semi")
    return tracks_of(chosen, artists, songs)


def user_session_titles(spark: SparkSession, root: str, user_id: int | None = None, session_id: int | None = None) -> DataFrame:
    """Titles of one user's session; by default the pair with the most resolved plays."""
    log, catalog, fact = _star(spark, root)
    users, songs = plays.build_dim_users(log), plays.build_dim_songs(catalog)
    if user_id is not None and session_id is not None:
        return user_session_titles_of(fact, users, songs, user_id, session_id)
    pair = ["user_id", "session_id"]
    chosen = fact.join(most_frequent(_resolved(fact), pair), pair, "left_semi")
    return titles_of(chosen, users, songs)


def title_audience(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """Listeners' names of one title; by default the title with the most resolved plays."""
    log, catalog, fact = _star(spark, root)
    users, songs = plays.build_dim_users(log), plays.build_dim_songs(catalog)
    if title is not None:
        return title_audience_of(fact, users, songs, title)
    played = _resolved(fact).select("song_id").join(songs.select("song_id", "title"), "song_id")
    chosen_songs = songs.join(most_frequent(played, ["title"]), "title", "left_semi")
    return audience_of(fact, users, chosen_songs)


def song_by_id(spark: SparkSession, root: str, song_id: str | None = None) -> DataFrame:
    """One song of the songs dimension; by default the smallest song id."""
    catalog = read_table(spark, root, "song_catalog")
    if song_id is None:
        song_id = catalog.agg(F.min("song_id")).collect()[0][0] or ""
    return plays.build_dim_songs(catalog.where(F.col("song_id") == song_id))


def long_songs(spark: SparkSession, root: str, seconds: float = 300.0) -> DataFrame:
    """Songs of the songs dimension strictly longer than ``seconds``."""
    songs = plays.build_dim_songs(read_table(spark, root, "song_catalog"))
    return songs.where(F.col("duration") > F.lit(seconds)).select("song_id", "title", "duration")


def resolved_plays(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows matched to a catalog song or artist."""
    _, _, fact = _star(spark, root)
    return fact.where(F.col("song_id").isNotNull() | F.col("artist_id").isNotNull())


def build_plays_by_hour(fact: DataFrame) -> DataFrame:
    """Plays and distinct users per UTC hour of day and subscription level."""
    return fact.groupBy(F.hour("start_time").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users")
    )


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """When listening happens: plays and listeners per hour of day, free against paid."""
    _, _, fact = _star(spark, root)
    return build_plays_by_hour(fact)


# ---------------------------------------------------------------- DuckDB statements of the same results

_STAR = f"""
fact AS ({plays.FACT_SONGPLAYS_SQL}),
songs AS ({plays.DIM_SONGS_SQL}),
artists AS ({plays.DIM_ARTISTS_SQL}),
users AS ({plays.DIM_USERS_SQL})
"""

SESSION_TRACKS_SQL = f"""
WITH {_STAR},
s AS (SELECT session_id FROM fact WHERE song_id IS NOT NULL AND session_id IS NOT NULL
      GROUP BY session_id ORDER BY count(*) DESC, session_id LIMIT 1)
SELECT DISTINCT a.artist_name, so.title, so.duration
FROM fact f JOIN artists a ON f.artist_id = a.artist_id JOIN songs so ON f.song_id = so.song_id
WHERE f.session_id = (SELECT session_id FROM s)
"""

USER_SESSION_TITLES_SQL = f"""
WITH {_STAR},
p AS (SELECT user_id, session_id FROM fact WHERE song_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
      GROUP BY user_id, session_id ORDER BY count(*) DESC, user_id, session_id LIMIT 1)
SELECT DISTINCT so.title, u.first_name, u.last_name
FROM fact f JOIN songs so ON f.song_id = so.song_id JOIN users u ON f.user_id = u.user_id
WHERE f.user_id = (SELECT user_id FROM p) AND f.session_id = (SELECT session_id FROM p)
"""

TITLE_AUDIENCE_SQL = f"""
WITH {_STAR},
t AS (SELECT so.title FROM fact f JOIN songs so ON f.song_id = so.song_id WHERE so.title IS NOT NULL
      GROUP BY so.title ORDER BY count(*) DESC, so.title LIMIT 1)
SELECT DISTINCT u.first_name, u.last_name
FROM fact f JOIN songs so ON f.song_id = so.song_id JOIN users u ON f.user_id = u.user_id
WHERE so.title = (SELECT title FROM t)
"""

SONG_BY_ID_SQL = f"""
SELECT * FROM ({plays.DIM_SONGS_SQL}) WHERE song_id = (SELECT min(song_id) FROM song_catalog)
"""

LONG_SONGS_SQL = f"""
SELECT song_id, title, duration FROM ({plays.DIM_SONGS_SQL}) WHERE duration > 300
"""

RESOLVED_PLAYS_SQL = f"""
SELECT * FROM ({plays.FACT_SONGPLAYS_SQL}) WHERE song_id IS NOT NULL OR artist_id IS NOT NULL
"""

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour(start_time) AS INTEGER) AS "hour", level, count(*) AS plays, count(DISTINCT user_id) AS users
FROM ({plays.FACT_SONGPLAYS_SQL})
GROUP BY 1, 2
"""
