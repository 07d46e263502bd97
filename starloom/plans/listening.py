"""Listening behaviour: subscription periods, sessions, returning listeners, charts and songs played together.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named after the raw
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.temporal import epoch_millis
from starloom.functions.text import digits_to_bigint
from starloom.operators.loads import stored_copy
from starloom.operators.rows import preview
from starloom.plans import plays
from starloom.sources.tables import read_table

#: Most songs of a session whose pairs are counted by one task with all others.
SESSION_BLOCK = 500


def build_subscription_history(log: DataFrame) -> DataFrame:
    """The periods that each user spent on one level, in order, from first play to latest.

    A period starts where the level differs from the line before.  Lines are compared within
    each day first, so that a user with very many lines is spread over tasks and only the first
    line of each day and real changes are compared across days.
    """
    lines = plays.user_play_lines(log).select("user_id", "level", "ts", "file_name", "line_no")

    def changes(rows: DataFrame, *parts) -> DataFrame:
        order = Window.partitionBy("user_id", *parts).orderBy("ts", "file_name", "line_no")
        marked = rows.withColumns({"_before": F.lag("level").over(order), "_place": F.row_number().over(order)})
        return marked.where((F.col("_place") == 1) | ~F.col("level").eqNullSafe(F.col("_before"))).drop("_before", "_place")

    starts = changes(changes(lines, F.to_date(epoch_millis("ts"))))
    order = Window.partitionBy("user_id").orderBy("ts", "file_name", "line_no")
    return starts.select(
        "user_id", F.row_number().over(order).alias("period"), "level", epoch_millis("ts").alias("valid_from"),
        epoch_millis(F.lead("ts").over(order)).alias("valid_to"), F.lead("ts").over(order).isNull().alias("is_current"),
    )


def build_session_summary(log: DataFrame) -> DataFrame:
    """When each session began, how long it lasted, its lines, plays and songs, and the page it ended on.

    Lines that a file holds twice count once.  Sessions without plays are kept.
    """
    is_play = F.col("page") == plays.PLAY_PAGE
    play = F.when(is_play, F.struct("itemInSession", "ts"))
    song = F.when(is_play & F.col("artist").isNotNull() & F.col("song").isNotNull(), F.struct("artist", "song"))
    sessions = log.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.countDistinct(F.struct("file_name", "line_no")).alias("lines"),
        F.countDistinct(play).alias("plays"), F.countDistinct(song).alias("songs"),
        F.max(F.struct("ts", "itemInSession", "file_name", "line_no", "page")).alias("end"),
    )
    start = epoch_millis("first")
    return sessions.select(
        "session_id", F.to_date(start).alias("start_date"), F.date_format(start, "HH:mm:ss.SSS").alias("start_time"),
        ((F.col("last") - F.col("first")) / 1000).alias("seconds"), "lines", "plays", "songs", F.col("end.page").alias("last_page"),
    )


def build_listener_retention(log: DataFrame) -> DataFrame:
    """For each week's new listeners, how many play songs in every later week.

    Lines are reduced to one row per listener and week before anything else.
    """
    week = F.date_trunc("week", epoch_millis("ts")).cast("date").alias("week")
    weeks = plays.user_play_lines(log).select("user_id", week).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    since = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    active = cohorts.groupBy("cohort_week", since).agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_since", size.alias("cohort_size"), "active", (F.col("active") / size).alias("active_share"))


def _resolved(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("song_id").isNotNull())


def build_monthly_song_chart(fact: DataFrame, songs: DataFrame, artists: DataFrame, places: int = 10) -> DataFrame:
    """The most played catalog songs of each month with plays and distinct listeners; ties go to the smaller song id.

    Every task passes on only the best few songs of a month, so months are not sorted whole.
    """
    month = F.trunc("start_time", "month").alias("month")
    counts = _resolved(fact).groupBy(month, "song_id").agg(F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("plays"), "song_id"))
    chart = counts.withColumn("rank", rank).where(F.col("rank") <= places)
    named = chart.join(songs.select("song_id", "title", "artist_id"), "song_id", "left").join(artists.select("artist_id", "artist_name"), "artist_id", "left")
    return named.select("month", "rank", "song_id", "title", "artist_name", "plays", "listeners")


def _heard_songs(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct catalog songs of each session, and for each ``song_id`` a number ``song`` in the order of ids."""
    heard = stored_copy(_resolved(fact).select("session_id", "song_id").distinct(), "heard-songs")
    numbers = heard.select("song_id").distinct().orderBy("song_id").select("song_id", F.monotonically_increasing_id().alias("song"))
    return heard, stored_copy(numbers, "song-numbers")


def _together(heard: DataFrame, numbers: DataFrame, places: int) -> DataFrame:
    """For the number of each song the numbers of the ``other`` songs that share most ``sessions`` with it, by ``rank``.

    Every pair is counted once and then given to both songs.  The songs of a long session are
    split into blocks, each paired with the whole session by a task of its own.  Songs go by
    numbers, since the pairs are far more than the plays.
    """
    sizes = heard.groupBy("session_id").agg(F.ceil(F.count("*") / SESSION_BLOCK).cast("int").alias("blocks"), F.count("*").alias("songs"))
    heard = heard.join(numbers, "song_id").select("session_id", "song").join(sizes.where("songs > 1"), "session_id")
    ours = heard.select("session_id", "song", F.pmod(F.xxhash64("song"), "blocks").cast("int").alias("block"))
    others = heard.select("session_id", F.col("song").alias("other"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = ours.join(others, ["session_id", "block"]).where("song < other").groupBy("song", "other").agg(F.count("*").alias("sessions"))
    both = pairs.unionByName(pairs.select(F.col("other").alias("song"), F.col("song").alias("other"), "sessions"))
    rank = F.row_number().over(Window.partitionBy("song").orderBy(F.desc("sessions"), "other"))
    return both.withColumn("rank", rank).where(F.col("rank") <= places)


def build_songs_played_together(fact: DataFrame, places: int = 5) -> DataFrame:
    """For each catalog song the songs most often played in the same sessions; ties go to the smaller song id."""
    heard, numbers = _heard_songs(fact)
    named = _together(heard, numbers, places).join(numbers, "song").join(numbers.select(F.col("song_id").alias("other_song_id"), F.col("song").alias("other")), "other")
    return named.select("song_id", "rank", "other_song_id", "sessions")


def build_listener_recommendations(fact: DataFrame, songs: DataFrame, places: int = 10, near: int = 5) -> DataFrame:
    """For each listener the songs they have not played that share most sessions with songs they know.

    Each known song takes the list of its ``near`` songs, the ones of :func:`build_songs_played_together`,
    to its listener; there the lists are added up and known songs left out, without another shuffle.
    """
    heard, numbers = _heard_songs(fact)
    lists = _together(heard, numbers, near).groupBy("song").agg(F.collect_list(F.struct("other", "sessions")).alias("near"))
    known = _resolved(fact).where(F.col("user_id").isNotNull()).select("user_id", "song_id").distinct()
    known = known.join(numbers, "song_id").select("user_id", "song").join(lists, "song").repartition("user_id")
    itself = F.array(F.struct(F.col("song").alias("other"), F.lit(None).cast("bigint").alias("sessions")))  # marks a known song
    rows = known.select("user_id", F.inline(F.concat(itself, "near")))
    scores = rows.groupBy("user_id", F.col("other").alias("song")).agg(F.sum("sessions").alias("score"), F.count_if(F.col("sessions").isNull()).alias("known"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "song"))
    best = scores.where("known = 0").withColumn("rank", rank).where(F.col("rank") <= places).join(numbers, "song")
    return best.join(songs.select("song_id", "title"), "song_id", "left").select("user_id", "rank", "song_id", "title", "score")


def build_upgrade_funnel(log: DataFrame) -> DataFrame:
    """Free users who saw the upgrade page, by the week of their first view, and how many submitted the upgrade and then paid.

    Every step must come after the one before.  Lines are reduced to one row per user first; only
    the few submissions are compared with the user's first view.
    """
    users = log.withColumn("user_id", digits_to_bigint("userId")).where(F.col("user_id").isNotNull())
    paid = (F.col("page") == plays.PLAY_PAGE) & (F.col("level") == "paid")
    steps = users.groupBy("user_id").agg(
        F.min(F.when((F.col("page") == "Upgrade") & (F.col("level") == "free"), F.col("ts"))).alias("viewed"), F.max(F.when(paid, F.col("ts"))).alias("last_paid"),
    ).where("viewed IS NOT NULL")
    submits = users.where(F.col("page") == "Submit Upgrade").select("user_id", "ts")
    submits = submits.join(steps, "user_id").where("ts > viewed").groupBy("user_id").agg(F.min("ts").alias("submitted"))
    week = F.date_trunc("week", epoch_millis("viewed")).cast("date").alias("week")
    return steps.join(submits, "user_id", "left").groupBy(week).agg(
        F.count("*").alias("viewed"), F.count("submitted").alias("submitted"), F.count_if(F.col("last_paid") > F.col("submitted")).alias("subscribed"))


def _folded(c: str) -> Column:
    """Text without surrounding white space, for comparisons that ignore case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def build_unresolved_play_reasons(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many distinct plays resolve to a catalog song, and why the others don't.

    The first that fits counts: the same title, artist and length (``resolved``); the same title
    and artist (``length``); both up to case and surrounding white space (``spelling``); the
    same title (``artist``); or nothing (``unknown``).  Plays are counted by what they name
    first, and compared with distinct catalog keys, so shared titles don't multiply them.
    """
    named = plays.distinct_plays(log, ["song", "artist", "length"]).groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    named = named.withColumns({"_song": _folded("song"), "_artist": _folded("artist")})
    rules = {
        "resolved": {"song": F.col("title"), "artist": F.col("artist_name"), "length": F.col("duration")},
        "length": {"song": F.col("title"), "artist": F.col("artist_name")},
        "spelling": {"_song": _folded("title"), "_artist": _folded("artist_name")},
        "artist": {"song": F.col("title")},
    }
    for outcome, keys in rules.items():
        known = catalog.select(*[c.alias(k) for k, c in keys.items()]).distinct().withColumn(f"is_{outcome}", F.lit(True))
        named = named.join(known, list(keys), "left")
    outcome = F.coalesce(*[F.when(F.col(f"is_{o}"), F.lit(o)) for o in rules], F.lit("unknown"))
    totals = named.withColumn("outcome", outcome).agg(*[F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("plays"))), F.lit(0)).alias(o) for o in (*rules, "unknown")])
    return totals.unpivot([], [*rules, "unknown"], "outcome", "plays")


# ---------------------------------------------------------------- jobs on a folder of raw tables

def subscription_history(spark: SparkSession, root: str) -> DataFrame:
    """Subscription periods of every user."""
    return build_subscription_history(read_table(spark, root, "activity_log"))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session."""
    return build_session_summary(read_table(spark, root, "activity_log"))


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Returning listeners by the week of their first play."""
    return build_listener_retention(read_table(spark, root, "activity_log"))


def monthly_song_chart(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played catalog songs of each month."""
    catalog = read_table(spark, root, "song_catalog")
    return build_monthly_song_chart(plays.fact_songplays(spark, root), plays.build_dim_songs(catalog), plays.build_dim_artists(catalog))


def songs_played_together(spark: SparkSession, root: str) -> DataFrame:
    """The five songs most often heard in the same sessions as each catalog song."""
    return build_songs_played_together(plays.heard_songs(spark, root))


def unresolved_play_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Plays by whether, or why not, they resolve to a catalog song."""
    return build_unresolved_play_reasons(read_table(spark, root, "activity_log"), read_table(spark, root, "song_catalog"))


def listener_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten songs for each listener."""
    return build_listener_recommendations(stored_copy(plays.heard_songs(spark, root), "heard-songs"), plays.dim_songs(spark, root))


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """From the upgrade page to a paid subscription, by week."""
    return build_upgrade_funnel(read_table(spark, root, "activity_log"))


def songplays_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of the songplays fact by start time and id."""
    return preview(plays.fact_songplays(spark, root), ["start_time", "songplay_id"])


# ---------------------------------------------------------------- DuckDB statements of the same results

_USER_PLAYS = "SELECT *, TRY_CAST(trim(userId) AS BIGINT) AS user_id FROM activity_log WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS BIGINT) IS NOT NULL"

SUBSCRIPTION_HISTORY_SQL = f"""
WITH lines AS (SELECT DISTINCT user_id, level, ts, file_name, line_no FROM ({_USER_PLAYS})),
starts AS (SELECT * FROM (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, file_name, line_no) AS before FROM lines)
           WHERE before IS NULL OR before <> level)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS period, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER w) AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY ts, file_name, line_no)
"""

SESSION_SUMMARY_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM activity_log)
SELECT sessionId AS session_id, CAST(epoch_ms(min(ts)) AS DATE) AS start_date, strftime(epoch_ms(min(ts)), '%H:%M:%S.%g') AS start_time,
       (max(ts) - min(ts)) / 1000.0::DOUBLE AS seconds, count(*) AS lines,
       count(DISTINCT (itemInSession, ts)) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT (artist, song)) FILTER (page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS songs,
       arg_max(page, (ts, itemInSession, file_name, line_no)) AS last_page
FROM lines GROUP BY sessionId
"""

LISTENER_RETENTION_SQL = f"""
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week FROM ({_USER_PLAYS})),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, any_value(cohort_size) AS cohort_size, count(*) AS active,
       CAST(count(*) AS DOUBLE) / any_value(cohort_size) AS active_share
FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, weeks_since
"""

MONTHLY_SONG_CHART_SQL = f"""
WITH fact AS ({plays.FACT_SONGPLAYS_SQL}),
counts AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
           FROM fact WHERE song_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM counts)
SELECT month, rank, r.song_id, s.title, a.artist_name, plays, listeners
FROM ranked r LEFT JOIN ({plays.DIM_SONGS_SQL}) s USING (song_id) LEFT JOIN ({plays.DIM_ARTISTS_SQL}) a ON s.artist_id = a.artist_id WHERE rank <= 10
"""

SONGS_PLAYED_TOGETHER_SQL = f"""
WITH heard AS (SELECT DISTINCT session_id, song_id FROM ({plays.FACT_SONGPLAYS_SQL}) WHERE song_id IS NOT NULL),
pairs AS (SELECT a.song_id, b.song_id AS other_song_id, count(*) AS sessions FROM heard a JOIN heard b USING (session_id)
          WHERE a.song_id <> b.song_id GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY song_id ORDER BY sessions DESC, other_song_id) AS INTEGER) AS rank FROM pairs)
SELECT song_id, rank, other_song_id, sessions FROM ranked WHERE rank <= 5
"""

_FOLDED = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_FITS = {
    "resolved": "c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length",
    "length": "c.title = p.song AND c.artist_name = p.artist",
    "spelling": f"{_FOLDED.format(c='c.title')} = {_FOLDED.format(c='p.song')} AND {_FOLDED.format(c='c.artist_name')} = {_FOLDED.format(c='p.artist')}",
    "artist": "c.title = p.song",
}

UNRESOLVED_PLAY_REASONS_SQL = f"""
WITH plays AS (SELECT arg_max(struct_pack(song, artist, length), (file_name, line_no)) AS named FROM activity_log
               WHERE page = 'NextSong' GROUP BY sessionId, itemInSession, ts),
p AS (SELECT named.song, named.artist, named.length FROM plays),
judged AS (SELECT CASE {" ".join(f"WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE {fits}) THEN '{o}'" for o, fits in _FITS.items())} ELSE 'unknown' END AS outcome FROM p)
SELECT o.outcome, count(j.outcome) AS plays FROM (VALUES ('resolved'), ('length'), ('spelling'), ('artist'), ('unknown')) o(outcome)
LEFT JOIN judged j USING (outcome) GROUP BY o.outcome
"""

LISTENER_RECOMMENDATIONS_SQL = f"""
WITH known AS (SELECT DISTINCT user_id, song_id FROM ({plays.FACT_SONGPLAYS_SQL}) WHERE song_id IS NOT NULL AND user_id IS NOT NULL),
scores AS (SELECT k.user_id, t.other_song_id AS song_id, CAST(sum(t.sessions) AS BIGINT) AS score
           FROM known k JOIN ({SONGS_PLAYED_TOGETHER_SQL}) t USING (song_id) GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id) AS INTEGER) AS rank
           FROM scores ANTI JOIN known USING (user_id, song_id))
SELECT user_id, rank, r.song_id, s.title, score FROM ranked r LEFT JOIN ({plays.DIM_SONGS_SQL}) s USING (song_id) WHERE rank <= 10
"""

UPGRADE_FUNNEL_SQL = """
WITH lines AS (SELECT TRY_CAST(trim(userId) AS BIGINT) AS user_id, page, level, ts FROM activity_log WHERE TRY_CAST(trim(userId) AS BIGINT) IS NOT NULL),
views AS (SELECT user_id, min(ts) AS seen FROM lines WHERE page = 'Upgrade' AND level = 'free' GROUP BY user_id),
submits AS (SELECT user_id, min(ts) AS sent FROM lines JOIN views USING (user_id) WHERE page = 'Submit Upgrade' AND ts > seen GROUP BY user_id),
payers AS (SELECT DISTINCT user_id FROM lines JOIN submits USING (user_id) WHERE page = 'NextSong' AND level = 'paid' AND ts > sent)
SELECT CAST(date_trunc('week', epoch_ms(seen)) AS DATE) AS week, count(*) AS viewed, count(s.user_id) AS submitted, count(p.user_id) AS subscribed
FROM views v LEFT JOIN submits s USING (user_id) LEFT JOIN payers p USING (user_id) GROUP BY 1
"""
