"""The play star builders against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from starloom.plans import plays
from tests.conftest import assert_same_rows

CASES = [
    (plays.dim_songs, plays.DIM_SONGS_SQL),
    (plays.dim_artists, plays.DIM_ARTISTS_SQL),
    (plays.dim_users, plays.DIM_USERS_SQL),
    (plays.dim_time, plays.DIM_TIME_SQL),
    (plays.fact_songplays, plays.FACT_SONGPLAYS_SQL),
    (plays.song_lookup_resolve, plays.SONG_LOOKUP_RESOLVE_SQL),
    (plays.songplay_hash_key, plays.SONGPLAY_HASH_KEY_SQL),
    (plays.exact_catalog_match, plays.EXACT_CATALOG_MATCH_SQL),
    (plays.rounded_catalog_match, plays.ROUNDED_CATALOG_MATCH_SQL),
    (plays.title_only_match, plays.TITLE_ONLY_MATCH_SQL),
    (plays.log_exact_dedupe, plays.LOG_EXACT_DEDUPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, duck, job, sql):
    assert_same_rows(job(spark, small_dir), duck, sql)


def test_fact_has_one_row_per_play(spark, small_dir):
    fact = plays.fact_songplays(spark, small_dir)
    assert fact.count() == fact.select("songplay_id").distinct().count()


def test_time_week_is_iso(spark):
    df = spark.createDataFrame([(1546214400000,), (1451606400000,)], "ts bigint")  # 2018-12-31, 2016-01-01
    log = df.selectExpr("ts", "'NextSong' as page")
    got = {r.start_time.date().isoformat(): (r.week, r.year, r.weekday) for r in plays.build_dim_time(log).collect()}
    assert got["2018-12-31"] == (1, 2018, 0)
    assert got["2016-01-01"] == (53, 2016, 4)
