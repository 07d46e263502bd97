"""Listening questions: compared with their SQL on the tables, and with plain Python on made-up lines of one very busy user or session."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from starloom.plans import listening, plays
from tests.conftest import assert_same_rows, plan_text

CASES = [
    (listening.subscription_history, listening.SUBSCRIPTION_HISTORY_SQL),
    (listening.session_summary, listening.SESSION_SUMMARY_SQL),
    (listening.listener_retention, listening.LISTENER_RETENTION_SQL),
    (listening.monthly_song_chart, listening.MONTHLY_SONG_CHART_SQL),
    (listening.songs_played_together, listening.SONGS_PLAYED_TOGETHER_SQL),
    (listening.unresolved_play_reasons, listening.UNRESOLVED_PLAY_REASONS_SQL),
    (listening.listener_recommendations, listening.LISTENER_RECOMMENDATIONS_SQL),
    (listening.upgrade_funnel, listening.UPGRADE_FUNNEL_SQL),
]
DAY = 86_400_000


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, duck, job, sql):
    assert_same_rows(job(spark, small_dir), duck, sql)


def test_periods_of_a_busy_user_run_across_days(spark):
    # one made-up user with lines on 30 days, twice each
    levels = ["free" if (k // 7) % 2 else "paid" for k in range(300)]
    lines = [("NextSong", " 7 ", level, k * DAY // 10, "f", k) for k, level in enumerate(levels)] * 2
    log = spark.createDataFrame([*lines, ("Home", "7", "free", 5, "f", 999)], "page string, userId string, level string, ts long, file_name string, line_no long")
    got = listening.build_subscription_history(log).orderBy("period").collect()
    starts = [k for k in range(300) if k == 0 or levels[k] != levels[k - 1]]
    assert [(r.period, r.level) for r in got] == [(i + 1, levels[k]) for i, k in enumerate(starts)]
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]
    assert [r.is_current for r in got] == [False] * (len(starts) - 1) + [True]


def test_songs_of_a_long_session_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(listening, "SESSION_BLOCK", 3)
    sessions = {1: range(25), 2: range(0, 25, 3), 3: [4], 4: [1, 2, 2]}
    fact = spark.createDataFrame([(s, f"SO{k:02}") for s, songs in sessions.items() for k in songs] + [(1, None)], "session_id long, song_id string")
    together = Counter(p for songs in sessions.values() for p in combinations(sorted(set(songs)), 2))
    want = {}
    for song in range(25):
        others = {b if a == song else a: n for (a, b), n in together.items() if song in (a, b)}
        for rank, other in enumerate(sorted(others, key=lambda o: (-others[o], o))[:5], 1):
            want[f"SO{song:02}", rank] = (f"SO{other:02}", others[other])
    assert {(r.song_id, r.rank): (r.other_song_id, r.sessions) for r in listening.build_songs_played_together(fact).collect()} == want


def test_upgrade_steps_must_follow_each_other(spark):
    # made-up users: 1 completes the funnel, 2 paid only before submitting, 3 submitted before viewing, 4 viewed as a paying user
    lines = [("1", "Upgrade", "free", 10), ("1", "Upgrade", "free", 90), ("1", "Submit Upgrade", "free", 20), ("1", "NextSong", "paid", 30),
             ("2", "Upgrade", "free", 10), ("2", "NextSong", "paid", 15), ("2", "Submit Upgrade", "free", 20),
             ("3", "Submit Upgrade", "free", 5), ("3", "Upgrade", "free", 10), ("4", "Upgrade", "paid", 10), (" ", "Upgrade", "free", 10)]
    log = spark.createDataFrame(lines * 2, "userId string, page string, level string, ts long")
    assert [tuple(r)[1:] for r in listening.build_upgrade_funnel(log).collect()] == [(3, 2, 1)]


def test_every_outcome_appears_without_plays(spark, tiny_dir):
    log, catalog = (spark.read.parquet(f"{tiny_dir}/{t}.parquet") for t in ("activity_log", "song_catalog"))
    got = {r.outcome: r.plays for r in listening.build_unresolved_play_reasons(log.where("false"), catalog).collect()}
    assert got == dict.fromkeys(("resolved", "length", "spelling", "artist", "unknown"), 0)


def test_preview_gives_whole_fact_rows(spark, small_dir):
    from starloom.plans.plays import fact_songplays

    rows = listening.songplays_preview(spark, small_dir)
    assert rows.count() == 5 and rows.exceptAll(fact_songplays(spark, small_dir)).count() == 0


def test_chart_passes_on_only_the_best_songs_of_each_task(spark, small_dir):
    plan = listening.monthly_song_chart(spark, small_dir)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan


def test_songs_heard_together_need_only_what_resolves_a_play(spark, tiny_dir):
    plan = plan_text(plays.heard_songs(spark, tiny_dir))
    assert "sessionId" in plan and "userAgent" not in plan and "location" not in plan


def test_pairs_of_songs_are_shuffled_as_numbers(spark, tiny_dir):
    plan = plan_text(listening.songs_played_together(spark, tiny_dir))
    pairs = next(line for line in plan.splitlines() if re.search(r"hashpartitioning\(song#\d+L, other#\d+L", line))
    assert "song_id" not in pairs


def test_near_songs_reach_a_listener_as_one_list_for_each_known_song(spark):
    # made-up plays: songs A to D in one session, A and B also in another; user 1 knows A, user 2 knows A and B, user 3 knows E, heard alone
    plays_of = [(1, 10, "A"), (1, 10, "A"), (2, 10, "A"), (2, 10, "B"), (None, 10, "C"), (None, 10, "D"), (2, 11, "A"), (2, 11, "B"), (3, 12, "E"), (3, 12, None)]
    fact = spark.createDataFrame(plays_of, "user_id long, session_id long, song_id string")
    songs = spark.createDataFrame([(s, f"title {s}") for s in "ABCE"], "song_id string, title string")
    got = listening.build_listener_recommendations(fact, songs)
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, "B", "title B", 2), (1, 2, "C", "title C", 1), (1, 3, "D", None, 1), (2, 1, "C", "title C", 2), (2, 2, "D", None, 2)]
    plan = plan_text(got)
    lists = [line for line in plan.splitlines() if re.search(r"hashpartitioning\(user_id#\d+L, \d+\)", line)]
    assert lists and not re.search(r"hashpartitioning\(user_id#\d+L, other", plan)
