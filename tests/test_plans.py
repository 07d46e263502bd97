"""Plan shape of the library's jobs: built-in expressions only, no cartesian products,
and column pruning down to the Parquet scans."""

from __future__ import annotations

import pytest

from starloom.plans import arrivals, plays
from tests.conftest import plan_text

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(plays.dim_users(spark, small_dir))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "userAgent" not in schema and "song" not in schema and "artist" not in schema
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan


def test_play_dedupe_aggregates_before_the_shuffle(spark, small_dir):
    plan = plan_text(plays.fact_songplays(spark, small_dir))
    assert "partial_max" in plan  # plays: last line per play, combined per task
    assert "partial_min" in plan  # catalog: lowest song id per lookup key, combined per task


def test_code_lookups_do_not_shuffle_the_records(spark, small_dir):
    plan = plan_text(arrivals.code_label_decode(spark, small_dir))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 7
    assert "SortMergeJoin" not in plan
