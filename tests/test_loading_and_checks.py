"""Load modes and quality checks."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starloom.operators import loads
from starloom.plans import checks, loading, plays
from starloom.session import work_database
from tests.conftest import assert_same_rows

CASES = [
    (checks.table_row_counts, checks.TABLE_ROW_COUNTS_SQL),
    (checks.check_not_empty, checks.CHECK_NOT_EMPTY_SQL),
    (checks.constraint_violations, checks.CONSTRAINT_VIOLATIONS_SQL),
    (checks.star_reference_check, checks.STAR_REFERENCE_CHECK_SQL),
    (loading.partitioned_write, loading.PARTITIONED_WRITE_SQL),
    (loading.append_load, loading.APPEND_LOAD_SQL),
    (loading.replace_load, loading.REPLACE_LOAD_SQL),
    (loading.upsert_latest, loading.UPSERT_LATEST_SQL),
    (loading.insert_ignore, loading.INSERT_IGNORE_SQL),
    (loading.dense_sequence_keys, loading.DENSE_SEQUENCE_KEYS_SQL),
    (loading.new_keys_only, loading.NEW_KEYS_ONLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, duck, job, sql):
    assert_same_rows(job(spark, small_dir), duck, sql)


def test_row_count_report_does_not_raise(spark):
    df = spark.range(3)
    got = {r.table_name: (r.rows, r.passed) for r in checks.row_count_report({"a": df, "b": df.where("id < 0")}).collect()}
    assert got == {"a": (3, True), "b": (0, False)}


def test_unknown_mode_leaves_target_unchanged(spark):
    table = f"{work_database(spark, 'mode-check')}.t"
    loads.load(spark.range(3), table, "replace")
    with pytest.raises(loads.LoadError):
        loads.load(spark.range(10), table, "overwrite")
    assert spark.table(table).count() == 3


def test_append_twice_holds_rows_twice_and_replace_swaps(spark):
    table = f"{work_database(spark, 'append-check')}.t"
    loads.load(spark.range(4), table, "append")
    loads.load(spark.range(4), table, "append")
    assert spark.table(table).count() == 8
    loads.load(spark.range(2), table, "replace")
    assert sorted(r.id for r in spark.table(table).collect()) == [0, 1]


def test_upsert_is_idempotent_and_order_wins(spark):
    schema = "k int, v string, o int"
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 1)], schema)
    batch = spark.createDataFrame([(1, None, 7), (2, "late", 0), (3, "c", 1)], schema)
    once = loads.upsert_latest(target, batch, ["k"], ["o"])
    twice = loads.upsert_latest(once, batch, ["k"], ["o"])
    want = {(1, None, 7), (2, "b", 1), (3, "c", 1)}
    assert {tuple(r) for r in once.collect()} == want == {tuple(r) for r in twice.collect()}


def test_insert_ignore_keeps_first_within_and_across_batches(spark):
    schema = "k int, v string, o int"
    target = spark.createDataFrame([(1, "old", 0)], schema)
    batch = spark.createDataFrame([(1, "new", 1), (2, "second", 2), (2, "first", 1)], schema)
    added = loads.insert_ignore(target, batch, ["k"], ["o"])
    assert {tuple(r) for r in added.collect()} == {(2, "first", 1)}


def test_dense_ids_continue_from_target_maximum(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/activity_log.parquet")
    first = loading.build_dense_play_ids(log.where("ts < 1543000000000"))
    top = first.agg(F.max("songplay_id")).collect()[0][0]
    assert top == first.count()
    later = loading.build_dense_play_ids(log.where("ts >= 1543000000000"), start=top + 1)
    ids = sorted(r.songplay_id for r in later.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_dense_ids_independent_of_partitioning(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/activity_log.parquet")
    a = {tuple(r) for r in loading.build_dense_play_ids(log).collect()}
    b = {tuple(r) for r in loading.build_dense_play_ids(log.repartition(13)).collect()}
    assert a == b


def test_partitioned_folders_hold_their_month(spark, small_dir):
    back = loading.partitioned_write(spark, small_dir)
    bad = back.where((F.year("start_time") != F.col("year")) | (F.month("start_time") != F.col("month")))
    assert bad.count() == 0


def test_run_slice_stage_matches_sql_and_repeats(spark, small_dir, duck):
    assert_same_rows(loading.run_slice_stage(spark, small_dir), duck, loading.RUN_SLICE_STAGE_SQL)


def test_mistyped_append_leaves_the_table_as_it_was(spark):
    table = f"{work_database(spark, 'append-check')}.t"
    loads.load(spark.range(4), table, "append")
    for wrong in (spark.createDataFrame([("x",)], "id string"), spark.range(3).select("id", "id")):
        with pytest.raises(AnalysisException):
            loads.load(wrong, table, "append")
    assert spark.table(table).schema.simpleString() == "struct<id:bigint>" and spark.table(table).count() == 4


def test_failed_replacement_leaves_the_table_as_it_was(spark):
    table = f"{work_database(spark, 'replace-check')}.t"
    loads.replace_table(spark.range(4), table)
    with pytest.raises(Exception, match="made to fail"):
        loads.replace_table(spark.range(4).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), table)
    assert spark.table(table).count() == 4
    loads.replace_table(spark.table(table).where("id > 1"), table)  # a table may be replaced by a query on itself
    assert spark.table(table).count() == 2


def test_replace_partitions_keeps_other_partitions(spark):
    table = f"{work_database(spark, 'monthly')}.t"
    loads.replace_partitions(spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "m string, v string"), table, "m")
    again = spark.createDataFrame([("2", "b2"), ("2", "b3")], "m string, v string")
    loads.replace_partitions(again, table, "m")
    loads.replace_partitions(again, table, "m", loaded=["2", "3"])
    assert sorted((r.m, r.v) for r in spark.table(table).collect()) == [("1", "a"), ("2", "b2"), ("2", "b3")]


def test_compaction_keeps_rows_and_compact_months(spark):
    table = f"{work_database(spark, 'compaction')}.t"
    rows = spark.range(600).select("id", (F.col("id") % 3).alias("m"))
    rows.where("m < 2").repartition(5).write.partitionBy("m").format("parquet").saveAsTable(table)
    rows.where("m = 2").coalesce(1).write.insertInto(table)
    files = lambda: {r.m: {f for f in r.files} for r in spark.table(table).groupBy("m").agg(F.collect_set("_metadata.file_path").alias("files")).collect()}
    before = files()
    report = {r.m: (r.files_before, r.files_after) for r in loads.compact_partitions(spark, table, ["m"]).collect()}
    after = files()
    assert report == {0: (5, 1), 1: (5, 1), 2: (1, 1)} and after[2] == before[2]
    assert {r.m: (r.files_before, r.files_after) for r in loads.compact_partitions(spark, table, ["m"]).collect()} == {m: (1, 1) for m in range(3)}
    assert files() == after and spark.table(table).exceptAll(rows).isEmpty() and spark.table(table).count() == 600


def test_user_upserts_in_file_batches_equal_one_load(spark, tiny_dir):
    log = spark.read.parquet(f"{tiny_dir}/activity_log.parquet")
    lines = plays.user_play_lines(log).select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
        "file_name", "ts", "line_no",
    )
    target = None
    for month in ("log_data/2018/11/", "log_data/2018/12/", "log_data/2019/"):
        batch = lines.where(F.col("file_name").startswith(month))
        target = loads.upsert_latest(target, batch, ["user_id"], ["file_name", "ts", "line_no"])
        target = spark.createDataFrame(target.collect(), target.schema)
    again = loads.upsert_latest(target, lines.where(F.col("file_name").startswith("log_data/2019/")), ["user_id"],
                                ["file_name", "ts", "line_no"])
    want = {tuple(r) for r in loading.build_user_upserts(log).collect()}
    assert {tuple(r)[:5] for r in target.collect()} == want == {tuple(r)[:5] for r in again.collect()}


def test_song_inserts_in_folder_batches_equal_one_load(spark, tiny_dir):
    catalog = spark.read.parquet(f"{tiny_dir}/song_catalog.parquet").withColumn("_batch", loading.song_batch())
    folders = sorted(r[0] for r in catalog.select("_batch").distinct().collect())
    order = ["_batch", "file_name", *plays.CATALOG_ORDER]
    target = None
    for chunk in (folders[: len(folders) // 2], folders[len(folders) // 2:], folders[:3]):
        added = loads.insert_ignore(target, catalog.where(F.col("_batch").isin(chunk)), ["song_id"], order)
        target = added if target is None else target.unionByName(added)
        target = spark.createDataFrame(target.collect(), target.schema)
    want = {tuple(r) for r in loading.build_song_inserts(spark.read.parquet(f"{tiny_dir}/song_catalog.parquet")).collect()}
    assert {tuple(r[c] for c in loading.SONG_COLUMNS) for r in target.collect()} == want
    assert target.count() == len(want)


def test_to_declared_casts_by_position_and_fails_on_bad_values(spark):
    schema = spark.createDataFrame([], "id bigint, name string").schema
    got = loads.to_declared(spark.createDataFrame([("7", 3)], "a string, b int"), schema)
    assert got.dtypes == [("id", "bigint"), ("name", "string")] and tuple(got.collect()[0]) == (7, "3")
    with pytest.raises(Exception):
        loads.to_declared(spark.createDataFrame([("x", 1)], "a string, b int"), schema).collect()
    with pytest.raises(loads.LoadError):
        loads.to_declared(spark.range(1), schema)


def test_dense_ids_loaded_in_two_steps_keep_their_numbers(spark, tiny_dir):
    log = spark.read.parquet(f"{tiny_dir}/activity_log.parquet")
    table = f"{work_database(spark, 'play-ids')}.t"
    early = log.where("ts < 1543600000000")
    loading.load_dense_play_ids(early, table)
    first = {(r.start_time, r.session_id, r.item_in_session): r.songplay_id for r in spark.table(table).collect()}
    loading.load_dense_play_ids(log, table)
    loading.load_dense_play_ids(log, table)
    after = {(r.start_time, r.session_id, r.item_in_session): r.songplay_id for r in spark.table(table).collect()}
    assert all(after[k] == v for k, v in first.items())
    assert sorted(after.values()) == list(range(1, len(after) + 1))
    later = sorted((k, v) for k, v in after.items() if k not in first)
    assert [v for _, v in later] == list(range(len(first) + 1, len(after) + 1))
