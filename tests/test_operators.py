"""Operators and column functions on small rows built here, odd rows included."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.keys import hourly_play_key, play_key
from starloom.functions.text import blank_to_null, clean_text, digits_to_bigint, plain_number_text, whole_number_text
from starloom.operators import joins, rows
from tests.conftest import plan_text


def test_latest_and_first_per_key_use_order_then_values(spark):
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 7, None), (1, None, "z"), (2, 1, "b"), (2, 1, "c"), (None, 3, "n")],
        "k int, o int, v string",
    )
    latest = {r.k: r.v for r in rows.latest_per_key(df, ["k"], ["o"]).collect()}
    first = {r.k: r.v for r in rows.first_per_key(df, ["k"], ["o"]).collect()}
    assert latest == {1: None, 2: "c", None: "n"}  # a NULL value in the last row overwrites
    assert first == {1: "z", 2: "b", None: "n"}  # NULL order sorts first


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.sampled_from(["a", "b", None])), min_size=1, max_size=30),
       st.integers(1, 7))
def test_latest_per_key_does_not_depend_on_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k int, o int, v string")
    want = {}
    for k, o, v in sorted(data, key=lambda t: (t[1], t[2] is not None, t[2] or "")):
        want[k] = v
    got = {r.k: r.v for r in rows.latest_per_key(df.repartition(parts), ["k"], ["o"]).collect()}
    assert got == want


def test_union_batches_by_name_with_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, t string")
    b = spark.createDataFrame([("y", 2.5)], "t string, extra double")
    got = rows.union_batches(a, b, a)
    assert got.columns == ["id", "t", "extra"]
    assert Counter(tuple(r) for r in got.collect()) == Counter([(1, "x", None), (None, "y", 2.5), (1, "x", None)])


def test_drop_empty_rows_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), None), (None, None), (1.0, None), (None, "t")], "x double, s string")
    assert rows.drop_empty_rows(df).count() == 2


def test_preview_is_ordered(spark):
    df = spark.createDataFrame([(i,) for i in (5, 3, 9, 1, 7, 2)], "id int")
    assert [r.id for r in rows.preview(df, ["id"], 3).collect()] == [1, 2, 3]


def test_new_keys_only_handles_nulls_and_repeats(spark):
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "n"), (3, "d")], "k int, v string")
    target = spark.createDataFrame([(1,), (None,)], "k int")
    got = sorted((r.k, r.v) for r in joins.new_keys_only(batch, target, "k").collect())
    assert got == [(2, "b"), (2, "c"), (3, "d")]


def test_text_functions(spark):
    df = spark.createDataFrame([("  ", " x ", "12", 101.0, 1.5, 373.70673), ("", "abc", " 7 ", None, float("nan"), 300.0)],
                               "a string, b string, u string, code double, frac double, length double")
    got = df.select(
        blank_to_null("a").alias("a"), clean_text("b", 2).alias("b"), digits_to_bigint("u").alias("u"),
        whole_number_text("code").alias("code"), whole_number_text("frac").alias("frac"),
        plain_number_text("length").alias("length"),
    ).collect()
    assert tuple(got[0]) == (None, " x", 12, "101", "1.5", "373.70673")
    assert got[1].a is None and got[1].b == "ab" and got[1].u == 7 and got[1].code is None and got[1].length == "300"
    assert got[1].frac in ("NaN", None) or math.isnan(float(got[1].frac))


def test_play_keys(spark):
    df = spark.createDataFrame([(338, 4, 1541105830796)], "sessionId bigint, itemInSession bigint, ts bigint")
    r = df.select(play_key().alias("p"), hourly_play_key().alias("h")).collect()[0]
    assert r.p == hashlib.md5(b"338|4|1541105830796").hexdigest()
    assert r.h == hashlib.md5(b"3382018-11-01 20:57:10").hexdigest()


def test_plain_number_text_edges(spark):
    values = [(12345678.5,), (0.000012,), (1e30,), (float("nan"),), (float("inf"),), (-3.0,), (0.1,), (None,)]
    got = [r[0] for r in spark.createDataFrame(values, "x double").select(plain_number_text("x")).collect()]
    assert got[:2] == ["12345678.5", "0.000012"]
    assert got[2] is not None and got[3] == "NaN" and got[4] == "Infinity"
    assert got[5:] == ["-3", "0.1", None]


def test_drop_incomplete_rows_keeps_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), 2), (None, 3), (2.0, None)], "x double, y int")
    assert sorted(r.y for r in rows.drop_incomplete_rows(df, ["x", "y"]).collect()) == [1, 2]


def test_missing_day_counts_have_no_date(spark):
    from starloom.functions.temporal import sas_date

    days = spark.createDataFrame([(1.0,), (float("nan"),), (0.0,), (None,)], "days double")
    assert [str(r[0]) for r in days.select(sas_date("days")).collect()] == ["1960-01-02", "None", "None", "None"]


def test_profile_of_an_empty_table(spark):
    from starloom.plans.arrivals import build_missing_value_profile

    got = build_missing_value_profile(spark.createDataFrame([], "a double, b double")).collect()
    assert {r["column_name"]: r["missing_fraction"] for r in got} == {"a": None, "b": None}


def test_distinct_rows_are_dealt_out_before_they_are_compared(spark):
    made = spark.createDataFrame([(1, "a", 0.0), (1, "a", -0.0), (None, None, None), (None, None, None), (1, "b", 0.0)], "k int, t string, x double")
    distinct = rows.distinct_rows(made)
    assert sorted(map(str, (tuple(r) for r in distinct.collect()))) == ["(1, 'a', 0.0)", "(1, 'b', 0.0)", "(None, None, None)"]
    tree = plan_text(rows.distinct_rows(made)).split("\n\n")[0]
    assert tree.count("Exchange") == 1 and tree.rindex("HashAggregate") < tree.index("Exchange")  # the plan's top comes first
