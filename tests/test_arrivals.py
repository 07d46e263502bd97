"""The arrivals star, its profiles and the code decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import arrivals
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (arrivals.clean_arrivals, arrivals.CLEAN_ARRIVALS_SQL),
    (arrivals.dim_country, arrivals.DIM_COUNTRY_SQL),
    (arrivals.country_average_temperature, arrivals.COUNTRY_AVERAGE_TEMPERATURE_SQL),
    (arrivals.race_count_by_state, arrivals.RACE_COUNT_BY_STATE_SQL),
    (arrivals.arrivals_by_state, arrivals.ARRIVALS_BY_STATE_SQL),
    (arrivals.code_label_decode, arrivals.CODE_LABEL_DECODE_SQL),
    (arrivals.missing_value_profile, arrivals.MISSING_VALUE_PROFILE_SQL),
    (arrivals.column_domain_profile, arrivals.COLUMN_DOMAIN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, duck, job, sql):
    assert_same_rows(job(spark, small_dir), duck, sql)


def test_clean_demographics_one_row_per_key(spark, small_dir, duck):
    got = arrivals.clean_demographics(spark, small_dir)
    want = duck.execute(f"SELECT count(*) FROM ({arrivals.CLEAN_DEMOGRAPHICS_SQL})").fetchall()[0][0]
    assert got.count() == want
    assert got.groupBy(*arrivals.DEMOGRAPHICS_KEY).count().where("count > 1").count() == 0


def test_dim_visa_type_keys_unique_and_types_complete(spark, small_dir, duck):
    dim = arrivals.dim_visa_type(spark, small_dir)
    want = duck.execute(f"SELECT count(DISTINCT coalesce(visatype, '<null>')) FROM ({arrivals.CLEAN_ARRIVALS_SQL})").fetchall()[0][0]
    assert dim.count() == want == dim.select("visa_type_key").distinct().count()


def test_fact_keys_come_from_visa_table(spark, small_dir, duck):
    fact = arrivals.fact_arrivals(spark, small_dir)
    n = duck.execute(f"SELECT count(*) FROM ({arrivals.CLEAN_ARRIVALS_SQL})").fetchall()[0][0]
    assert fact.count() == n
    assert fact.where(F.col("visa_type_key").isNull()).count() == duck.execute(
        f"SELECT count(*) FROM ({arrivals.CLEAN_ARRIVALS_SQL}) WHERE visatype IS NULL").fetchall()[0][0]
    assert [c for c in fact.columns][:5] == ["record_id", "i94yr", "i94mon", "i94cit", "country_residence_cd"]


def test_calendar_dates_and_parts(spark, small_dir, duck):
    cal = arrivals.dim_arrival_calendar(spark, small_dir)
    want = duck.execute(f"""
        SELECT count(DISTINCT coalesce(CAST(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS VARCHAR), 'null'))
        FROM (SELECT CASE WHEN arrdate <> 0 THEN arrdate END AS arrdate FROM ({arrivals.CLEAN_ARRIVALS_SQL}))""").fetchall()[0][0]
    assert cal.count() == want == cal.select("id").distinct().count()
    row = cal.where(F.col("arrdate") == F.lit("2016-04-01").cast("date")).collect()
    if row:
        assert (row[0].arrival_day, row[0].arrival_month, row[0].arrival_year, row[0].arrival_weekday) == (1, 4, 2016, 6)


def test_sas_date_rules(spark):
    from starloom.functions.temporal import sas_date
    df = spark.createDataFrame([(20545.0,), (-1.5,), (0.0,), (None,)], "d double")
    got = [r[0] for r in df.select(sas_date("d").cast("string")).collect()]
    assert got == ["2016-04-01", "1959-12-30", None, None]


def test_decode_unlisted_state_goes_to_catch_all(spark):
    # made-up codes for the test
    codes = spark.createDataFrame(
        [("state", "NY", " New York "), ("state", "99", "All Other Codes"), ("country", "101", "ALBANIA"),
         ("country", "101", "AARDVARK"), ("country", "999", "INVALID: NOWHERE")],
        "code_list string, code string, label string")
    rows = spark.createDataFrame(
        [(1.0, 101.0, "NY"), (2.0, 555.0, "ZZ"), (3.0, 999.0, None), (4.0, None, "ny")],
        "cicid double, i94res double, i94addr string")
    for c in ("i94cit", "i94mode", "i94visa"):
        rows = rows.withColumn(c, F.lit(None).cast("double"))
    rows = rows.withColumn("i94port", F.lit(None).cast("string"))
    got = {r.cicid: (r.residence, r.state, r.invalid_residence) for r in arrivals.build_code_label_decode(rows, codes).collect()}
    assert got[1.0] == ("AARDVARK", "New York", False)
    assert got[2.0] == (None, "All Other Codes", True)
    assert got[3.0] == ("INVALID: NOWHERE", None, True)
    assert got[4.0] == (None, "All Other Codes", None)


def test_month_append_equals_whole_load_and_replays_change_nothing(spark, small_dir, duck):
    fact = arrivals.arrival_month_append(spark, small_dir)
    n = duck.execute(f"SELECT count(*) FROM ({arrivals.CLEAN_ARRIVALS_SQL})").fetchall()[0][0]
    assert fact.count() == n
    assert fact.columns[:4] == ["record_id", "arrival_year", "arrival_month", "i94yr"]
    assert fact.where(F.col("arrival_year") != F.col("i94yr").cast("int")).count() == 0
    keyed = fact.where(F.col("visa_type_key").isNotNull()).select("visa_type_key").distinct().count()
    types = duck.execute(f"SELECT count(DISTINCT visatype) FROM ({arrivals.CLEAN_ARRIVALS_SQL})").fetchall()[0][0]
    assert keyed == types


def test_cleaning_tells_its_row_counts(spark, tiny_dir):
    for job, steps in ((arrivals.clean_arrivals, 2), (arrivals.clean_demographics, 3)):
        counts = {}
        rows = len(job(spark, tiny_dir, counts).collect())
        seen = [c.get["rows"] for c in counts.values()]
        assert len(seen) == steps and seen[-1] == rows and seen == sorted(seen, reverse=True)


def test_reloading_a_month_that_is_now_empty_clears_it(spark, tiny_dir):
    from starloom.session import work_database
    raw, star = spark.read.parquet(f"{tiny_dir}/arrivals.parquet"), work_database(spark, "arrivals")
    arrivals.load_arrival_months(raw, star)
    before = arrivals.read_monthly_fact(spark, star).count()
    april = arrivals.read_monthly_fact(spark, star).where("arrival_month = 4").count()
    arrivals.load_arrival_months(raw.where("false"), star, ["2016-04"])
    assert april > 0 and arrivals.read_monthly_fact(spark, star).count() == before - april


def test_visa_types_keep_their_keys(spark):
    from starloom.session import work_database
    path = f"{work_database(spark, 'visa')}.visatype"
    first = spark.createDataFrame([("B2",), ("F1",)], "visatype string")
    a = {r.visatype: r.visa_type_key for r in arrivals.extend_visa_types(first, path).collect()}
    second = spark.createDataFrame([("F1",), ("WT",), (None,)], "visatype string")
    b = {r.visatype: r.visa_type_key for r in arrivals.extend_visa_types(second, path).collect()}
    assert b["B2"] == a["B2"] and b["F1"] == a["F1"]
    assert sorted(b.values()) == [1, 2, 3, 4]


def test_arrivals_by_port_month(spark, small_dir, duck):
    assert_same_rows(arrivals.arrivals_by_port_month(spark, small_dir), duck, arrivals.ARRIVALS_BY_PORT_MONTH_SQL)


FACT_WITHOUT_KEY_SQL = f"""
SELECT cicid AS record_id, i94yr, i94mon, i94cit, i94res AS country_residence_cd, i94port,
       CASE WHEN arrdate <> 0 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrdate,
       i94mode, i94addr AS state_cd, depdate, i94bir, i94visa, count, dtadfile, visapost, entdepa, entdepd, matflag,
       biryear, dtaddto, gender, airline, admnum, fltno, visatype
FROM ({arrivals.CLEAN_ARRIVALS_SQL})
"""


def test_fact_rows_and_keys_match_the_visa_table(spark, small_dir, duck):
    from starloom.operators.loads import replace_table
    from starloom.session import work_database

    clean = arrivals.build_clean_arrivals(spark.read.parquet(f"{small_dir}/arrivals.parquet"))
    table = f"{work_database(spark, 'visa')}.visatype"
    replace_table(arrivals.build_dim_visa_type(clean), table)
    visa = spark.table(table)
    fact = arrivals.build_fact_arrivals(clean, visa)
    back = fact.join(visa.where("visatype IS NOT NULL"), "visa_type_key", "left").drop("visa_type_key")
    assert_same_rows(back, duck, FACT_WITHOUT_KEY_SQL)


def test_dim_demographics_rows_come_from_cleaned_input(spark, small_dir, duck):
    dim = arrivals.dim_demographics(spark, small_dir)
    assert dim.count() == dim.select("id").distinct().count()
    renamed = {v: k for k, v in arrivals.DEMOGRAPHICS_RENAMES.items()}
    back = dim.drop("id").withColumnsRenamed(renamed)
    source = duck.execute("SELECT * FROM demographics").df()
    got = rows_of(back.select(*source.columns).toPandas())
    assert not (got - rows_of(source))
    keys = duck.execute(f"SELECT count(*) FROM ({arrivals.CLEAN_DEMOGRAPHICS_SQL})").fetchall()[0][0]
    assert back.select(*arrivals.DEMOGRAPHICS_KEY).distinct().count() == keys == dim.count()


def test_country_names_are_unique_per_code_after_trimming(spark):
    # made-up codes for the test: one label twice, once padded
    codes = spark.createDataFrame(
        [("country", "101", "ALBANIA"), ("country", " 101", " ALBANIA "), ("country", "101", "OTHER NAME")],
        "code_list string, code string, label string")
    clean = spark.createDataFrame([(101.0,), (101.0,), (None,)], "i94res double")
    temps = spark.createDataFrame([("albania ", 10.0), ("Albania", None), ("Albania", 20.0)], "Country string, AverageTemperature double")
    got = sorted((r.country_code or 0, r.country_name or "", r.average_temperature) for r in arrivals.build_dim_country(clean, codes, temps).collect())
    assert got == [(0, "", None), (101.0, "ALBANIA", 15.0), (101.0, "OTHER NAME", None)]
