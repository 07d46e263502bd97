"""The arrivals star: cleaned traveller arrival records with visa type, arrival calendar,
country and city demographics dimensions, plus the profiles and lookups around them.

Code lists, visa types and country codes are small, bounded domains; they are
broadcast after a size check.  Everything that grows with the arrivals (the fact,
the profiles, the per-state counts) is computed with combining aggregates, so the
port that takes a large share of the records does not load one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.temporal import sas_date, weekday_sunday1
from starloom.functions.text import whole_number_text
from starloom.operators.loads import (
    append_table,
    dense_ids,
    next_start,
    replace_partitions,
    replace_table,
)
from starloom.operators.rows import drop_empty_rows, drop_incomplete_rows, first_per_key
from starloom.session import prepare, work_database
from starloom.sources.tables import read_table

# Arrival columns in extract order, with their types.
ARRIVAL_COLUMNS = {
    "cicid": "double", "i94yr": "double", "i94mon": "double", "i94cit": "double", "i94res": "double",
    "i94port": "string", "arrdate": "double", "i94mode": "double", "i94addr": "string", "depdate": "double",
    "i94bir": "double", "i94visa": "double", "count": "double", "dtadfile": "string", "visapost": "string",
    "occup": "string", "entdepa": "string", "entdepd": "string", "entdepu": "string", "matflag": "string",
    "biryear": "double", "dtaddto": "string", "gender": "string", "insnum": "string", "airline": "string",
    "admnum": "double", "fltno": "string", "visatype": "string",
}

# The arrivals columns as a schema, for readers of raw extracts.
ARRIVALS_SCHEMA = T.StructType([
    T.StructField(name, T.DoubleType() if kind == "double" else T.StringType()) for name, kind in ARRIVAL_COLUMNS.items()
])

# Nearly always empty columns that cleaning drops.
SPARSE_COLUMNS = ("occup", "entdepu", "insnum")

# Demographic measures a usable city row must have.
REQUIRED_MEASURES = ("MalePopulation", "FemalePopulation", "NumberOfVeterans", "ForeignBorn", "AverageHouseholdSize")

DEMOGRAPHICS_KEY = ("City", "State", "StateCode", "Race")

# Demographics columns renamed to snake case in the dimension.
DEMOGRAPHICS_RENAMES = {
    "MedianAge": "median_age", "MalePopulation": "male_population", "FemalePopulation": "female_population",
    "TotalPopulation": "total_population", "NumberOfVeterans": "number_of_veterans", "ForeignBorn": "foreign_born",
    "AverageHouseholdSize": "average_household_size", "StateCode": "state_code",
}

# Arrival columns renamed in the fact.
FACT_RENAMES = {"cicid": "record_id", "i94res": "country_residence_cd", "i94addr": "state_cd"}

# Default columns of the value-domain profile.
DOMAIN_COLUMNS = ("i94mode", "i94visa", "visatype", "i94addr")

# The state code that stands for every state not in the list.
OTHER_STATES_CODE = "99"

# Starts of country labels that mark a code as not a valid country of residence.
INVALID_LABEL_PREFIXES = ("INVALID", "No Country Code")


# ---------------------------------------------------------------- cleaning

def build_clean_arrivals(arrivals: DataFrame, before: Observation | None = None, after: Observation | None = None) -> DataFrame:
    """Drop the three sparse columns, then records empty (NULL or NaN) in every remaining column.

    ``before`` and ``after``, when given, receive the row counts as ``rows``.
    """
    if before is not None:
        arrivals = arrivals.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = drop_empty_rows(arrivals.drop(*SPARSE_COLUMNS))
    if after is not None:
        cleaned = cleaned.observe(after, F.count(F.lit(1)).alias("rows"))
    return cleaned


def build_clean_demographics(
    demographics: DataFrame,
    before: Observation | None = None,
    complete: Observation | None = None,
    after: Observation | None = None,
) -> DataFrame:
    """Drop rows missing a required measure, then keep one whole row per city, state, code and race:
    the least by its other columns, in their order."""
    if before is not None:
        demographics = demographics.observe(before, F.count(F.lit(1)).alias("rows"))
    kept = drop_incomplete_rows(demographics, REQUIRED_MEASURES)
    if complete is not None:
        kept = kept.observe(complete, F.count(F.lit(1)).alias("rows"))
    deduped = first_per_key(kept, DEMOGRAPHICS_KEY, []).select(*demographics.columns)
    if after is not None:
        deduped = deduped.observe(after, F.count(F.lit(1)).alias("rows"))
    return deduped


# ---------------------------------------------------------------- dimensions

def build_dim_visa_type(clean: DataFrame) -> DataFrame:
    """Distinct visa types (NULL included) with a unique bigint key."""
    return clean.select("visatype").distinct().withColumn("visa_type_key", F.monotonically_increasing_id())


def build_dim_arrival_calendar(clean: DataFrame) -> DataFrame:
    """Distinct arrival dates (NULL included) with day, ISO week, month, year, weekday (Sunday 1) and an id."""
    dates = clean.select(sas_date("arrdate").alias("arrdate")).distinct()
    return dates.select(
        "arrdate",
        F.dayofmonth("arrdate").alias("arrival_day"),
        F.weekofyear("arrdate").alias("arrival_week"),
        F.month("arrdate").alias("arrival_month"),
        F.year("arrdate").alias("arrival_year"),
        weekday_sunday1("arrdate").alias("arrival_weekday"),
    ).withColumn("id", F.monotonically_increasing_id())


def country_codes(code_lists: DataFrame) -> DataFrame:
    """Country code list: trimmed code and trimmed label, each pair once."""
    return code_lists.where(F.col("code_list") == "country").select(
        F.trim("code").alias("code"), F.trim("label").alias("country_name")
    ).distinct()


def build_country_average_temperature(temperatures: DataFrame) -> DataFrame:
    """Mean of the non-NULL monthly temperatures per country name exactly as written."""
    return temperatures.groupBy("Country").agg(F.avg("AverageTemperature").alias("average_temperature"))


def build_dim_country(clean: DataFrame, code_lists: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Residence codes seen in arrivals with their label and the country's mean temperature.

    Codes are made distinct before any join.  Temperatures are averaged per country
    name compared without case or surrounding spaces.
    """
    residences = clean.select(F.col("i94res").alias("country_code")).distinct()
    codes = country_codes(code_lists)
    named = residences.join(codes, whole_number_text("country_code") == codes["code"], "left").drop("code")
    averages = temperatures.groupBy(F.upper(F.trim("Country")).alias("_country")).agg(
        F.avg("AverageTemperature").alias("average_temperature")
    )
    return named.join(averages, F.upper(F.trim("country_name")) == averages["_country"], "left").select(
        "country_code", "country_name", "average_temperature"
    )


def build_dim_demographics(clean_demographics: DataFrame) -> DataFrame:
    """Cleaned city rows with measures renamed to snake case and a unique bigint id."""
    return clean_demographics.withColumnsRenamed(DEMOGRAPHICS_RENAMES).withColumn("id", F.monotonically_increasing_id())


def build_fact_arrivals(clean: DataFrame, visa_types: DataFrame) -> DataFrame:
    """Cleaned records with id, residence and state renamed, the arrival date as a date and the
    visa type swapped for its key from ``visa_types`` (NULL type gives NULL key)."""
    keys = visa_types.where(F.col("visatype").isNotNull()).select(F.col("visatype").alias("_visatype"), "visa_type_key")
    joined = clean.join(keys, clean["visatype"] == keys["_visatype"], "left")
    columns = []
    for c in clean.columns:
        if c == "visatype":
            columns.append(F.col("visa_type_key"))
        elif c == "arrdate":
            columns.append(sas_date("arrdate").alias("arrdate"))
        else:
            columns.append(F.col(c).alias(FACT_RENAMES.get(c, c)))
    return joined.select(*columns)


# ---------------------------------------------------------------- decoding, counts and profiles

def label_lookup(code_lists: DataFrame) -> DataFrame:
    """One label per (code list, trimmed code): the smallest trimmed label."""
    return code_lists.groupBy("code_list", F.trim("code").alias("code")).agg(F.min(F.trim("label")).alias("label"))


def build_code_label_decode(arrivals: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Each record with a cicid, its coded columns labelled from the code lists.

    Numeric codes match as whole-number text, text codes after trimming.  A state code
    that is not listed takes the label of the catch-all code.
    """
    lookup = label_lookup(code_lists)
    rows = arrivals.where(F.col("cicid").isNotNull()).select(
        "cicid", "i94res", "i94cit", "i94port", "i94mode", "i94addr", "i94visa"
    )

    def labels(list_name: str, alias: str) -> DataFrame:
        return lookup.where(F.col("code_list") == list_name).select(
            F.col("code").alias(f"_{alias}_code"), F.col("label").alias(alias)
        )

    keys = {
        "residence": ("country", whole_number_text("i94res")),
        "citizenship": ("country", whole_number_text("i94cit")),
        "port": ("port", F.trim("i94port")),
        "mode": ("mode", whole_number_text("i94mode")),
        "state_listed": ("state", F.trim("i94addr")),
        "visa_category": ("visa", whole_number_text("i94visa")),
    }
    for alias, (list_name, key) in keys.items():
        lk = labels(list_name, alias)
        rows = rows.join(lk, key == lk[f"_{alias}_code"], "left").drop(f"_{alias}_code")
    # An unlisted, non-NULL state takes the catch-all code's label: a second equi-join on that code.
    other = labels("state", "state_other")
    other_key = F.when(F.col("state_listed").isNull() & F.col("i94addr").isNotNull(), F.lit(OTHER_STATES_CODE))
    rows = rows.join(other, other_key == other["_state_other_code"], "left").drop("_state_other_code")
    state = F.coalesce("state_listed", "state_other")
    flagged = F.col("residence").isNull()
    for prefix in INVALID_LABEL_PREFIXES:
        flagged = flagged | F.col("residence").startswith(prefix)
    invalid = F.when(F.col("i94res").isNull(), F.lit(None).cast("boolean")).otherwise(flagged)
    return rows.select(
        "cicid", "residence", "citizenship", "port", "mode", state.alias("state"), "visa_category",
        invalid.alias("invalid_residence"),
    )


def build_race_count_by_state(demographics: DataFrame) -> DataFrame:
    """Sum of RaceCount per state, every row counted."""
    return demographics.groupBy("State").agg(F.sum("RaceCount").cast("bigint").alias("total_count"))


def build_arrivals_by_state(clean: DataFrame, clean_demographics: DataFrame) -> DataFrame:
    """Arrivals per destination state beside the state's foreign-born share of city population.

    Demographics are reduced to one row per city before summing, since city measures
    repeat on every race row.
    """
    cities = clean_demographics.groupBy("City", "StateCode").agg(
        F.max("ForeignBorn").alias("fb"), F.max("TotalPopulation").alias("tp")
    )
    states = cities.groupBy(F.col("StateCode").alias("state_code")).agg(
        F.sum("fb").cast("bigint").alias("foreign_born"), F.sum("tp").cast("bigint").alias("total_population")
    )
    arrivals = clean.where(F.col("i94addr").isNotNull()).groupBy(F.col("i94addr").alias("state_code")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    joined = states.join(arrivals, "state_code", "left")
    share = F.when(F.col("total_population") != 0, F.col("foreign_born") / F.col("total_population"))
    return joined.select(
        "state_code", F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
        "foreign_born", "total_population", share.cast("double").alias("foreign_born_share"),
    )


def is_missing(name: str, dtype: str) -> F.Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    return c.isNull() | F.isnan(c) if dtype in ("double", "float") else c.isNull()


def build_missing_value_profile(arrivals: DataFrame) -> DataFrame:
    """Fraction of rows where each column is NULL (or NaN), NULL for an empty table; one aggregate pass."""
    types = dict(arrivals.dtypes)
    sums = arrivals.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c, types[c])).alias(c) for c in arrivals.columns],
    )
    long = sums.unpivot("_rows", list(arrivals.columns), "column_name", "missing")
    return long.select("column_name", F.try_divide("missing", "_rows").cast("double").alias("missing_fraction"))


def value_text(name: str, dtype: str) -> F.Column:
    """A value as text: whole numbers without fraction, text exactly as stored."""
    c = F.col(name)
    if dtype in ("double", "float"):
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(whole_number_text(c))
    return c.cast("string")


def build_column_domain_profile(arrivals: DataFrame, columns: Sequence[str] = DOMAIN_COLUMNS) -> DataFrame:
    """Distinct values (NULL included) of chosen columns, as text, one row per column and value."""
    types = dict(arrivals.dtypes)
    texts = arrivals.select(*[value_text(c, types[c]).alias(c) for c in columns])
    long = texts.unpivot([], list(columns), "column_name", "value")
    return long.distinct()


# ---------------------------------------------------------------- jobs on a folder of raw tables

def _clean(spark: SparkSession, root: str) -> DataFrame:
    return build_clean_arrivals(read_table(spark, root, "arrivals"))


def _clean_demographics(spark: SparkSession, root: str) -> DataFrame:
    return build_clean_demographics(read_table(spark, root, "demographics"))


def _counted(counts: dict[str, Observation] | None, *steps: str) -> list[Observation]:
    """An observation for each cleaning step, also put into ``counts`` for the caller to read."""
    seen = {step: Observation(step) for step in steps}
    if counts is not None:
        counts.update(seen)
    return list(seen.values())


def clean_arrivals(spark: SparkSession, root: str, counts: dict[str, Observation] | None = None) -> DataFrame:
    """Cleaned arrivals.  Once the result has run, ``counts["before"].get["rows"]`` and ``counts["after"]``
    tell the rows before and after cleaning."""
    return build_clean_arrivals(read_table(spark, root, "arrivals"), *_counted(counts, "before", "after"))


def clean_demographics(spark: SparkSession, root: str, counts: dict[str, Observation] | None = None) -> DataFrame:
    """Cleaned demographics.  Once the result has run, ``counts`` tells the rows ``before`` cleaning, with
    all measures (``complete``) and ``after`` removing repeats, as for :func:`clean_arrivals`."""
    return build_clean_demographics(read_table(spark, root, "demographics"), *_counted(counts, "before", "complete", "after"))


def dim_visa_type(spark: SparkSession, root: str) -> DataFrame:
    """Visa type dimension, written as a table and read back."""
    prepare(spark)
    table = f"{work_database(spark, 'arrivals')}.visatype"
    replace_table(build_dim_visa_type(_clean(spark, root)), table)
    return spark.table(table)


def write_arrival_calendar(calendar: DataFrame, table: str) -> None:
    """Write the calendar as a table partitioned by year, month and week."""
    replace_table(calendar, table, partition_by=("arrival_year", "arrival_month", "arrival_week"))


def read_arrival_calendar(spark: SparkSession, table: str) -> DataFrame:
    """The stored calendar with its partition columns back as ints, in dimension order."""
    cal = spark.table(table)
    return cal.select(
        "arrdate", "arrival_day", F.col("arrival_week").cast("int"), F.col("arrival_month").cast("int"),
        F.col("arrival_year").cast("int"), "arrival_weekday", "id",
    )


def dim_arrival_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Arrival calendar, written partitioned by year, month and week and read back."""
    prepare(spark)
    table = f"{work_database(spark, 'arrivals')}.immigration_calendar"
    write_arrival_calendar(build_dim_arrival_calendar(_clean(spark, root)), table)
    return read_arrival_calendar(spark, table)


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension: residence codes with label and mean temperature."""
    return build_dim_country(_clean(spark, root), read_table(spark, root, "code_lists"), read_table(spark, root, "temperatures"))


def dim_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Demographics dimension: cleaned city rows in snake case with an id."""
    return build_dim_demographics(_clean_demographics(spark, root))


def fact_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals fact: the visa type table is written first and read back for its keys, then the fact is written."""
    prepare(spark)
    clean = _clean(spark, root)
    star = work_database(spark, "arrivals")
    replace_table(build_dim_visa_type(clean), f"{star}.visatype")
    replace_table(build_fact_arrivals(clean, spark.table(f"{star}.visatype")), f"{star}.immigration_fact")
    return spark.table(f"{star}.immigration_fact")


def code_label_decode(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records with their coded columns labelled from the code lists."""
    return build_code_label_decode(read_table(spark, root, "arrivals"), read_table(spark, root, "code_lists"))


def country_average_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean recorded monthly temperature per country name as written."""
    return build_country_average_temperature(read_table(spark, root, "temperatures"))


def race_count_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per-race population summed by state over the raw demographics rows."""
    return build_race_count_by_state(read_table(spark, root, "demographics"))


def arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination state beside its foreign-born share of city population."""
    return build_arrivals_by_state(_clean(spark, root), _clean_demographics(spark, root))


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fraction of missing values per arrivals column."""
    return build_missing_value_profile(read_table(spark, root, "arrivals"))


def column_domain_profile(spark: SparkSession, root: str, columns: Sequence[str] = DOMAIN_COLUMNS) -> DataFrame:
    """Distinct values of chosen coded arrivals columns, to spot invalid codes."""
    return build_column_domain_profile(read_table(spark, root, "arrivals"), columns)


def build_arrivals_by_port_month(clean: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Arrivals per port of entry and arrival month, with the port's label.

    Records are counted per port code and month first (combined inside each task, so
    the busiest port is one row per task before the shuffle); only then are the few
    resulting rows labelled.
    """
    counts = clean.groupBy(
        F.col("i94port").alias("port_code"), F.col("i94mon").try_cast("int").alias("arrival_month")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    ports = label_lookup(code_lists).where(F.col("code_list") == "port").select(F.col("code").alias("_code"), F.col("label").alias("port"))
    labelled = counts.join(ports, F.trim("port_code") == ports["_code"], "left")
    return labelled.select("port_code", "port", "arrival_month", "arrivals")


def arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    """Where and when travellers arrive: cleaned arrival records per port and month."""
    return build_arrivals_by_port_month(_clean(spark, root), read_table(spark, root, "code_lists"))


# ---------------------------------------------------------------- monthly loads

# Partition column of the monthly fact: the extract's year and month, such as 2016-04 ("none" when either is missing).
LOAD_MONTH = "load_month"


def load_month(year: str = "i94yr", month: str = "i94mon") -> F.Column:
    """The extract that a record belongs to, as text."""
    return F.coalesce(F.format_string("%04d-%02d", F.col(year).try_cast("int"), F.col(month).try_cast("int")), F.lit("none"))


def extend_visa_types(batch_clean: DataFrame, table: str) -> DataFrame:
    """Add the batch's unseen visa types (NULL included) to the visa type table, keys continuing
    from its largest; known types keep their keys.  Returns the table as stored."""
    spark = batch_clean.sparkSession
    seen = batch_clean.select("visatype").distinct()
    if spark.catalog.tableExists(table):
        known = spark.table(table).select(F.col("visatype").alias("_known"))
        seen = seen.join(known, seen["visatype"].eqNullSafe(known["_known"]), "left_anti")
    start = next_start(spark, table, "visa_type_key")
    # Visa types are a small, bounded domain: one numbering bucket is enough.
    numbered = dense_ids(seen.withColumn("_all", F.lit(0)), ["visatype"], "_all", start=start, name="visa_type_key")
    append_table(numbered.select("visatype", "visa_type_key"), table)
    return spark.table(table)


def load_arrival_months(batch: DataFrame, star: str, months: Sequence[str] = ()) -> None:
    """Load raw arrival records into the fact of database ``star``, replacing every month that they belong to.

    All months of the batch are written by one job.  ``months`` names loaded months (as
    :func:`load_month` writes them) that may have become empty: their old rows go too.  The visa
    type table is extended first, so that the batch's keys exist.
    """
    clean = build_clean_arrivals(batch)
    fact = build_fact_arrivals(clean, extend_visa_types(clean, f"{star}.visatype")).withColumns({
        "arrival_year": F.col("i94yr").try_cast("int"),
        "arrival_month": F.col("i94mon").try_cast("int"),
        LOAD_MONTH: load_month(),
    })
    replace_partitions(fact, f"{star}.immigration_fact", LOAD_MONTH, months)


def read_monthly_fact(spark: SparkSession, star: str) -> DataFrame:
    """The arrivals fact of database ``star`` with arrival year and month, in fact order."""
    columns = [FACT_RENAMES.get(c, c) for c in ARRIVAL_COLUMNS if c not in SPARSE_COLUMNS]
    columns = ["visa_type_key" if c == "visatype" else c for c in columns]
    rest = [c for c in columns if c != "record_id"]
    return spark.table(f"{star}.immigration_fact").select("record_id", "arrival_year", "arrival_month", *rest)


def arrival_month_append(spark: SparkSession, root: str) -> DataFrame:
    """Load the later half of the months, then the earlier half, then the latest month again (a
    replayed load); returns the fact, which equals a load of everything at once."""
    prepare(spark)
    raw = read_table(spark, root, "arrivals")
    star = work_database(spark, "arrivals")
    months = sorted(r[0] for r in raw.select(load_month()).distinct().collect())
    half = len(months) // 2
    for some in (months[half:], months[:half], months[-1:]):
        if some:
            load_arrival_months(raw.where(load_month().isin(some)), star, some)
    return read_monthly_fact(spark, star)


# ---------------------------------------------------------------- DuckDB statements of the same results

def _kept(name: str) -> str:
    if ARRIVAL_COLUMNS[name] == "double":
        return f"({name} IS NOT NULL AND NOT isnan({name}))"
    return f"{name} IS NOT NULL"


_CLEAN_COLUMNS = [c for c in ARRIVAL_COLUMNS if c not in SPARSE_COLUMNS]

CLEAN_ARRIVALS_SQL = f"""
SELECT {", ".join(_CLEAN_COLUMNS)} FROM arrivals
WHERE {" OR ".join(_kept(c) for c in _CLEAN_COLUMNS)}
"""

_WHOLE = "CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END"

COUNTRY_AVERAGE_TEMPERATURE_SQL = """
SELECT Country, avg(AverageTemperature) AS average_temperature FROM temperatures GROUP BY Country
"""

DIM_COUNTRY_SQL = f"""
WITH res AS (SELECT DISTINCT i94res AS country_code FROM ({CLEAN_ARRIVALS_SQL})),
     codes AS (SELECT DISTINCT trim(code) AS code, trim(label) AS country_name FROM code_lists WHERE code_list = 'country'),
     temps AS (SELECT upper(trim(Country)) AS k, avg(AverageTemperature) AS average_temperature
               FROM temperatures GROUP BY upper(trim(Country)))
SELECT r.country_code, c.country_name, t.average_temperature
FROM res r
LEFT JOIN codes c ON {_WHOLE.format(c="r.country_code")} = c.code
LEFT JOIN temps t ON upper(trim(c.country_name)) = t.k
"""

RACE_COUNT_BY_STATE_SQL = """
SELECT State, CAST(sum(RaceCount) AS BIGINT) AS total_count FROM demographics GROUP BY State
"""

_REQUIRED = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_MEASURES)

CLEAN_DEMOGRAPHICS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY City, State, StateCode, Race) AS rn
  FROM demographics WHERE {_REQUIRED})
WHERE rn = 1
"""

ARRIVALS_BY_STATE_SQL = f"""
WITH cities AS (SELECT City, StateCode, max(ForeignBorn) AS fb, max(TotalPopulation) AS tp
                FROM ({CLEAN_DEMOGRAPHICS_SQL}) GROUP BY City, StateCode),
     states AS (SELECT StateCode AS state_code, CAST(sum(fb) AS BIGINT) AS foreign_born,
                       CAST(sum(tp) AS BIGINT) AS total_population FROM cities GROUP BY StateCode),
     arr AS (SELECT i94addr AS state_code, count(*) AS arrivals FROM ({CLEAN_ARRIVALS_SQL})
             WHERE i94addr IS NOT NULL GROUP BY i94addr)
SELECT s.state_code, CAST(coalesce(a.arrivals, 0) AS BIGINT) AS arrivals, s.foreign_born, s.total_population,
       CASE WHEN s.total_population <> 0 THEN CAST(s.foreign_born AS DOUBLE) / s.total_population END AS foreign_born_share
FROM states s LEFT JOIN arr a ON s.state_code = a.state_code
"""

_LOOKUP = "SELECT code_list, trim(code) AS code, min(trim(label)) AS label FROM code_lists GROUP BY code_list, trim(code)"

CODE_LABEL_DECODE_SQL = f"""
WITH lk AS ({_LOOKUP})
SELECT a.cicid,
       res.label AS residence, cit.label AS citizenship, port.label AS port, md.label AS mode,
       CASE WHEN a.i94addr IS NULL THEN NULL ELSE coalesce(st.label, (SELECT label FROM lk WHERE code_list = 'state' AND code = '{OTHER_STATES_CODE}')) END AS state,
       vs.label AS visa_category,
       CASE WHEN a.i94res IS NULL THEN NULL
            ELSE res.label IS NULL OR starts_with(res.label, 'INVALID') OR starts_with(res.label, 'No Country Code') END
         AS invalid_residence
FROM arrivals a
LEFT JOIN (SELECT * FROM lk WHERE code_list = 'country') res ON {_WHOLE.format(c="a.i94res")} = res.code
LEFT JOIN (SELECT * FROM lk WHERE code_list = 'country') cit ON {_WHOLE.format(c="a.i94cit")} = cit.code
LEFT JOIN (SELECT * FROM lk WHERE code_list = 'port') port ON trim(a.i94port) = port.code
LEFT JOIN (SELECT * FROM lk WHERE code_list = 'mode') md ON {_WHOLE.format(c="a.i94mode")} = md.code
LEFT JOIN (SELECT * FROM lk WHERE code_list = 'state') st ON trim(a.i94addr) = st.code
LEFT JOIN (SELECT * FROM lk WHERE code_list = 'visa') vs ON {_WHOLE.format(c="a.i94visa")} = vs.code
WHERE a.cicid IS NOT NULL
"""

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({'(' + c + ' IS NULL OR isnan(' + c + '))' if t == 'double' else c + ' IS NULL'}) AS DOUBLE) / count(*) AS missing_fraction FROM arrivals"
    for c, t in ARRIVAL_COLUMNS.items()
)


def _domain_sql(c: str) -> str:
    if ARRIVAL_COLUMNS[c] == "double":
        return f"SELECT DISTINCT '{c}' AS column_name, {_WHOLE.format(c=c)} AS value FROM arrivals"
    return f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM arrivals"


COLUMN_DOMAIN_PROFILE_SQL = "\nUNION ALL\n".join(_domain_sql(c) for c in DOMAIN_COLUMNS)

ARRIVALS_BY_PORT_MONTH_SQL = f"""
WITH counts AS (SELECT i94port AS port_code, TRY_CAST(i94mon AS INTEGER) AS arrival_month, count(*) AS arrivals
                FROM ({CLEAN_ARRIVALS_SQL}) GROUP BY 1, 2),
     ports AS (SELECT code, label FROM ({_LOOKUP}) WHERE code_list = 'port')
SELECT c.port_code, p.label AS port, c.arrival_month, c.arrivals
FROM counts c LEFT JOIN ports p ON trim(c.port_code) = p.code
"""
