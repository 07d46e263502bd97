"""Web archive revisits ("304 Not Modified") resolved to the full response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "304 Not Modified" answer may renew in the stored response.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment and last slash; the host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i:https?)://(?i:www\.)?", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    host = F.when(F.trim(url).rlike(r"^(?i)https:"), F.regexp_replace(host, ":443$", "")).otherwise(F.regexp_replace(host, ":80$", ""))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))).otherwise(""))


def _headers(column: str) -> Column:
    """A header map with names in lower case; of names that differ in case only, the last counts."""
    entries = F.transform(F.map_entries(F.coalesce(F.col(column), F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = lambda all_: F.map_from_entries(F.filter(all_, lambda e, i: ~F.exists(F.slice(all_, i + 2, F.size(all_)), lambda later: later["key"] == e["key"])))
    return F.get(F.transform(F.array(entries), last), F.lit(0))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit with the payload and headers it stands for.

    ``records`` has ``record_id`` (unique), ``url``, ``time``, ``type`` ("response" or
    "revisit"), ``headers`` (map) and ``payload``.  A revisit refers to the latest response
    of its canonical URL that is strictly earlier (the largest id on ties).  ``resolution``
    is "resolved" if the entity tags agree, or the modification dates where a tag is
    missing; "unchecked" if there is nothing to compare; "mismatch" if they differ; and
    "missing" without an earlier response, a URL or a time.  The last two get no payload
    and keep their own headers.  Other columns are ignored.  A record that stands in several rows
    counts once, and an empty table gives no rows.

    Records are ordered within an hour of a URL, and hours are linked by their last
    response, so a URL captured very often is spread over many tasks.
    """
    read = records.withColumn("headers", _headers("headers"))
    light = read.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "time", F.date_trunc("hour", "time").alias("hour"), (F.col("type") == "response").alias("full"),
    ).where("page is not null and time is not null and type in ('response', 'revisit')").dropDuplicates(["record_id"])
    response = F.when(F.col("full"), F.struct("time", "record_id"))
    within = Window.partitionBy("page", "hour").orderBy("time", "full", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    hours = light.groupBy("page", "hour").agg(F.max(response).alias("last"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("page", "hour", F.last("last", ignorenulls=True).over(before).alias("carried"))
    placed = light.withColumn("near", F.last(response, ignorenulls=True).over(within)).where("not full").join(hours, ["page", "hour"])
    placed = placed.select("record_id", F.coalesce("near", "carried")["record_id"].alias("response_id"))

    stored = read.where("type = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "payload").dropDuplicates(["response_id"])
    asked = read.where("type = 'revisit'").select("record_id", "url", "time", "headers").dropDuplicates(["record_id"])
    found = asked.join(placed, "record_id", "left").join(stored, "response_id", "left")
    tag = lambda h: F.regexp_replace(F.col(h)["etag"], "^W/", "")
    same = F.coalesce(tag("headers") == tag("stored"), F.col("headers")["last-modified"] == F.col("stored")["last-modified"])
    state = F.when(F.col("response_id").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("mismatch")
    renewed = F.map_filter("headers", lambda k, v: k.isin(RENEWED))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.array_contains(F.map_keys(renewed), k)), renewed)
    usable = F.col("resolution").isin("resolved", "unchecked")
    return found.withColumn("resolution", state).select(
        "record_id", "url", "time", "response_id", "resolution", F.when(usable, merged).otherwise(F.col("headers")).alias("headers"), F.when(usable, F.col("payload")).alias("payload")
    )
