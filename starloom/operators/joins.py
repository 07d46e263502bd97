"""Lookups and key joins.

No side is broadcast by a hint: the planner and adaptive execution pick broadcast or
sort-merge from sizes in bytes, and split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def unique_song_lookup(catalog: DataFrame) -> DataFrame:
    """One row per (title, artist_name, duration) with the lowest song_id and that row's artist_id."""
    picked = catalog.groupBy("title", "artist_name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("_song")
    )
    return picked.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        F.col("duration").alias("_duration"),
        F.col("_song.song_id").alias("song_id"),
        F.col("_song.artist_id").alias("artist_id"),
    )


def resolve_song(plays: DataFrame, catalog: DataFrame, song: str = "song", artist: str = "artist", length: str = "length") -> DataFrame:
    """Add song_id and artist_id of the catalog song equal in title, artist name and duration.

    Exact comparison (case, spaces, no rounding); the lowest song_id wins; plays that
    match nothing keep NULL ids.  One output row per input row.
    """
    lookup = unique_song_lookup(catalog)
    cond = (
        (plays[song] == lookup["_title"])
        & (plays[artist] == lookup["_artist_name"])
        & (plays[length] == lookup["_duration"])
    )
    return plays.join(lookup, cond, "left").drop("_title", "_artist_name", "_duration")


def match_catalog(plays: DataFrame, catalog: DataFrame, on: str = "exact", how: str = "inner") -> DataFrame:
    """Pair each play with every catalog row it matches (repeated catalog rows included).

    ``on``: ``exact`` (artist, title, duration), ``rounded`` (artist, title, duration
    rounded to whole seconds, halves away from zero) or ``title`` (title only).
    """
    cat = catalog.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        F.col("duration").alias("_duration"),
        "song_id",
        "artist_id",
    )
    if on == "exact":
        cond = (plays["song"] == cat["_title"]) & (plays["artist"] == cat["_artist_name"]) & (plays["length"] == cat["_duration"])
    elif on == "rounded":
        cond = (
            (plays["song"] == cat["_title"])
            & (plays["artist"] == cat["_artist_name"])
            & (F.round(plays["length"], 0) == F.round(cat["_duration"], 0))
        )
    elif on == "title":
        cond = plays["song"] == cat["_title"]
    else:
        raise ValueError(f"unknown match rule: {on!r}")
    return plays.join(cat, cond, how).drop("_title", "_artist_name", "_duration")


def new_keys_only(batch: DataFrame, target: DataFrame, key: Sequence[str] | str, target_key: Sequence[str] | str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target``.

    Batch rows with a NULL key are dropped; keys repeated within the batch all stay.
    Written as an anti join (``NOT IN`` would reject everything once the target
    holds a NULL key).
    """
    key = [key] if isinstance(key, str) else list(key)
    target_key = key if target_key is None else ([target_key] if isinstance(target_key, str) else list(target_key))
    known = target.select(*[F.col(t).alias(f"_k{i}") for i, t in enumerate(target_key)]).dropna().distinct()
    present = batch
    for k in key:
        present = present.where(F.col(k).isNotNull())
    cond = None
    for i, k in enumerate(key):
        c = present[k] == known[f"_k{i}"]
        cond = c if cond is None else cond & c
    return present.join(known, cond, "left_anti")
