"""Run one job on a folder of raw tables and write its result as Parquet.

    python -m starloom fact_songplays --tables /data/raw --out /data/star/songplays
    python -m starloom --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starloom.plans import arrivals, checks, keyed, listening, loading, plays, serving, travel
from starloom.session import build_session, prepare

JOBS = {
    job.__name__: job
    for job in (
        plays.dim_songs, plays.dim_artists, plays.dim_users, plays.dim_time, plays.fact_songplays,
        plays.song_lookup_resolve, plays.songplay_hash_key, plays.exact_catalog_match, plays.rounded_catalog_match,
        plays.title_only_match, plays.log_exact_dedupe,
        keyed.plays_by_session, keyed.plays_by_user_session, keyed.listeners_by_song, keyed.session_item_lookup,
        keyed.user_session_playlist, keyed.song_listeners, keyed.keyed_play_tables_build, keyed.reconcile_counts,
        serving.session_tracks, serving.user_session_titles, serving.title_audience, serving.song_by_id,
        serving.long_songs, serving.resolved_plays, serving.plays_by_hour,
        listening.subscription_history, listening.session_summary, listening.listener_retention,
        listening.monthly_song_chart, listening.songs_played_together, listening.unresolved_play_reasons,
        listening.songplays_preview, listening.listener_recommendations, listening.upgrade_funnel,
        travel.arrivals_dashboard, travel.travellers_present_by_state, travel.overstays_by_residence,
        arrivals.clean_arrivals, arrivals.clean_demographics, arrivals.dim_visa_type, arrivals.dim_arrival_calendar,
        arrivals.dim_country, arrivals.dim_demographics, arrivals.fact_arrivals, arrivals.code_label_decode,
        arrivals.country_average_temperature, arrivals.race_count_by_state, arrivals.arrivals_by_state,
        arrivals.missing_value_profile, arrivals.column_domain_profile, arrivals.arrivals_by_port_month,
        arrivals.arrival_month_append,
        checks.table_row_counts, checks.check_not_empty, checks.constraint_violations, checks.star_reference_check,
        loading.partitioned_write, loading.append_load, loading.replace_load, loading.upsert_latest,
        loading.insert_ignore, loading.dense_sequence_keys, loading.new_keys_only, loading.run_slice_stage,
    )
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="python -m starloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding activity_log.parquet, song_catalog.parquet, ...")
    parser.add_argument("--out", help="Parquet folder for the result (printed when omitted)")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("a known job and --tables are required")
    if args.master:
        spark = build_session(args.master)
    else:  # under spark-submit the cluster's master and settings apply
        spark = prepare(SparkSession.builder.appName(f"starloom {args.job}").getOrCreate())
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
