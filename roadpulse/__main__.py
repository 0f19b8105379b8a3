"""Run one named job from the command line.

    python -m roadpulse JOB TABLES_DIR [--out PATH] [--show N] [--param NAME=VALUE ...]

``TABLES_DIR`` holds one ``<table>.parquet`` per input table, or is the store of
a running ingest.  The result is
written as Parquet to ``--out`` (replacing it), or its first ``--show`` rows
are printed.  ``--param`` passes keyword parameters to the job, for example
``--param start=2024-03-01T00:00:00 --param k=5``; numbers are converted,
anything else is passed as text (times are accepted as ISO text).

Jobs that write working data (exports, stores, stream checkpoints) put it
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from roadpulse.plans import message_jobs, store_admin, store_jobs, trajectory_jobs
from roadpulse.streaming import jobs as stream_jobs

JOB_MODULES = (message_jobs, store_jobs, trajectory_jobs, store_admin, stream_jobs)
JOB_NAMES = (
    "decode_observations decode_observations_strict link_stats link_stats_clamped "
    "link_stats_distinct encode_observations message_roundtrip "
    "ingest_observations ingest_link_stats link_stats_windowed stream_tail stream_report "
    "report_history replay_ingest store_upkeep store_daily_report "
    "store_append_observations store_append_link_stats store_truncate store_inventory "
    "observations_in_period link_stats_in_period emptiest_link busiest_link fastest_link "
    "slowest_link vehicle_span vehicle_span_positive route_length longest_route shortest_route "
    "longest_route_length shortest_route_length link_stats_period emptiest_link_total "
    "busiest_link_total fastest_link_total slowest_link_total link_stats_hourly "
    "link_vehicles_period link_vehicles_approx emptiest_link_vehicles busiest_link_vehicles "
    "period_report traffic_report report_lines link_congestion vehicle_trips link_travel_time "
    "turning_movements link_delay_ranking od_travel_times signal_plan simulation_validation fastest_paths feed_audit congestion_episodes live_positions "
    "trajectory_csv_roundtrip trajectory_index on_road_samples position_range replay_as_of "
    "replay_dedup replay_schedule replay_link_stats replay_fastest_link replay_traffic_report"
).split()


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}; known jobs: {', '.join(JOB_NAMES)}")


def parse_value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)

    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = parse_value(value)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roadpulse-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
