"""Equivalent SQL (DuckDB dialect) for the trajectory jobs, at their default parameters.

Defaults: replay anchor 2024-01-01 00:00:00 UTC, tick 120 s, elapsed 43,200 s.
"""

ON_ROAD = "(link IS NULL OR link NOT IN ('waiting_at_origin_node', 'trip_end'))"
ANCHOR = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"


def _time_of(t: str) -> str:
    return f"{ANCHOR} + to_microseconds(CAST(round({t} * 1000000) AS BIGINT))"


TRAJECTORY_CSV_ROUNDTRIP_SQL = """
SELECT index, name, orig, dest, t, link, x, s, v FROM trajectories
"""

TRAJECTORY_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS LAST, t ASC NULLS LAST, index ASC NULLS LAST) - 1 AS BIGINT) AS index,
       name, orig, dest, t, link, x, s, v
FROM trajectories
"""

ON_ROAD_SAMPLES_SQL = f"""
SELECT index, name, orig, dest, t, link, x, s, v FROM trajectories WHERE {ON_ROAD}
"""

POSITION_RANGE_SQL = """
SELECT min(CASE WHEN NOT isnan(x) THEN x END) AS min_x, max(CASE WHEN NOT isnan(x) THEN x END) AS max_x
FROM trajectories
"""

REPLAY_AS_OF_SQL = f"""
SELECT name, orig AS origin, dest AS destination, {_time_of('t')} AS time,
       link, x AS position, s AS spacing, v AS speed
FROM trajectories WHERE {ON_ROAD} AND t <= 43200
"""

REPLAY_DEDUP_SQL = f"""
WITH due AS (
  SELECT *, CAST(floor(t / 120) AS BIGINT) AS batch_id
  FROM trajectories WHERE {ON_ROAD} AND t IS NOT NULL
), marked AS (
  SELECT *, max(index) OVER (PARTITION BY name ORDER BY batch_id, index
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM due
)
SELECT index, name, orig, dest, t, link, x, s, v, batch_id FROM marked
WHERE mark IS NULL OR index > mark
"""

REPLAY_LINK_STATS_SQL = f"""
WITH kept AS ({REPLAY_DEDUP_SQL}),
per_link AS (
  SELECT batch_id, link, count(name) AS vcount, avg(CASE WHEN NOT isnan(v) THEN v END) AS vspeed
  FROM kept GROUP BY batch_id, link
),
first_row AS (SELECT batch_id, arg_min(t, index) AS t0 FROM kept GROUP BY batch_id)
SELECT p.batch_id, {_time_of('f.t0')} AS time, p.link, CAST(p.vcount AS INTEGER) AS vcount, p.vspeed
FROM per_link p JOIN first_row f USING (batch_id)
"""

REPLAY_FASTEST_LINK_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vspeed, time
FROM ({REPLAY_LINK_STATS_SQL}) WHERE vspeed > 0
WINDOW w AS (ORDER BY vspeed DESC, link ASC NULLS LAST, time ASC)
QUALIFY rank <= 1
"""

def _replay_report_sql() -> str:
    from roadpulse.plans.store_sql import report_sql

    kept = REPLAY_DEDUP_SQL
    observations = f"""
      SELECT name, orig AS origin, dest AS destination, {_time_of('t')} AS time, link,
             CASE WHEN isnan(x) THEN NULL ELSE x END AS position,
             CASE WHEN isnan(s) THEN NULL ELSE s END AS spacing,
             CASE WHEN isnan(v) THEN NULL ELSE v END AS speed
      FROM ({kept})"""
    report = report_sql(
        [
            ("recent", "2024-01-01 23:58:00+00", "2024-01-02 00:00:00+00"),
            ("overall", "2000-01-01 00:00:00+00", "2024-01-02 00:00:00+00"),
        ],
        with_period=True,
    )
    return f"WITH observations AS ({observations}), link_stats AS ({REPLAY_LINK_STATS_SQL})\n{report}"


# The recent and overall report over the replayed tables, as of one simulated day.
REPLAY_TRAFFIC_REPORT_SQL = _replay_report_sql()

OD_TRAVEL_TIMES_SQL = """
WITH known AS (SELECT * FROM trajectories WHERE name IS NOT NULL AND t IS NOT NULL AND NOT isnan(t)),
trips AS (
  SELECT name, min(orig) AS orig, min(dest) AS dest, min(t) FILTER (link = 'trip_end') - min(t) AS travel
  FROM known GROUP BY name
), free_flow AS (
  SELECT name, sum(length / free_flow_speed) AS free
  FROM (SELECT DISTINCT name, link FROM known) JOIN links USING (link) GROUP BY name
)
SELECT orig, dest, count(*) AS trips, count(travel) AS completed, avg(travel) AS travel_seconds,
       avg(travel - coalesce(free, 0)) AS delay_seconds
FROM trips LEFT JOIN free_flow USING (name) GROUP BY orig, dest
"""

TRAJECTORY_SQL = {
    "trajectory_csv_roundtrip": TRAJECTORY_CSV_ROUNDTRIP_SQL,
    "trajectory_index": TRAJECTORY_INDEX_SQL,
    "on_road_samples": ON_ROAD_SAMPLES_SQL,
    "position_range": POSITION_RANGE_SQL,
    "od_travel_times": OD_TRAVEL_TIMES_SQL,
    "replay_as_of": REPLAY_AS_OF_SQL,
    "replay_dedup": REPLAY_DEDUP_SQL,
    "replay_link_stats": REPLAY_LINK_STATS_SQL,
    "replay_fastest_link": REPLAY_FASTEST_LINK_SQL,
    "replay_ingest": REPLAY_LINK_STATS_SQL,
    "replay_traffic_report": REPLAY_TRAFFIC_REPORT_SQL,
}
