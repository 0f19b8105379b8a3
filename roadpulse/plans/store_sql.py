"""Equivalent SQL (DuckDB dialect) for the store questions, at their default parameters.

Each constant states, over the tables registered as views under their own
names, what the job of the same name returns: the default period is
2000-01-01 to 2024-03-04 00:00 UTC, both ends inclusive, and k = 1.
"""

PERIOD = "time BETWEEN TIMESTAMPTZ '2000-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-04 00:00:00+00'"

OBSERVATIONS_IN_PERIOD_SQL = f"""
SELECT name, origin, destination, time, link, position, spacing, speed, batch_id
FROM observations WHERE {PERIOD}
"""

LINK_STATS_IN_PERIOD_SQL = f"""
SELECT time, link, vcount, vspeed, batch_id FROM link_stats WHERE {PERIOD}
"""

EMPTIEST_LINK_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vcount, time
FROM link_stats WHERE {PERIOD}
WINDOW w AS (ORDER BY vcount ASC, link ASC NULLS LAST, time ASC)
QUALIFY rank <= 1
"""

BUSIEST_LINK_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vcount, time
FROM link_stats WHERE {PERIOD}
WINDOW w AS (ORDER BY vcount DESC, link ASC NULLS LAST, time ASC)
QUALIFY rank <= 1
"""

FASTEST_LINK_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vspeed, time
FROM link_stats WHERE {PERIOD} AND vspeed > 0 AND NOT isnan(vspeed)
WINDOW w AS (ORDER BY vspeed DESC, link ASC NULLS LAST, time ASC)
QUALIFY rank <= 1
"""

SLOWEST_LINK_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vspeed, time
FROM link_stats WHERE {PERIOD} AND vspeed > 0 AND NOT isnan(vspeed)
WINDOW w AS (ORDER BY vspeed ASC, link ASC NULLS LAST, time ASC)
QUALIFY rank <= 1
"""

VEHICLE_SPAN_SQL = f"""
SELECT name,
       max(CASE WHEN NOT isnan(position) THEN position END)
     - min(CASE WHEN position > 0 AND NOT isnan(position) THEN position ELSE 0 END) AS distance
FROM observations WHERE {PERIOD}
GROUP BY name
"""

VEHICLE_SPAN_POSITIVE_SQL = f"""
SELECT name,
       max(CASE WHEN NOT isnan(position) THEN position END)
     - coalesce(min(CASE WHEN position > 0 AND NOT isnan(position) THEN position END), 0) AS distance
FROM observations WHERE {PERIOD}
GROUP BY name
"""

ROUTE_LENGTH_SQL = f"""
WITH pts AS (
  SELECT name, time, link, position,
         lag(link) OVER w AS prev_link, lag(position) OVER w AS prev_pos
  FROM observations
  WHERE {PERIOD} AND name IS NOT NULL AND link IS NOT NULL
    AND position IS NOT NULL AND NOT isnan(position)
  WINDOW w AS (PARTITION BY name ORDER BY time, link, position)
)
SELECT p.name,
       sum(CASE WHEN p.prev_link IS NULL THEN 0
                WHEN p.link = p.prev_link THEN p.position - p.prev_pos
                WHEN l.length IS NOT NULL THEN l.length - p.prev_pos + p.position
                ELSE 0 END) AS distance
FROM pts p LEFT JOIN links l ON l.link = p.prev_link
GROUP BY p.name
"""

LONGEST_ROUTE_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, name, distance
FROM ({VEHICLE_SPAN_SQL})
WINDOW w AS (ORDER BY distance DESC NULLS LAST, name ASC NULLS LAST)
QUALIFY rank <= 1
"""

SHORTEST_ROUTE_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, name, distance
FROM ({VEHICLE_SPAN_SQL})
WINDOW w AS (ORDER BY distance ASC NULLS LAST, name ASC NULLS LAST)
QUALIFY rank <= 1
"""

LONGEST_ROUTE_LENGTH_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, name, distance
FROM ({ROUTE_LENGTH_SQL})
WINDOW w AS (ORDER BY distance DESC, name ASC)
QUALIFY rank <= 1
"""

SHORTEST_ROUTE_LENGTH_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, name, distance
FROM ({ROUTE_LENGTH_SQL})
WINDOW w AS (ORDER BY distance ASC, name ASC)
QUALIFY rank <= 1
"""

LINK_STATS_PERIOD_SQL = f"""
SELECT link, count(name) AS vcount,
       avg(CASE WHEN NOT isnan(speed) THEN speed END) AS vspeed
FROM observations WHERE {PERIOD}
GROUP BY link
"""

EMPTIEST_LINK_TOTAL_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vcount
FROM ({LINK_STATS_PERIOD_SQL})
WINDOW w AS (ORDER BY vcount ASC, link ASC NULLS LAST)
QUALIFY rank <= 1
"""

BUSIEST_LINK_TOTAL_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vcount
FROM ({LINK_STATS_PERIOD_SQL})
WINDOW w AS (ORDER BY vcount DESC, link ASC NULLS LAST)
QUALIFY rank <= 1
"""

FASTEST_LINK_TOTAL_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vspeed
FROM ({LINK_STATS_PERIOD_SQL}) WHERE vspeed > 0
WINDOW w AS (ORDER BY vspeed DESC, link ASC NULLS LAST)
QUALIFY rank <= 1
"""

SLOWEST_LINK_TOTAL_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vspeed
FROM ({LINK_STATS_PERIOD_SQL}) WHERE vspeed > 0
WINDOW w AS (ORDER BY vspeed ASC, link ASC NULLS LAST)
QUALIFY rank <= 1
"""

LINK_STATS_HOURLY_SQL = """
SELECT to_timestamp(floor(epoch_us(time) / 3600000000) * 3600) AS window_start, link,
       count(name) AS vcount, avg(CASE WHEN NOT isnan(speed) THEN speed END) AS vspeed
FROM observations WHERE time IS NOT NULL
GROUP BY ALL
"""

LINK_VEHICLES_PERIOD_SQL = f"""
SELECT link, count(DISTINCT name) AS vehicles, count(*) AS samples
FROM observations WHERE {PERIOD}
GROUP BY link
"""

EMPTIEST_LINK_VEHICLES_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vehicles
FROM ({LINK_VEHICLES_PERIOD_SQL})
WINDOW w AS (ORDER BY vehicles ASC, link ASC NULLS LAST)
QUALIFY rank <= 1
"""

BUSIEST_LINK_VEHICLES_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, link, vehicles
FROM ({LINK_VEHICLES_PERIOD_SQL})
WINDOW w AS (ORDER BY vehicles DESC, link ASC NULLS LAST)
QUALIFY rank <= 1
"""


LINK_CONGESTION_SQL = f"""
WITH per_link AS (
  SELECT link, count(*) AS samples,
         avg(CASE WHEN speed < 0 THEN 0 ELSE speed END) AS mean_speed,
         avg(CASE WHEN speed <= 0 THEN 1.0 ELSE 0.0 END) AS stopped_share
  FROM observations
  WHERE {PERIOD} AND speed IS NOT NULL AND NOT isnan(speed)
  GROUP BY link
)
SELECT p.link, p.samples, p.mean_speed, l.free_flow_speed,
       p.mean_speed / l.free_flow_speed AS speed_ratio, p.stopped_share
FROM per_link p JOIN links l ON l.link = p.link
"""


def report_sql(period_bounds: list[tuple[str, str, str]], with_period: bool) -> str:
    """Six top-1 questions per period, as a UNION ALL over link_stats and observations."""
    parts = []
    for label, start, end in period_bounds:
        where = f"time BETWEEN TIMESTAMPTZ '{start}' AND TIMESTAMPTZ '{end}'"
        spans = f"""
          SELECT name,
                 max(CASE WHEN NOT isnan(position) THEN position END)
               - min(CASE WHEN position > 0 AND NOT isnan(position) THEN position ELSE 0 END) AS distance
          FROM observations WHERE {where} GROUP BY name"""
        moving = f"{where} AND vspeed > 0 AND NOT isnan(vspeed)"
        questions = [
            ("emptiest_link", f"SELECT link AS s, vcount AS v FROM link_stats WHERE {where} ORDER BY vcount ASC, link ASC NULLS LAST, time ASC LIMIT 1"),
            ("busiest_link", f"SELECT link AS s, vcount AS v FROM link_stats WHERE {where} ORDER BY vcount DESC, link ASC NULLS LAST, time ASC LIMIT 1"),
            ("fastest_link", f"SELECT link AS s, vspeed AS v FROM link_stats WHERE {moving} ORDER BY vspeed DESC, link ASC NULLS LAST, time ASC LIMIT 1"),
            ("slowest_link", f"SELECT link AS s, vspeed AS v FROM link_stats WHERE {moving} ORDER BY vspeed ASC, link ASC NULLS LAST, time ASC LIMIT 1"),
            ("longest_route", f"SELECT name AS s, distance AS v FROM ({spans}) ORDER BY distance DESC NULLS LAST, name ASC NULLS LAST LIMIT 1"),
            ("shortest_route", f"SELECT name AS s, distance AS v FROM ({spans}) ORDER BY distance ASC NULLS LAST, name ASC NULLS LAST LIMIT 1"),
        ]
        for question, sql in questions:
            lead = f"'{label}' AS period, " if with_period else ""
            parts.append(
                f"SELECT {lead}'{question}' AS question, CAST(s AS VARCHAR) AS subject, CAST(v AS DOUBLE) AS value FROM ({sql})"
            )
    return "\nUNION ALL\n".join(parts)


PERIOD_REPORT_SQL = report_sql(
    [("period", "2000-01-01 00:00:00+00", "2024-03-04 00:00:00+00")], with_period=False
)

TRAFFIC_REPORT_SQL = report_sql(
    [
        ("recent", "2024-03-03 23:58:00+00", "2024-03-04 00:00:00+00"),
        ("overall", "2000-01-01 00:00:00+00", "2024-03-04 00:00:00+00"),
    ],
    with_period=True,
)

_LINK_SAMPLES = f"""
samples AS (
  SELECT DISTINCT name, time, link FROM observations WHERE {PERIOD} AND name IS NOT NULL AND link IS NOT NULL
), steps AS (
  SELECT *, lag(link) OVER (PARTITION BY name ORDER BY time, link) AS before FROM samples
)"""

TURNING_MOVEMENTS_SQL = f"""
WITH {_LINK_SAMPLES}, turns AS (
  SELECT to_timestamp(floor(epoch(time) / 3600) * 3600) AS window_start, a.to_node AS node,
         a.link AS from_link, b.link AS to_link, count(*) AS turns
  FROM steps JOIN links a ON a.link = before JOIN links b ON b.link = steps.link
  WHERE before <> steps.link AND a.to_node = b.from_node
  GROUP BY ALL
)
SELECT *, turns / sum(turns) OVER (PARTITION BY window_start, from_link) AS share FROM turns
"""

LINK_DELAY_RANKING_SQL = f"""
WITH {_LINK_SAMPLES}, visits AS (
  SELECT link, (epoch_us(lead(time) OVER (PARTITION BY name ORDER BY time, link)) - epoch_us(time)) / 1e6 AS seconds
  FROM steps WHERE before IS NULL OR before <> link
), medians AS (
  SELECT link, count(*) AS visits, median(seconds) AS median_seconds, any_value(length / free_flow_speed) AS free
  FROM visits JOIN links USING (link)
  WHERE seconds IS NOT NULL AND length > 0 AND free_flow_speed > 0
  GROUP BY link
)
SELECT CAST(row_number() OVER (ORDER BY round(median_seconds / free, 6) DESC, link) AS INTEGER) AS rank, link,
       visits, median_seconds, free AS free_flow_seconds, round(median_seconds / free, 6) AS delay_ratio
FROM medians
"""

SIGNAL_PLAN_SQL = f"""
WITH per_link AS (
  SELECT CAST(hour(window_start) AS INTEGER) AS hour, from_link AS link, CAST(sum(turns) AS BIGINT) AS turns
  FROM ({TURNING_MOVEMENTS_SQL}) GROUP BY ALL
), incoming AS (
  SELECT to_node AS node, signal_group, link, lanes FROM links WHERE lanes > 0
  QUALIFY min(signal_group) OVER (PARTITION BY to_node) < max(signal_group) OVER (PARTITION BY to_node)
), groups AS (
  SELECT h.hour, node, signal_group, CAST(coalesce(sum(turns), 0) AS BIGINT) AS turns,
         coalesce(max(turns / lanes), 0) AS lane_turns
  FROM (SELECT DISTINCT hour, node FROM per_link JOIN incoming USING (link)) h
  JOIN incoming USING (node) LEFT JOIN per_link p ON p.hour = h.hour AND p.link = incoming.link
  GROUP BY ALL
)
SELECT *, 40 * lane_turns / sum(lane_turns) OVER (PARTITION BY hour, node) AS green_seconds FROM groups
"""

SIMULATION_VALIDATION_SQL = """
WITH seen AS (
  SELECT DISTINCT * FROM observations
  WHERE name IS NOT NULL AND time >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND time < TIMESTAMPTZ '2024-03-04 00:00:00+00'
), observed AS (
  SELECT link, CAST(hour(time) AS INTEGER) AS hour,
         count(DISTINCT (name, CAST(time AS DATE))) / (SELECT count(DISTINCT CAST(time AS DATE)) FROM seen) AS observed,
         avg(greatest(speed, 0)) FILTER (NOT isnan(speed)) AS observed_speed
  FROM seen GROUP BY ALL
), simulated AS (
  SELECT link, CAST(floor(t / 3600) AS INTEGER) AS hour, count(DISTINCT name) AS simulated,
         avg(greatest(v, 0)) FILTER (NOT isnan(v)) AS simulated_speed
  FROM (SELECT DISTINCT * FROM trajectories WHERE name IS NOT NULL AND t >= 0 AND t < 86400) GROUP BY ALL
)
SELECT link, hour, coalesce(simulated, 0) AS simulated, coalesce(observed, 0) AS observed, simulated_speed, observed_speed,
       sqrt(2 * (coalesce(simulated, 0) - coalesce(observed, 0)) ** 2 / (coalesce(simulated, 0) + coalesce(observed, 0))) AS geh
FROM simulated FULL JOIN observed USING (link, hour) JOIN links USING (link)
"""

STORE_INVENTORY_SQL = """
SELECT 'link_stats' AS "table", true AS required, true AS present, count(*) AS rows FROM link_stats
UNION ALL
SELECT 'observations' AS "table", true AS required, true AS present, count(*) AS rows FROM observations
"""

STORE_TRUNCATE_SQL = """
SELECT 'observations' AS "table", CAST(0 AS BIGINT) AS rows, true AS is_empty
UNION ALL
SELECT 'link_stats' AS "table", CAST(0 AS BIGINT) AS rows, true AS is_empty
"""

STORE_SQL = {
    "signal_plan": SIGNAL_PLAN_SQL,
    "simulation_validation": SIMULATION_VALIDATION_SQL,
    "store_inventory": STORE_INVENTORY_SQL,
    "store_truncate": STORE_TRUNCATE_SQL,
    "observations_in_period": OBSERVATIONS_IN_PERIOD_SQL,
    "link_stats_in_period": LINK_STATS_IN_PERIOD_SQL,
    "emptiest_link": EMPTIEST_LINK_SQL,
    "busiest_link": BUSIEST_LINK_SQL,
    "fastest_link": FASTEST_LINK_SQL,
    "slowest_link": SLOWEST_LINK_SQL,
    "vehicle_span": VEHICLE_SPAN_SQL,
    "vehicle_span_positive": VEHICLE_SPAN_POSITIVE_SQL,
    "route_length": ROUTE_LENGTH_SQL,
    "longest_route": LONGEST_ROUTE_SQL,
    "shortest_route": SHORTEST_ROUTE_SQL,
    "longest_route_length": LONGEST_ROUTE_LENGTH_SQL,
    "shortest_route_length": SHORTEST_ROUTE_LENGTH_SQL,
    "link_stats_period": LINK_STATS_PERIOD_SQL,
    "emptiest_link_total": EMPTIEST_LINK_TOTAL_SQL,
    "busiest_link_total": BUSIEST_LINK_TOTAL_SQL,
    "fastest_link_total": FASTEST_LINK_TOTAL_SQL,
    "slowest_link_total": SLOWEST_LINK_TOTAL_SQL,
    "link_stats_hourly": LINK_STATS_HOURLY_SQL,
    "link_vehicles_period": LINK_VEHICLES_PERIOD_SQL,
    "emptiest_link_vehicles": EMPTIEST_LINK_VEHICLES_SQL,
    "busiest_link_vehicles": BUSIEST_LINK_VEHICLES_SQL,
    "period_report": PERIOD_REPORT_SQL,
    "traffic_report": TRAFFIC_REPORT_SQL,
    "link_congestion": LINK_CONGESTION_SQL,
    "turning_movements": TURNING_MOVEMENTS_SQL,
    "link_delay_ranking": LINK_DELAY_RANKING_SQL,
}
