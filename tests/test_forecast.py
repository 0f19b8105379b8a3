"""Speed forecasts for road links."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.forecast import HOUR_WEIGHT, LINK_WEIGHT, expected_speeds
from roadpulse.plans.store_jobs import link_speed_forecast

OBSERVATIONS = "link string, time timestamp, speed double"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, 30, tzinfo=dt.UTC)


def by_hand(samples: list, links: dict) -> dict:
    good = [(link, time.hour, max(v, 0.0)) for link, time, v in samples if link in links and time and abs(v or 0) < 1e9 and v is not None]
    free = sum(links[link] for link, _, _ in good)
    ratio = sum(v for _, _, v in good) / free if free else 1.0
    level = {}
    for link, speed in links.items():
        own = [v for name, _, v in good if name == link]
        level[link] = (sum(own) + LINK_WEIGHT * ratio * speed) / (len(own) + LINK_WEIGHT)
    speeds = {}
    for hour in range(24):
        then = [(link, v) for link, h, v in good if h == hour]
        factor = sum(v for _, v in then) / sum(level[link] for link, _ in then) if then else 1.0
        for link in links:
            own = [v for name, v in then if name == link]
            speeds[link, hour] = (sum(own) + HOUR_WEIGHT * level[link] * factor) / (len(own) + HOUR_WEIGHT)
    return speeds


SAMPLES = [
    ("a", at(8), 10.0), ("a", at(8), 10.0), ("a", at(9), 30.0), ("b", at(8), -1.0), ("b", at(23), 20.0),
    ("a", at(8), None), ("a", at(8), float("nan")), ("b", at(9), float("inf")), ("a", None, 5.0), ("other", at(8), 99.0),
]


@pytest.mark.parametrize("samples", [SAMPLES, []])
def test_expected_speeds_equal_those_worked_out_by_hand(spark, samples):
    links = {"a": 50.0, "b": 30.0, "never seen": 30.0}
    roads = spark.createDataFrame(list(links.items()), "link string, free_flow_speed double")
    found = expected_speeds(spark.createDataFrame(samples, OBSERVATIONS), roads).collect()
    assert len(found) == 24 * len(links)
    assert {(row["link"], row["hour"]): row["speed"] for row in found} == pytest.approx(by_hand(samples, links))


def test_forecast_beats_each_links_mean_on_the_day_held_out(spark, data_root):
    tables = f"{data_root}/sf0.1"
    day = dt.date(2024, 3, 3)
    samples = (
        spark.read.parquet(f"{tables}/observations.parquet")
        .where("time is not null and not isnan(speed)")
        .join(spark.read.parquet(f"{tables}/links.parquet").select("link"), "link")
        .select("link", F.date_trunc("hour", "time").alias("window_start"), F.greatest("speed", F.lit(0.0)).alias("speed"))
    )
    earlier = samples.where(F.col("window_start") < F.lit(day))
    overall = earlier.agg(F.avg("speed")).first()[0]
    plain = earlier.groupBy("link").agg(F.avg("speed").alias("plain"))
    truth = samples.where(F.to_date("window_start") == F.lit(day)).groupBy("link", "window_start")
    truth = truth.agg(F.avg("speed").alias("true"), F.count("*").alias("n"))
    forecast = link_speed_forecast(spark, tables, day)
    errors = truth.join(forecast, ["link", "window_start"]).join(plain, "link", "left")
    ours, theirs, cells = errors.agg(
        F.sum(F.abs(F.col("speed") - F.col("true")) * F.col("n")),
        F.sum(F.abs(F.coalesce("plain", F.lit(overall)) - F.col("true")) * F.col("n")),
        F.count("*"),
    ).first()
    assert cells == truth.count()
    assert ours < 0.95 * theirs, ours / theirs
