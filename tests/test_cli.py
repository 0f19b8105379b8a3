"""The command-line entry runs a named job with parameters and writes its result."""

from __future__ import annotations

import pytest

from roadpulse.__main__ import JOB_NAMES, find_job, main, parse_value


def test_every_listed_job_exists():
    for name in JOB_NAMES:
        assert callable(find_job(name))


def test_parameters_are_converted():
    assert parse_value("5") == 5 and parse_value("2.5") == 2.5
    assert parse_value("2024-03-01T00:00:00") == "2024-03-01T00:00:00"


def test_runs_a_job_into_parquet(spark, data_root, work_dir):
    out = f"{work_dir}/fastest"
    assert main(["fastest_link", f"{data_root}/sf0.001", "--out", out, "--param", "k=2"]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2]


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
