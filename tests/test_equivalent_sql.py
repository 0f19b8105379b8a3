"""Each job with equivalent SQL returns exactly what the SQL states, run by DuckDB."""

from __future__ import annotations

import pytest

from roadpulse.plans import message_jobs, store_admin, store_jobs, trajectory_jobs
from roadpulse.plans.message_sql import MESSAGE_SQL
from roadpulse.plans.store_sql import STORE_SQL
from roadpulse.plans.trajectory_sql import TRAJECTORY_SQL
from roadpulse.streaming import jobs as stream_jobs
from tests.helpers import diff, duck, duck_rows, same_rows, spark_rows

JOBS = {}
for module, names in (
    (message_jobs, MESSAGE_SQL),
    (store_jobs, STORE_SQL),
    (trajectory_jobs, TRAJECTORY_SQL),
):
    for name in names:
        JOBS[name] = next(getattr(m, name) for m in (module, store_admin, stream_jobs) if hasattr(m, name))

SQL = {**MESSAGE_SQL, **STORE_SQL, **TRAJECTORY_SQL}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_equivalent_sql(spark, data_root, scale, name):
    tables_dir = f"{data_root}/{scale}"
    got = spark_rows(JOBS[name](spark, tables_dir))
    want = duck_rows(duck(tables_dir), SQL[name])
    assert same_rows(got, want), diff(got, want)
