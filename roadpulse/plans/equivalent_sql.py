"""Equivalent SQL by job name (DuckDB dialect, tables registered as views)."""

from roadpulse.plans.message_sql import MESSAGE_SQL
from roadpulse.plans.store_sql import STORE_SQL
from roadpulse.plans.trajectory_sql import TRAJECTORY_SQL

EQUIVALENT_SQL: dict[str, str] = {**MESSAGE_SQL, **STORE_SQL, **TRAJECTORY_SQL}
