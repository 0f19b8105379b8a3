"""The simulator's trajectory export: a headered CSV folder with nine columns.

The options make the round trip exact: quotes are escaped by doubling
(RFC 4180) so a backslash in text survives, white space is never trimmed on
write, multi-line values are read back whole, and doubles are written in
Java's shortest round-trip form with NaN as ``NaN``.  A null cell is written
empty; an empty string is written as ``""`` and read back as an empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roadpulse.schemas import TRAJECTORY, TRAJECTORY_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# A file whose values may hold line ends is read whole by one task, so no file gets more rows (some 50 MB).
ROWS_PER_FILE = 500_000


def write_trajectory_csv(trajectory: DataFrame, path: str, replace: bool = False) -> None:
    """Export the nine trajectory columns, in order, as a headered CSV folder.

    With ``replace`` an existing folder's content is replaced, as the
    producer expects of its export; otherwise an existing folder is an error.
    Files have at most ``ROWS_PER_FILE`` rows, however large the table.
    """
    writer = trajectory.select(*TRAJECTORY_COLUMNS).write.options(**CSV_OPTIONS)
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.mode("overwrite" if replace else "errorifexists").csv(path)


def read_trajectory_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the export from the first of ``paths`` that exists, with the fixed schema."""
    last_error = None
    for path in paths:
        reader = spark.read.schema(TRAJECTORY).options(**CSV_OPTIONS).option("multiLine", "true")
        try:
            df = reader.csv(path)
            df.schema  # resolves the path now, so a missing one falls through
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            last_error = err
    raise FileNotFoundError(f"none of the trajectory paths exists: {list(paths)}") from last_error
