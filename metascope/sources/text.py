"""Text sink: one string column written as lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write the non-null values of ``column`` to the new folder ``path``, one per line.

    The folder must not exist yet: the library never deletes what it was
    pointed at, so callers give each run its own folder (see
    ``workspace.run_folder``). Spark writes through a job-level commit
    protocol, so a lost executor only retries its task and a folder without
    ``_SUCCESS`` marks a run that did not finish.
    """
    (
        df.select(F.col(column).cast("string").alias("value"))
        .where(F.col("value").isNotNull())
        .write.mode("errorifexists")
        .text(path)
    )
