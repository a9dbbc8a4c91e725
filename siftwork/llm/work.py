"""Intermediate tables in the shared work folder, so that lost executors cost one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder


def store(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to a new folder of the shared work folder and return it as a table read from there."""
    path = f"{run_folder(frame.sparkSession, job)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
