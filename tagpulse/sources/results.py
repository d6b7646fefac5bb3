"""Result tables of the batch, streaming, graph and clustering jobs.

Each job writes its own named tables under a result root, e.g.
``<root>/tag_view``, ``<root>/tag_hot`` and ``<root>/time_view``.  Writing a
job's tables adds a new version of each of *those* tables only; every other
table under the root is left alone.  Dashboards and the other readers take
the newest complete version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tagpulse.sources import snapshots


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_results(tables: Mapping[str, DataFrame], root: str, format: str = "parquet") -> dict[str, str]:
    """Write each named table as a new version; returns the version folders.

    All tables of one call share one version name, so a reader can tell
    which tables were written together.
    """
    version = snapshots.new_version()
    return {
        name: snapshots.write_version(df, table_path(root, name), version, format)
        for name, df in tables.items()
    }


def read_result(spark: SparkSession, root: str, name: str, format: str = "parquet") -> DataFrame:
    """The newest complete version of result table ``name``."""
    return snapshots.read_latest(spark, table_path(root, name), format)
