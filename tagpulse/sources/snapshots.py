"""Versioned, append-only table storage.

A stored table is a folder of versions, ``<table>/v=<version>/``.  Writing
never deletes or overwrites anything: a new version is written next to the
old ones and readers take the newest *complete* version (one whose Spark
commit marker ``_SUCCESS`` exists).  "Replacing" a table therefore means
writing a new version; a rerun that fails half way leaves the previous
version in force.  Old versions stay until an operator removes them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_SUCCESS"


def new_version() -> str:
    """A sortable, unique version name."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it isn't there."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_complete(spark: SparkSession, folder: str, marker: str = COMMIT_MARKER) -> bool:
    return exists(spark, f"{folder.rstrip('/')}/{marker}")


def versions(spark: SparkSession, path: str, marker_sub: str = "", require_marker: bool = True) -> list[str]:
    """Complete version names under ``path``, oldest first.

    ``marker_sub`` names the sub-folder whose commit marker completes a
    version (for versions holding several tables, the one written last).
    Partition folders of a partitioned write appear only when the write
    commits, so they need no marker (``require_marker=False``).
    """
    out = []
    for name in list_dirs(spark, path):
        if not name.startswith("v="):
            continue
        folder = f"{path.rstrip('/')}/{name}"
        if marker_sub:
            folder = f"{folder}/{marker_sub}"
        if not require_marker or is_complete(spark, folder):
            out.append(name)
    return out


def latest_version(
    spark: SparkSession, path: str, marker_sub: str = "", require_marker: bool = True
) -> str | None:
    """Folder of the newest complete version under ``path``, or None."""
    names = versions(spark, path, marker_sub, require_marker)
    return f"{path.rstrip('/')}/{names[-1]}" if names else None


def write_version(df: DataFrame, path: str, version: str | None = None, format: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``path``; returns its folder."""
    folder = f"{path.rstrip('/')}/v={version or new_version()}"
    df.write.mode("errorifexists").format(format).save(folder)
    return folder


def read_latest(spark: SparkSession, path: str, format: str = "parquet", schema=None) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete version of {path}")
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)
