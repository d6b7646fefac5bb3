"""Spreading inputs that are stored in few splits.

A table stored as one file with one row group is read by one task.  Work that
multiplies rows, such as parsing lines or emitting tag pairs, then uses one
core.  Whoever runs a job on such an input can set ``spark.tagpulse.partitions``
to deal its rows over that many partitions first.  Large stores need no setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITIONS = "spark.tagpulse.partitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt over ``partitions``, by default as the session's setting
    says; unchanged without either."""
    wanted = partitions or df.sparkSession.conf.get(PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df
