"""Cutting lineage with reliable checkpoints in the cluster's shared folder.

Iterative jobs (PageRank, connected components) and plans that must see the
same partitions twice write their intermediate tables to the folder named
by ``spark.checkpoint.dir``.  Checkpoints survive the loss of an executor,
unlike cached or locally checkpointed blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirMissing(RuntimeError):
    """Raised when no shared checkpoint folder is configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise CheckpointDirMissing(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder now and continue from the copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder, for outputs
    of a query that has no output path of its own."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/work/{name}-{uuid.uuid4().hex}"


def stored_columns(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new work folder now and continue from the copy.

    Unlike a checkpoint, the copy is compressed, and whoever reads it reads
    only the columns that are asked for.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rounds of an iterative job between two checkpoints.  Rounds in between are
# persisted; a lost block is rebuilt from at most this many rounds of lineage.
CHECKPOINT_EVERY = 8


class RoundKeeper:
    """Keeps the state of an iterative job between rounds.

    Each round's table is persisted, and every ``every``-th round is instead
    written to the shared checkpoint folder, which cuts the lineage.  The
    previous round is released once the new one has been computed, so at
    most two rounds are held at a time.
    """

    def __init__(self, every: int = CHECKPOINT_EVERY) -> None:
        self.every = max(1, every)
        self.rounds = 0
        self._held: DataFrame | None = None

    def keep(self, df: DataFrame, probe) -> tuple[DataFrame, object]:
        """Store ``df`` and return it with ``probe(df)``.

        ``probe`` runs one aggregation over the whole table (for example the
        number of vertices still active); it is the action that computes
        and stores the round.
        """
        from pyspark import StorageLevel

        self.rounds += 1
        if self.rounds % self.every == 0:
            checkpoint_dir(df.sparkSession)
            stored = df.checkpoint(eager=True)
        else:
            stored = df.persist(StorageLevel.MEMORY_AND_DISK)
        value = probe(stored)
        if self._held is not None:
            self._held.unpersist()
        self._held = stored if stored.storageLevel.useMemory or stored.storageLevel.useDisk else None
        return stored, value

    def release(self) -> None:
        """Drop the persisted copy of the last round (checkpoints stay)."""
        if self._held is not None:
            self._held.unpersist()
            self._held = None
