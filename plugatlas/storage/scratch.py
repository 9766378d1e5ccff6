"""Checkpoints and scratch directories on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plugatlas-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoints := _temporary_checkpoints.get()) is not None:
        checkpoints.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Track the checkpoints that ``materialize`` creates in this context and clean them up on exit.

    Without cleanup, a job that processes many batches would fill the shared directory.
    """
    checkpoints: list[DataFrame] = []
    token = _temporary_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for checkpointed_df in checkpoints:
            rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
            checkpointed_df.sparkSession._jvm.org.apache.spark.rdd.ReliableRDDCheckpointData.cleanCheckpoint(
                rdd.context(), rdd.id()
            )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    checkpointed_df, metrics = materialize_with_metrics(rows, row_count=count("*"))
    return checkpointed_df, metrics["row_count"]
