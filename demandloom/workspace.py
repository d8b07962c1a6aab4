"""Intermediate results. They live in the shared folder `spark.checkpoint.dir`, so they outlast executors."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from demandloom.sources.filesystem import SharedPath

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one, which is deleted at exit."""
    context = spark.sparkContext
    cluster_manager = context.master.partition("[")[0]
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if cluster_manager != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="demandloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    elif not cluster_manager.startswith("local") and SharedPath(
        spark, folder
    ).uri().startswith("file:"):
        _warn_local_checkpoint_dir(folder)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


@cache
def _warn_local_checkpoint_dir(folder: str) -> None:
    log.warning(
        "spark.checkpoint.dir is the local path %s: it must be a mount that all executors share",
        folder,
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` once and save it as a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its upstream shuffle files, which would otherwise accumulate across iterations."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        # A DataFrame captures the setting when it is created.
        df_with_cleanup = df.select("*")
    return materialize(df_with_cleanup)


def checkpoint_and_reset_stats(df: DataFrame) -> DataFrame:
    """Run `checkpoint_and_cleanup` and reset the size estimate, for DataFrames used in iterative self-joins.

    A checkpoint keeps its plan's size estimate, and a join's estimate is the product of its inputs'. The digit count
    would double each iteration until it exhausts driver memory. Adaptive execution uses runtime statistics anyway.
    """
    spark = df.sparkSession
    jdf = checkpoint_and_cleanup(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like `checkpoint_and_cleanup`, but write Parquet, which is much more compact for narrow rows.

    The files are left in the checkpoint directory.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "rows")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
