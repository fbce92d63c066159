"""Persists intermediate results to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from wardstar.session import is_local
from wardstar.storage.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave it unset. That one uses the application's own
    folder, which Spark removes when it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all nodes share"
            )
        checkpoint_dir = SparkFiles.getRootDirectory()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    name = f"{prefix}-{uuid.uuid4().hex}"
    checkpoint_dir.create_temporary(name)
    return f"{checkpoint_dir.location}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, truncating its lineage.

    The checkpoint inherits its plan's size estimate, so use :func:`store` in loops.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Spark estimates the table's size from its files, so estimates don't compound across loop
    iterations. Downstream reads also benefit from column pruning. ``options`` are passed to the
    Parquet writer.
    """
    return _write_and_read_back(
        rows, create_scratch_dir(rows.sparkSession, "table"), **options
    )


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`store`, but delete the files when the context exits. Intended for large tables."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "table")
    try:
        yield _write_and_read_back(rows, scratch_dir)
    finally:
        Folder(rows.sparkSession, scratch_dir).remove_temporary()


def _write_and_read_back(
    rows: DataFrame, scratch_dir: str, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
