"""File-level table copies that run on the executors without decoding or re-encoding rows."""

from posixpath import dirname

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from wardstar.storage.files import COMPACT_PARQUET_OPTIONS, Folder

# Below this size, rewriting the table is faster than starting Python workers.
MIN_COPIED_BYTES = 4 * 2**20


def copy_table(df: DataFrame, location: str) -> None:
    """Copy a Parquet table to a new directory. ``df`` must be an unfiltered, untransformed scan.

    Falls back to a Spark write if the table is small, has extra columns on disk, or is inaccessible to PyArrow.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    target = Folder(spark, location)
    if not files:
        target.create()
        return
    uri = target.uri.rstrip("/")
    if _get_accessible_size_bytes(
        files, uri
    ) < MIN_COPIED_BYTES or _has_extra_file_columns(df, files):
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(location)
        return

    target.create()
    copy_pairs = [
        (file, f"{uri}/part-{index:05d}.parquet") for index, file in enumerate(files)
    ]
    spark.sparkContext.parallelize(copy_pairs, len(copy_pairs)).foreach(
        lambda pair: fs.copy_files(*pair)
    )


def _get_accessible_size_bytes(files: list[str], target: str) -> int:
    """Return the total file size in bytes, or 0 if PyArrow cannot access the files or the target."""
    try:
        *sources, _ = [fs.FileSystem.from_uri(uri) for uri in (*files, target)]
        return sum(
            filesystem.get_file_info(path).size or 0 for filesystem, path in sources
        )
    except (pa.ArrowException, OSError, ValueError, ImportError):
        return 0


def _has_extra_file_columns(df: DataFrame, files: list[str]) -> bool:
    sample_files = {dirname(file): file for file in files}.values()
    file_columns = (name for file in sample_files for name in _read_column_names(file))
    return not set(file_columns) <= set(df.columns)


def _read_column_names(file: str) -> list[str]:
    filesystem, path = fs.FileSystem.from_uri(file)
    return pq.read_schema(path, filesystem=filesystem).names
