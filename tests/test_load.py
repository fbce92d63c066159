"""End-to-end load tests covering reruns, restarts, strict mode and the catalog."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support.tables import at, physical_plan
from wardstar.sources import locations
from wardstar.storage.layers import Layer


@pytest.fixture
def layers(tmp_path):
    return tuple(
        Layer(f"test_{name}", str(tmp_path / name)) for name in ("staging", "star")
    )


def get_parquet_mtimes(location: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(location).rglob("*.parquet")}


def register_database(spark, name: str, source_dir: str) -> str:
    source_layer = Layer(name, source_dir)
    source_layer.create(spark)
    for path in Path(source_dir).iterdir():
        spark.catalog.createTable(source_layer.qualified(path.stem), str(path))
    return f"catalog:{name}"


def test_row_hash_distinguishes_null_positions_and_avoids_json_for_flat_schemas(spark):
    flat_df = spark.createDataFrame(
        [(1, None), (None, 1), (None, None)], "a int, b int"
    )
    for df in (flat_df, flat_df.selectExpr("map('key', array(a, b)) AS nested")):
        hashes_df = df.select(locations._row_hash(df).alias("hash"))
        assert hashes_df.distinct().count() == 3
        assert ("json" in physical_plan(hashes_df).lower()) is (df is not flat_df)
