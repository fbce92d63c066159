"""Versioned Parquet tables that tolerate failed and retried writes.

Each write goes to a new numbered directory and is committed atomically with a marker file. Readers
never see partial writes, the previous version stays readable until the next is committed, and
nothing is overwritten or deleted. Appends with different labels may run concurrently; all other
writes assume a single writer per location.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, pmod, rank, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from wardstar.storage.files import Folder

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d{8})\.(full|part)\.([\w-]+)")
_MERGED_LABEL_PATTERN = re.compile(r"tier-(\d+)-from-(\d+)")

Audit = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Version:
    """A single write. A full version supersedes all earlier ones; a compacted one, its inputs."""

    number: int
    full: bool
    label: str
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def tier(self) -> int:
        """The number of times this version's rows have been compacted."""
        match = _MERGED_LABEL_PATTERN.fullmatch(self.label)
        return int(match[1]) if match else 0

    @property
    def covers_from(self) -> int:
        """The lowest version number among this version and those it supersedes."""
        match = _MERGED_LABEL_PATTERN.fullmatch(self.label)
        return 0 if self.full else int(match[2]) if match else self.number


@dataclass(frozen=True)
class BucketSpec:
    """Hash-partitions a table by a SQL expression. Must not change during the table's lifetime."""

    key: str
    count: int = 32

    @property
    def column(self) -> str:
        return f"bucket_of_{self.count}"

    def number(self) -> Column:
        return pmod(xxhash64(expr(self.key).cast("string")), lit(self.count))

    def write(self, df: DataFrame, path: str) -> None:
        # Unlike repartition, the rebalance hint splits skewed buckets.
        bucketed_df = df.withColumn(self.column, self.number()).hint(
            "rebalance", self.column
        )
        sorted_df = bucketed_df.sortWithinPartitions(self.column, expr(self.key))
        sorted_df.write.partitionBy(self.column).parquet(path)

    def without(self, df: DataFrame) -> set[str]:
        """Return the bucket directories that no key in ``df`` hashes to."""
        used_buckets = {
            bucket for (bucket,) in df.select(self.number()).distinct().collect()
        }
        return {
            f"{self.column}={bucket}"
            for bucket in range(self.count)
            if bucket not in used_buckets
        }


class VersionLog:
    """Tracks the numbered version directories under a table location."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = Folder(spark, location)

    def _parse(self, names: Sequence[str]) -> list[Version]:
        matches = (
            _VERSION_FOLDER_PATTERN.fullmatch(name.partition("/")[0]) for name in names
        )
        return [
            Version(int(m[1]), m[2] == "full", m[3], f"{self.folder.location}/{m[0]}")
            for m in matches
            if m
        ]

    def begun(self) -> list[Version]:
        return self._parse(self.folder.find())

    def is_committed(self, version: Version) -> bool:
        return self.folder.has(f"{version.name}/{_COMMIT_MARKER}")

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first, checking commit markers lazily."""
        return filter(self.is_committed, reversed(self.begun()))

    def current(self, max_version: float = inf) -> list[Version]:
        """Return the committed, non-superseded versions as of ``max_version``, oldest first."""
        versions = []
        for version in reversed(self.begun()):
            if version.number <= max_version and self.is_committed(version):
                versions.append(version)
                if version.covers_from < version.number:
                    max_version = version.covers_from - 1
        return versions[::-1]

    def labelled(self, label: str) -> Version | None:
        """Return the latest committed version matching ``label``, where ``*`` is a wildcard."""
        versions = self._parse(self.folder.find(f"*.{label}/{_COMMIT_MARKER}"))
        return versions[-1] if versions else None

    def next_number(self) -> int:
        return max((version.number for version in self.begun()), default=0) + 1

    def begin(self, label: str, *, full: bool) -> Version:
        """Return the version for the next write, without creating its directory."""
        name = f"{self.next_number():08d}.{'full' if full else 'part'}.{label}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-': {label!r}"
            )
        return self._parse([name])[0]

    def commit(self, version: Version) -> None:
        self.folder.touch(f"{version.name}/{_COMMIT_MARKER}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


class StoredTable:
    """A versioned table that supports atomic replacement and idempotent appends.

    With ``buckets``, reads for specific keys scan only the matching bucket directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.versions = VersionLog(spark, location)
        self._schema = schema
        self._buckets = buckets

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            if self._schema is None:
                raise FileNotFoundError(f"no table at {self.versions.folder.location}")
            return create_empty_df(self.spark, self._schema)
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _write(
        self, df: DataFrame, label: str, *, full: bool, audit: Audit | None = None
    ) -> Version:
        version = self.versions.begin(label, full=full)
        if self._buckets:
            self._buckets.write(df, version.path)
            if full or version.tier or not self.exists():
                # An empty partitioned write produces no files to infer the schema from.
                create_empty_df(self.spark, df.schema).write.parquet(
                    f"{version.path}/schema"
                )
        else:
            df.write.parquet(version.path)
        if audit:
            reader = self.spark.read.schema(df.schema)
            audit(reader.parquet(version.path, recursiveFileLookup=True))
        self.versions.commit(version)
        self._schema = df.schema
        return version

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If ``near`` is given, scan only the buckets that its keys hash to.
        """
        versions = self.versions.current()
        folder = self.versions.folder
        can_prune = versions and self._buckets and near is not None
        pruned_buckets = self._buckets.without(near) if can_prune else set()
        if not pruned_buckets:
            return self._scan([version.path for version in versions])
        all_paths = folder.find(
            "{" + ",".join(version.name for version in versions) + "}/[^_.]*"
        )
        paths = [
            path for path in all_paths if path.rpartition("/")[2] not in pruned_buckets
        ]
        return self._scan([f"{folder.location}/{path}" for path in paths])

    def exists(self) -> bool:
        return any(self.versions.newest_first())

    def has(self, label: str) -> bool:
        return self.versions.labelled(label) is not None

    def replace(
        self, df: DataFrame, audit: Audit | None = None, label: str = "all"
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows.

        Nothing is committed if ``audit`` raises on those rows. ``df`` may be derived from this table.
        """
        return self._scan([self._write(df, label, full=True, audit=audit).path])

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and return that label's rows."""
        version = self.versions.labelled(label) or self._write(df, label, full=False)
        self._schema = df.schema
        return self._scan([version.path])

    def compact(
        self,
        after: int = 32,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the latest version's tier, repeating while it has more than ``after`` versions.

        Older, larger versions are left untouched, so both read and write amplification grow
        logarithmically with the number of writes.
        """
        while True:
            versions = self.versions.current()
            latest_tier = [
                version for version in versions if version.tier == versions[-1].tier
            ]
            if len(latest_tier) <= after:
                return
            label = f"tier-{latest_tier[0].tier + 1}-from-{latest_tier[0].covers_from}"
            self._write(
                transform(self._scan([version.path for version in latest_tier])),
                label,
                full=False,
            )


class UpsertTable:
    """A merge-on-read table whose upsert cost is proportional to the size of the change.

    Upserts write only the changed keys, and reads return the latest rows for each key. Compaction
    drops superseded rows, which bounds the number of versions per key.
    """

    _WRITTEN = "_version"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        schema: StructType | None = None,
        compact_after: int = 32,
        buckets: BucketSpec | None = None,
    ):
        if schema is not None:
            schema = StructType([*schema, StructField(self._WRITTEN, LongType())])
        self._changes = StoredTable(spark, location, schema, buckets)
        self._key = list(key)
        self._compact_after = compact_after

    def _newest(self, changes: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self._key).orderBy(desc(self._WRITTEN))
        ranked_df = changes.withColumn("_age", rank().over(key_window))
        return ranked_df.filter("_age = 1").drop("_age")

    def read(self, near: DataFrame | None = None) -> DataFrame:
        return self._newest(self._changes.read(near)).drop(self._WRITTEN)

    def exists(self) -> bool:
        return self._changes.exists()

    def has(self, label: str) -> bool:
        return self._changes.has(label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or replace all rows for the keys in ``df``, unless ``label`` is already committed."""
        version_number = lit(self._changes.versions.next_number()).cast("bigint")
        self._changes.append(df.withColumn(self._WRITTEN, version_number), label)
        self._changes.compact(self._compact_after, self._newest)
