"""File stream readers for the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardstar.sources import schemas
from wardstar.sources.records import Records
from wardstar.sources.selections import filter_events_by_items, filter_items_by_label


class Feeds:
    """Streaming sources for hospital records, each read from a directory named after its table.

    ``records`` provides the static tables, such as the item dictionary. ``files_per_batch`` limits
    each table's micro-batch size so that a large backlog is processed incrementally.
    """

    def __init__(
        self,
        records: Records,
        input_root: str,
        files_per_batch: Mapping[str, int] | None = None,
    ):
        self.records = records
        self._inboxes = input_root
        self._files_per_batch = files_per_batch or {}

    def __getitem__(self, table: str) -> DataFrame:
        """Stream Parquet files recursively from a table's input directory, using its schema."""
        # The default maxFileAge silently skips files more than a week older than the newest one.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if max_files := self._files_per_batch.get(table):
            options["maxFilesPerTrigger"] = max_files
        reader = self.records.spark.readStream.schema(
            schemas.schema_ddl(table)
        ).options(**options)
        return reader.parquet(f"{self._inboxes}/{table}")

    def labelled(self, table: str, label: str) -> DataFrame:
        """Stream a table's events, filtered to items with the given label."""
        return filter_events_by_items(
            self[table], filter_items_by_label(self.records["d_items"], label)
        )
