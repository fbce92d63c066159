"""Connects a stream to the table that it keeps current."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardstar.storage.files import Folder
from wardstar.storage.tables import BucketSpec, StoredTable, UpsertTable

_TABLE, _PROGRESS = "table", "progress"

# The layout for a table in which each batch looks up its own stays.
STAY_BUCKET_SPEC = BucketSpec("hadm_id")


@dataclass(frozen=True)
class LiveTable:
    """A stream that is ready to start, and the way to read what it has stored so far."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Resume from the saved progress, process what has arrived since, and stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def follow(self, seconds: int) -> StreamingQuery:
        """Resume from the saved progress, and keep looking for new files at this interval."""
        return self.writer.trigger(processingTime=f"{seconds} seconds").start()

    def showing(self, *columns: str) -> "LiveTable":
        """The same stream, read back with some of its columns."""
        return LiveTable(self.writer, lambda: self.read().select(*columns))


def format_batch_label(batch_id: int) -> str:
    """The label under which a table records a batch, so that a replayed one isn't stored twice."""
    return f"batch-{batch_id}"


def get_table_location(location: str) -> str:
    return f"{location}/{_TABLE}"


def create_batch_writer(
    stream: DataFrame, location: str, store: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Hand each batch of new or changed rows to ``store``, saving progress under ``location``."""
    folder = Folder(stream.sparkSession, location)
    if folder.has(_TABLE) and not folder.has(_PROGRESS):
        # Batches would be numbered from 0 again and be skipped as already stored.
        raise FileNotFoundError(
            f"{location} has lost its progress; start in a new location"
        )
    writer = stream.writeStream.outputMode("update").foreachBatch(store)
    return writer.option("checkpointLocation", f"{location}/{_PROGRESS}")


def _write_to_noop_sink(batch: DataFrame) -> None:
    """Run a batch whose rows were stored before a failure, because that is what saves its state."""
    batch.write.format("noop").mode("append").save()


def append_to_table(stream: DataFrame, location: str) -> LiveTable:
    """Append a stream's rows to a table."""
    table = StoredTable(
        stream.sparkSession, get_table_location(location), stream.schema
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        if table.has(format_batch_label(batch_id)):
            _write_to_noop_sink(batch)
        else:
            table.append(batch, format_batch_label(batch_id))
            table.compact()

    return LiveTable(create_batch_writer(stream, location, store), table.read)


def upsert_to_table(
    aggregate: DataFrame, key: Sequence[str], location: str
) -> LiveTable:
    """Merge the groups that each batch changes in a streaming aggregate into a table."""
    table = UpsertTable(
        aggregate.sparkSession, get_table_location(location), key, aggregate.schema
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        if table.has(format_batch_label(batch_id)):
            _write_to_noop_sink(batch)
        else:
            table.upsert(batch, format_batch_label(batch_id))

    return LiveTable(create_batch_writer(aggregate, location, store), table.read)
