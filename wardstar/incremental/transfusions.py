"""Loads transfusion facts incrementally, one upload of administration events at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from wardstar.config import LoadConfig
from wardstar.incremental import upload_label
from wardstar.incremental.dates import YEAR_BUCKETS, append_timestamps
from wardstar.session import run_concurrently
from wardstar.sources.selections import blood_items, filter_events_by_items
from wardstar.star import facts
from wardstar.star.dimensions import time_values
from wardstar.star.model import LOAD_TIME
from wardstar.storage.scratch import materialize
from wardstar.storage.tables import BucketSpec, StoredTable


class TransfusionLoader:
    """Manages the tables of an incremental transfusion load.

    An item may only be identified as a blood product in a later upload, at which point its earlier
    events must be backfilled. Events for all other items are therefore staged in ``held``, which
    is bucketed by item so that a backfill reads only the new products' buckets.

    Each table tracks its committed uploads. Rerunning an upload, or retrying after a failure,
    applies only the incomplete steps.
    """

    def __init__(
        self, spark: SparkSession, location: str, config: LoadConfig = LoadConfig()
    ):
        self.spark = spark
        self.config = config
        self.products = StoredTable(spark, f"{location}/products")
        self.dates = StoredTable(spark, f"{location}/dates", buckets=YEAR_BUCKETS)
        self.held = StoredTable(
            spark, f"{location}/held", buckets=BucketSpec("itemid", 128)
        )
        self.quarantine = StoredTable(spark, f"{location}/quarantine")
        self.facts = StoredTable(spark, f"{location}/facts")

    def load(
        self, upload_id: int, events: DataFrame, d_items: DataFrame, units: DataFrame
    ) -> None:
        """Load one upload. Each upload must complete before the next one starts.

        ``units`` comes from :func:`wardstar.star.facts.admitting_units`.
        """
        label = upload_label(upload_id)
        if self.facts.has(label):
            return

        new_products = self._add_products(upload_id, events, d_items)
        products = self.products.read()
        to_load = filter_events_by_items(events, products)
        if self.held.exists() and not new_products.isEmpty():
            to_load = to_load.unionByName(
                filter_events_by_items(self.held.read(near=new_products), new_products)
            )
        unmatched_events = events.join(products, "itemid", "left_anti")

        candidates = facts.transfusion_facts(to_load, units).withColumn(
            "UPLOAD_ID", lit(upload_id)
        )
        candidates = materialize(candidates)
        is_oversized = facts.has_oversized_measure()
        times = time_values(candidates, ["start_time", "end_time"])
        run_concurrently(
            self.spark,
            lambda: self.held.append(unmatched_events, label),
            lambda: self.quarantine.append(candidates.filter(is_oversized), label),
            lambda: append_timestamps(
                self.dates, times, upload_id, self.config.rebasing
            ),
        )

        # Write facts last: they reference the dimensions, and their commit marks the upload done.
        valid_facts = candidates.filter(~is_oversized).withColumn(
            LOAD_TIME, current_timestamp()
        )
        self.facts.append(facts.normalize_fact_columns(valid_facts), label)

    def _add_products(
        self, upload_id: int, events: DataFrame, d_items: DataFrame
    ) -> DataFrame:
        new_products = blood_items(d_items, events, self.config.blood_keyword)
        if self.products.exists():
            new_products = new_products.join(
                self.products.read(), "itemid", "left_anti"
            )
        new_rows = new_products.withColumn("upload_id", lit(upload_id))
        return self.products.append(new_rows, upload_label(upload_id))
