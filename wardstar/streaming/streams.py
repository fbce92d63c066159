"""Hospital streaming pipelines. Each writes one table and its own checkpoint under a location."""

from wardstar.config import HEMOGLOBIN, RED_CELLS
from wardstar.sources import schemas
from wardstar.star.dimensions import all_time_values
from wardstar.streaming import loads, monitors, totals
from wardstar.streaming.feeds import Feeds
from wardstar.streaming.sinks import LiveTable


def stream_transfusion_facts(feeds: Feeds, location: str) -> LiveTable:
    """Append each transfusion fact exactly once as administrations and their admit rows arrive."""
    return loads.load_transfusion_facts(
        feeds["inputevents"], feeds.records, location
    ).showing(
        "encounter_num",
        "patient_num",
        "concept_cd",
        "careunit",
        "start_time",
        "end_time",
        "tval_char",
        "quantity_num",
    )


def stream_event_dedup(feeds: Feeds, location: str) -> LiveTable:
    """Deduplicate the administration feed, keeping every correction."""
    return loads.load_deduplicated_events(feeds["inputevents"], location)


def stream_date_dimension(feeds: Feeds, location: str) -> LiveTable:
    """Incrementally load a date dimension with stable keys from administration and chart events."""
    time_columns = {
        table: schemas.time_columns(table) for table in ("inputevents", "chartevents")
    }
    time_values_df = all_time_values(
        {table: feeds[table] for table in time_columns}, time_columns
    )
    return loads.date_dimension(time_values_df, location).showing(
        "date_id", "full_date", "taarich_amiti"
    )


def stream_product_usage(feeds: Feeds, location: str) -> LiveTable:
    """Aggregate red-cell usage per stay without waiting for the warehouse load."""
    return totals.aggregate_product_usage(
        feeds.labelled("inputevents", RED_CELLS), location
    )


def stream_daily_item_volume(feeds: Feeds, location: str) -> LiveTable:
    """Aggregate daily totals per administered item, updating them for late-arriving events."""
    return totals.aggregate_daily_item_volume(
        feeds["inputevents"], feeds.records["d_items"], location
    )


def stream_current_unit(feeds: Feeds, location: str) -> LiveTable:
    """Track each stay's admitting and latest care units from the transfer feed."""
    return totals.track_current_unit(feeds["transfers"], location)


def stream_transfusion_sessions(feeds: Feeds, location: str) -> LiveTable:
    """Sessionize red-cell transfusions per stay, merging sessions that a late event bridges."""
    return monitors.monitor_transfusion_sessions(
        feeds.labelled("inputevents", RED_CELLS), location
    )


def stream_low_hemoglobin_response(feeds: Feeds, location: str) -> LiveTable:
    """Match hemoglobin readings below 7 to subsequent red-cell transfusions, in any arrival order."""
    readings_df = feeds.labelled("chartevents", HEMOGLOBIN)
    red_cells_df = feeds.labelled("inputevents", RED_CELLS)
    return monitors.monitor_low_hemoglobin_response(readings_df, red_cells_df, location)
