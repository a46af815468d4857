"""Scans: well-formed, deduplicated delivery events.

Scans are read from the raw layer, because a parcel is usually scanned before or after its
shipment's ingest date, and validation would quarantine those events. One placeholder shipment
collects the scans of all unreadable labels, so these operators never sort that hot key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.entities import DELIVERY_EVENTS, EVENT_TYPES, INGEST_DATE
from waybill.functions.times import to_utc_date
from waybill.operators.ordering import assign_range_slices, with_next_row
from waybill.operators.skew import HOT_KEY_ROW_THRESHOLD, build_hot_key_filter
from waybill.operators.validation import as_typed, sound_rows

SCAN_COLUMNS = ("event_id", "shipment_id", "event_ts", "event_type", "location_city")

SCAN_ORDER_TYPE = """struct<
    event_ts timestamp, step_no int, event_id string, location_city string, event_type string>"""

_SORT_COLUMNS = ("event_ts", "_step_no", "event_id", "location_city")

# A row is on time if it is ingested on the date of its timestamp or at most this many days later.
MAX_LAG_DAYS = 14


def parse_valid_scans(raw_events: DataFrame) -> DataFrame:
    """Return typed events that pass row-level validation, including duplicates. Supports streaming."""
    return as_typed(sound_rows(raw_events, DELIVERY_EVENTS), DELIVERY_EVENTS)


def deduplicate_scans(raw_events: DataFrame) -> DataFrame:
    """Return distinct scans, ignoring their notes. Duplicates are combined before the shuffle."""
    return parse_valid_scans(raw_events).select(*SCAN_COLUMNS).distinct()


def lag_days(timestamp_col: str) -> Column:
    """Return the number of days from a timestamp's UTC date to the row's ingest date."""
    return F.datediff(INGEST_DATE, to_utc_date(timestamp_col))


def is_within_allowed_lag(timestamp_col: str) -> Column:
    """Return whether a timestamp is neither too old nor in the future, relative to its ingest date."""
    return lag_days(timestamp_col).between(0, MAX_LAG_DAYS)


def step_no() -> Column:
    """Return the 1-based position of a scan's event type in the delivery lifecycle."""
    return F.array_position(F.lit(list(EVENT_TYPES)), F.col("event_type")).cast("int")


def scan_sort_key() -> Column:
    """Return a struct that sorts a shipment's scans chronologically."""
    step = step_no().alias("step_no")
    return F.struct("event_ts", step, "event_id", "location_city", "event_type")


def get_scans_with_next(
    raw_events: DataFrame,
    lead_cols: Sequence[str],
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return distinct scans, with ``lead_cols`` from the shipment's next scan as ``successor``.

    Most shipments are deduplicated and sorted with a single shuffle. Only the few with more than
    ``hot_key_threshold`` rows take the more expensive path through evenly sized slices.
    """
    is_hot = build_hot_key_filter(raw_events, "shipment_id", hot_key_threshold)
    if is_hot is None:
        return _link_scans_by_window(raw_events, lead_cols)
    non_hot_scans = _link_scans_by_window(raw_events.filter(~is_hot), lead_cols)
    return non_hot_scans.unionByName(
        _link_scans_by_slice(raw_events.filter(is_hot), lead_cols)
    )


def _link_scans_by_window(raw_events: DataFrame, lead_cols: Sequence[str]) -> DataFrame:
    # IDs share a long prefix, so sorting by their hash first is much faster.
    shipment_window = Window.partitionBy("_hash", "shipment_id").orderBy(*_SORT_COLUMNS)
    next_values = {
        f"_next_{name}": F.lead(name).over(shipment_window)
        for name in (*_SORT_COLUMNS, *lead_cols)
    }
    successor = F.struct(*(F.col(f"_next_{name}").alias(name) for name in lead_cols))
    has_successor = F.col("_next_event_ts").isNotNull()
    return (
        parse_valid_scans(raw_events)
        .withColumns({"_hash": F.xxhash64("shipment_id"), "_step_no": step_no()})
        .withColumns(next_values)
        # Duplicates are adjacent after sorting, so keep only the last one.
        .filter(" OR ".join(f"NOT {name} <=> _next_{name}" for name in _SORT_COLUMNS))
        .select(*SCAN_COLUMNS, F.when(has_successor, successor).alias("successor"))
    )


def _link_scans_by_slice(raw_events: DataFrame, lead_cols: Sequence[str]) -> DataFrame:
    scans = deduplicate_scans(raw_events).withColumn("_step_no", step_no())
    sliced = assign_range_slices(scans, "shipment_id", *_SORT_COLUMNS)
    return with_next_row(sliced, ["shipment_id"], _SORT_COLUMNS, lead_cols).drop(
        "_step_no"
    )
