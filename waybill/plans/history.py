"""SCD type 2 history and a change feed, derived from daily snapshots.

Windows are partitioned by key, and the processed layer has at most one row per key and day.
"""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, ROUTES, WAREHOUSES, Entity
from waybill.functions.parsing import present_sql
from waybill.operators.frames import (
    split_date_batches,
    collect_ingest_dates,
    create_literal_df,
)
from waybill.plans.lake import open_layers
from waybill.sources.keyed_table import KeyedTable
from waybill.sources.scratch import materialize, new_scratch_path


class VersionedDimension:
    """A slowly changing dimension (type 2), built from an entity's processed snapshots.

    A version starts whenever a typed field differs from the key's previous row, even if it reverts
    to an earlier value. ``valid_to`` is exclusive, and null for the current version. A day on which
    a key is absent or quarantined neither closes nor opens a version.
    """

    def __init__(self, spark: SparkSession, folder: str, entity: Entity) -> None:
        attributes_ddl = ", ".join(
            f"{field.name} {field.type}" for field in entity.fields[1:]
        )
        validity_ddl = "valid_from date, valid_to date"
        schema = (
            f"{entity.key} string, version_no int, {attributes_ddl}, {validity_ddl}"
        )
        self._entity = entity
        self._table = KeyedTable(spark, folder, schema, (entity.key, "version_no"))

    def merge(self, snapshots: DataFrame, through: date) -> None:
        """Merge snapshots up to and including ``through``, skipping dates already merged."""
        last_merged_ordinal = self._table.last_batch()
        if through.toordinal() <= last_merged_ordinal:
            return
        if last_merged_ordinal > 0:
            snapshots = snapshots.filter(
                F.col(INGEST_DATE) > date.fromordinal(last_merged_ordinal)
            )
        key = self._entity.key
        attributes = F.struct(*self._entity.field_names[1:])
        incoming_df = snapshots.filter(F.col(INGEST_DATE) <= through).selectExpr(
            *self._entity.field_names, f"{INGEST_DATE} AS valid_from"
        )
        current_df = self._table.read(matching=incoming_df.select(key)).filter(
            "valid_to IS NULL"
        )

        key_window = Window.partitionBy(key).orderBy("valid_from")
        base_version_no = F.coalesce(F.first("version_no").over(key_window), F.lit(1))
        versions_df = (
            current_df.unionByName(incoming_df, allowMissingColumns=True)
            .withColumn(
                "unchanged", attributes.eqNullSafe(F.lag(attributes).over(key_window))
            )
            .filter("NOT unchanged")
            .withColumns(
                {
                    "was_stored": F.col("version_no").isNotNull(),
                    "version_no": base_version_no + F.row_number().over(key_window) - 1,
                    "valid_to": F.lead("valid_from").over(key_window),
                }
            )
        )
        upserts_df = versions_df.filter("NOT was_stored OR valid_to IS NOT NULL")
        self._table.commit(through.toordinal(), upserts_df)

    def read(self) -> DataFrame:
        """Return all versions of all keys."""
        return self._table.read()


def diff_snapshots(
    processed_df: DataFrame,
    quarantined_df: DataFrame,
    entity: Entity,
    dates: list[date],
) -> DataFrame:
    """Compare the snapshot of each of the sorted ``dates`` with the previous one.

    A key that disappears from the processed layer is 'removed' only if the source omitted it. If
    its row was rejected it is 'quarantined', and it reappears as 'restored' rather than 'added'. A
    key whose typed values differ is 'changed', with the fields listed in ``changed_fields``.
    """
    key = entity.key
    attributes = entity.field_names[1:]
    states_df = processed_df.select(
        key, INGEST_DATE, F.struct(*attributes).alias("fields")
    ).unionByName(
        quarantined_df.filter(present_sql(key)).select(key, INGEST_DATE),
        allowMissingColumns=True,
    )
    # Each row is used in two comparisons: as 'now' on its date, and as 'before' on the next.
    calendar_rows = [
        row
        for previous_date, current_date in pairwise(dates)
        for row in (
            (previous_date, current_date, False),
            (current_date, current_date, True),
        )
    ]
    calendar_df = create_literal_df(
        processed_df.sparkSession,
        calendar_rows,
        f"{INGEST_DATE} date, compared_on date, is_now boolean",
    )
    is_now, fields = F.col("is_now"), F.col("fields")
    comparison_df = (
        states_df.join(F.broadcast(calendar_df), INGEST_DATE)
        .groupBy(key, F.col("compared_on").alias(INGEST_DATE))
        .agg(
            F.max(F.when(~is_now, fields)).alias("before"),
            F.max(F.when(is_now, fields)).alias("now"),
            F.bool_or(fields.isNull()).alias("rejected"),
        )
    )
    is_rejected = F.col("rejected")
    change_type = (
        F.when(
            F.col("before").isNull(), F.when(is_rejected, "restored").otherwise("added")
        )
        .when(
            F.col("now").isNull(),
            F.when(is_rejected, "quarantined").otherwise("removed"),
        )
        .otherwise("changed")
    )
    changed_fields = [
        F.when(F.expr(f"NOT before.{name} <=> now.{name}"), name) for name in attributes
    ]
    return comparison_df.filter("NOT before <=> now").select(
        key,
        INGEST_DATE,
        change_type.alias("change_type"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def warehouse_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD type 2 warehouse history, merging the snapshots in two batches by date."""
    snapshots = materialize(open_layers(spark, data_dir).processed(WAREHOUSES))
    history = VersionedDimension(
        spark, output_dir or new_scratch_path(spark, "history"), WAREHOUSES
    )
    for batch_dates in split_date_batches(collect_ingest_dates(snapshots), 2):
        history.merge(snapshots, through=batch_dates[-1])
    return history.read()


def route_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily route change feed, distinguishing source deletions from rejected rows."""
    layers = open_layers(spark, data_dir)
    dates = collect_ingest_dates(layers.raw(ROUTES))
    return diff_snapshots(
        layers.processed(ROUTES), layers.quarantine(ROUTES), ROUTES, dates
    )
