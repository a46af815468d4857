"""Publish the star schema from the processed layer to the curated layer."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, ORDERS, ROUTES, SHIPMENTS, WAREHOUSES
from waybill.operators.frames import collect_ingest_dates, create_literal_df, union_all
from waybill.operators.validation import Parents
from waybill.plans import star
from waybill.plans.journal import CURATE, FAILED
from waybill.plans.lake import Lake
from waybill.plans.reconcile import ReconciliationError, count_by_date
from waybill.plans.validate import validate_dates
from waybill.session import run_concurrently
from waybill.sources.dated_table import date_runs
from waybill.sources.raw import list_ingest_dates
from waybill.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Events are not part of the star schema, so a lake built only for it can omit them.
STAR_ENTITIES = (WAREHOUSES, ROUTES, ORDERS, SHIPMENTS)


def curate_dates(lake: Lake, dates: Collection[date]) -> None:
    """Overwrite the three curated tables' partitions for ``dates`` from the stored processed layer.

    Raises:
        ReconciliationError: If a date does not have exactly one fact row per processed shipment, or
            a row has no parent on any date. Nothing is written for an orphaned row's date.
    """
    date_batches = date_runs(
        lake.spark, [lake.processed(entity).folder for entity in STAR_ENTITIES], dates
    )
    run_concurrently(
        lake.spark, [partial(_curate, lake, batch) for batch in date_batches]
    )


def compute_curated_totals(lake: Lake, dates: Collection[date]) -> DataFrame:
    """Return each curated table's row count and the total fact cost per date, or 0 if empty."""

    def read_labelled_table(name: str) -> DataFrame:
        cost_expr = "cost_eur" if name == star.FACT_SHIPMENTS else "0D AS cost_eur"
        return (
            lake.curated(name)
            .read(dates)
            .selectExpr(INGEST_DATE, f"'{name}' AS name", cost_expr)
        )

    date_spine = create_literal_df(
        lake.spark,
        [(day, None, 0.0) for day in dates],
        f"{INGEST_DATE} date, name string, cost_eur double",
    )
    return (
        union_all([*map(read_labelled_table, star.CURATED_SCHEMAS), date_spine])
        .groupBy(INGEST_DATE)
        .agg(
            F.count_if(F.col("name") == star.DIM_WAREHOUSE).alias("dim_warehouse_rows"),
            F.count_if(F.col("name") == star.DIM_ROUTE).alias("dim_route_rows"),
            F.count_if(F.col("name") == star.FACT_SHIPMENTS).alias("fact_rows"),
            F.sum("cost_eur").alias("fact_cost_eur"),
        )
    )


def processed_to_curated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a raw directory, publish its star schema, and return the stored shipment fact table."""
    lake = Lake.at(spark, output_dir, raw_dir=data_dir, entities=STAR_ENTITIES)
    dates = list_ingest_dates(spark, data_dir, lake.entities)
    validate_dates(lake, dates)
    curate_dates(lake, dates)
    return lake.curated(star.FACT_SHIPMENTS).read().drop(*star.PARENT_DATES)


def _curate(lake: Lake, dates: list[date]) -> None:
    processed = {
        entity.name: lake.processed(entity).read(dates) for entity in STAR_ENTITIES
    }
    unmatched_by_parent = {
        key.references: star.find_unmatched_keys(
            processed[child.name], key.name, processed[key.references]
        )
        for child in (ROUTES, SHIPMENTS)
        for key in child.foreign_keys
    }
    parents, orphan_dates = dict(processed), []
    # Other date partitions are only listed and read if a row needs a parent from them.
    if collect_ingest_dates(*unmatched_by_parent.values()):
        for name, unmatched_keys in unmatched_by_parent.items():
            history = (
                lake.processed(lake.entity(name)).read().select(processed[name].columns)
            )
            fallback_parents = materialize(
                star.find_fallback_parents(unmatched_keys, history)
            )
            parents[name] = star.union_fallback_parents(
                processed[name], fallback_parents
            )
            orphan_dates += collect_ingest_dates(
                fallback_parents.filter(F.col(star.SOURCE_INGEST_DATE).isNull())
            )

    _write_curated_tables(
        lake, [day for day in dates if day not in orphan_dates], processed, parents
    )
    if orphan_dates:
        message = f"rows of {', '.join(map(str, sorted(set(orphan_dates))))} have no parent on any date"
        lake.journal.record(CURATE, FAILED, set(orphan_dates), message)
        raise ReconciliationError(message)


def _write_curated_tables(
    lake: Lake, dates: list[date], processed: Parents, parents: Parents
) -> None:
    with lake.journal.running(CURATE, dates):
        warehouses, routes, shipments = (
            processed[entity.name].filter(F.col(INGEST_DATE).isin(dates))
            for entity in (WAREHOUSES, ROUTES, SHIPMENTS)
        )
        facts = star.shipment_facts(
            shipments, parents[ORDERS.name], parents[ROUTES.name], in_shards=True
        )
        tables = [
            (
                lake.curated(star.DIM_WAREHOUSE),
                star.build_warehouse_dimension(warehouses),
            ),
            (
                lake.curated(star.DIM_ROUTE),
                star.build_route_dimension(routes, parents[WAREHOUSES.name]),
            ),
            (lake.curated(star.FACT_SHIPMENTS).clustered(), facts),
        ]
        run_concurrently(
            lake.spark, [partial(table.replace, df, dates) for table, df in tables]
        )
        written_facts = lake.curated(star.FACT_SHIPMENTS).read(dates)
        counts = count_by_date({"shipments": shipments, "facts": written_facts})
        for day in dates:
            if counts["facts"][day] != counts["shipments"][day]:
                raise ReconciliationError(
                    f"{day} has {counts['facts'][day]} fact rows"
                    f" for {counts['shipments'][day]} processed shipments"
                )
    logger.info("curated %d dates: %d fact rows", len(dates), counts["facts"].total())
