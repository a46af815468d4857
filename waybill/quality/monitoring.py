"""Feed monitoring: detect changes over time that row-level rules cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.entities import (
    DELIVERY_EVENTS,
    ENTITIES,
    ENTITY_BY_NAME,
    INGEST_DATE,
    ORDERS,
    Entity,
    Field,
)
from waybill.functions.parsing import parse_sql, present_sql
from waybill.functions.times import week_start
from waybill.operators.frames import union_entity_reports, union_with_label
from waybill.operators.percentiles import (
    FREQUENCY,
    GROUP_SIZE,
    VALUE,
    with_cumulative_counts,
    value_at_rank,
    value_counts,
)
from waybill.operators.rules import REASONS, is_quarantined, build_foreign_key_rule
from waybill.operators.scans import lag_days
from waybill.plans.lake import open_layers

BASELINE_DATES = 7

# The event-time column of each entity.
EVENT_TIMES = {ORDERS: "order_ts", DELIVERY_EVENTS: "event_ts"}

DRIFT_MEASURES = ("total_weight_kg", "num_packages", "declared_value_eur")
DRIFT_BINS = 10


def feed_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's daily metrics with a baseline of the previous seven ingest dates.

    The volume alert fires above 1.5 times or below half the baseline row count, including when an
    entity has no rows. The quality alert fires above twice the baseline rejection rate.
    """

    def build_entity_counts(entity: Entity):
        row_count = F.when(
            F.col("entity") == entity.name, F.col("row_count")
        ).otherwise(0)
        return F.struct(
            F.lit(entity.name).alias("entity"),
            F.sum(row_count).alias("raw_rows"),
            F.sum(F.when(is_quarantined(), row_count).otherwise(0)).alias(
                "quarantined_rows"
            ),
        )

    daily_df = (
        union_entity_reports(open_layers(spark, data_dir).outcomes)
        .groupBy(INGEST_DATE)
        .agg(F.array(*map(build_entity_counts, ENTITIES)).alias("entities"))
        .select(INGEST_DATE, F.inline("entities"))
    )
    baseline_window = (
        Window.partitionBy("entity")
        .orderBy(INGEST_DATE)
        .rowsBetween(-BASELINE_DATES, -1)
    )
    has_baseline = F.count("*").over(baseline_window) == BASELINE_DATES
    # Compare rates by cross-multiplying as decimals to avoid rounding and overflow.
    return daily_df.withColumns(
        {
            "usual_raw": F.when(has_baseline, F.sum("raw_rows").over(baseline_window)),
            "usual_quarantined": F.sum("quarantined_rows").over(baseline_window),
        }
    ).selectExpr(
        "entity",
        INGEST_DATE,
        "raw_rows",
        "quarantined_rows",
        f"usual_raw / {BASELINE_DATES} AS baseline_rows",
        "try_divide(usual_quarantined, usual_raw) AS baseline_rate",
        f"""(2 * {BASELINE_DATES} * raw_rows NOT BETWEEN usual_raw AND 3 * usual_raw) IS TRUE
            AS volume_alert""",
        """(quarantined_rows * cast(usual_raw AS decimal(19, 0))
            > 2 * usual_quarantined * cast(raw_rows AS decimal(19, 0))) IS TRUE AS quality_alert""",
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and events by days from event time to first arrival, with the cumulative share.

    The lag at which the share is close enough to 1 is a suitable watermark delay for a stream.
    """
    layers = open_layers(spark, data_dir)

    def get_first_arrivals(entity: Entity) -> DataFrame:
        event_time_sql = parse_sql(EVENT_TIMES[entity], "timestamp")
        return (
            layers.raw(entity)
            .filter(present_sql(entity.key))
            .selectExpr(entity.key, INGEST_DATE, f"{event_time_sql} AS happened")
            .groupBy(entity.key)
            .agg(
                F.min(
                    F.when(
                        F.col("happened").isNotNull(), F.struct(INGEST_DATE, "happened")
                    )
                ).alias("first")
            )
            .filter("first IS NOT NULL")
            .select("first.*")
        )

    entity_window = Window.partitionBy("entity")
    cumulative_records = F.sum("records").over(entity_window.orderBy("lag_days"))
    return (
        union_entity_reports(get_first_arrivals, EVENT_TIMES)
        .groupBy("entity", lag_days("happened").alias("lag_days"))
        .agg(F.count("*").alias("records"))
        .withColumn(
            "cumulative_share",
            cumulative_records / F.sum("records").over(entity_window),
        )
    )


def parent_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key violations by days from a row's arrival to its parent's first valid row.

    Rows with a negative ``gap_days`` would pass if parents from earlier dates were allowed. Rows
    with a positive gap need a replay after that many days, and a null gap means the parent never
    passed validation. ``share`` is relative to all foreign key violations for that field.
    """
    layers = open_layers(spark, data_dir)

    def compute_field_gaps(quarantine_df: DataFrame, field: Field) -> DataFrame:
        parent = ENTITY_BY_NAME[field.references]
        parents_by_key = layers.processed(parent).groupBy(
            F.col(parent.key).alias(field.name)
        )
        # Pre-aggregate by parent key and date so that a hot key cannot skew the join.
        return (
            quarantine_df.filter(
                F.col(REASONS).contains(build_foreign_key_rule(field).reason)
            )
            .groupBy(field.name, INGEST_DATE)
            .count()
            .join(
                parents_by_key.agg(F.min(INGEST_DATE).alias("accepted_on")),
                field.name,
                "left",
            )
            .select(F.datediff("accepted_on", INGEST_DATE).alias("gap_days"), "count")
        )

    def compute_entity_gaps(entity: Entity) -> DataFrame:
        quarantine_df = layers.quarantine(entity)
        gaps_by_field = {
            field.name: compute_field_gaps(quarantine_df, field)
            for field in entity.foreign_keys
        }
        return union_with_label("field_name", gaps_by_field)

    total_violations = F.sum("row_count").over(
        Window.partitionBy("entity", "field_name")
    )
    return (
        union_entity_reports(
            compute_entity_gaps, (entity for entity in ENTITIES if entity.foreign_keys)
        )
        .groupBy("entity", "field_name", "gap_days")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("share", F.col("row_count") / total_violations)
    )


def compute_weekly_drift(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Compute each measure's weekly population stability index (PSI) against its first week.

    Bin edges are the exact deciles of the first week. Adding 0.5 to every bin count keeps the PSI
    finite when a bin is empty. A PSI above 0.1 indicates drift, and above 0.25 major drift.
    """
    values_df = df.select(
        week_start(INGEST_DATE).alias("week_start"),
        *(F.col(m).cast("double") for m in measures),
    ).unpivot("week_start", None, "field_name", "measure")
    counts_df = value_counts(values_df, ["field_name", "week_start"], "measure")

    first_weeks_df = counts_df.groupBy("field_name").agg(
        F.min("week_start").alias("week_start")
    )
    baseline_df = counts_df.join(
        F.broadcast(first_weeks_df), ["field_name", "week_start"]
    )
    deciles = (
        value_at_rank(F.ceil(F.col(GROUP_SIZE) * k / DRIFT_BINS))
        for k in range(1, DRIFT_BINS)
    )
    bin_edges = with_cumulative_counts(baseline_df, ["field_name"]).groupBy(
        "field_name"
    )
    bin_edges = bin_edges.agg(F.array_distinct(F.array(*deciles)).alias("cuts"))

    # Both broadcast tables are small: one row per measure.
    bin_index = F.size(F.filter("cuts", lambda edge: edge < F.col(VALUE)))
    bin_counts = (
        F.sum(F.expr(f"if(bin_no = {n}, {FREQUENCY}, 0)")) for n in range(DRIFT_BINS)
    )
    shares_sql = (
        "transform(slice(in_bins, 1, bins), n -> (n + 0.5D) / (value_count + bins / 2))"
    )
    weekly_df = (
        counts_df.join(F.broadcast(bin_edges), "field_name")
        .withColumn("bin_no", bin_index)
        .groupBy("field_name", "week_start", (F.size("cuts") + 1).alias("bins"))
        .agg(
            F.sum(FREQUENCY).alias("value_count"), F.array(*bin_counts).alias("in_bins")
        )
        .withColumn("shares", F.expr(shares_sql))
    )
    week_window = Window.partitionBy("field_name").orderBy("week_start")
    psi_terms = F.zip_with("shares", "baseline", lambda p, q: (p - q) * F.log(p / q))
    return (
        weekly_df.withColumn("baseline", F.first("shares").over(week_window))
        .withColumn("week_no", F.rank().over(week_window))
        .filter("week_no > 1")
        .select(
            "field_name",
            "week_start",
            "value_count",
            "bins",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x).alias(
                "stability_index"
            ),
        )
    )


def order_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_weekly_drift` on order weight, package count and declared value."""
    return compute_weekly_drift(
        open_layers(spark, data_dir).processed(ORDERS), DRIFT_MEASURES
    )
