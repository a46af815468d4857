"""Inject known faults into clean data to test validation at full scale.

Row sampling and fault assignment depend only on the seed and the row keys. The same input produces
the same faults regardless of row order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import (
    DELIVERY_EVENTS,
    ENTITIES,
    INGEST_DATE,
    ORDERS,
    ROUTES,
    SHIPMENTS,
    WAREHOUSES,
    Entity,
)
from waybill.functions.hashing import uniform
from waybill.functions.parsing import parse_sql
from waybill.operators import rules
from waybill.operators.frames import union_entity_reports
from waybill.operators.ordering import (
    SLICE,
    take_first_n_per_group,
    assign_range_slices,
    with_running_totals,
)
from waybill.operators.validation import as_text
from waybill.plans.lake import open_layers
from waybill.quality.detection import flag_detected_faults
from waybill.session import run_concurrently, map_concurrently
from waybill.sources.manifests import build_manifest_bodies, write_manifests
from waybill.sources.raw import raw_table
from waybill.sources.scratch import materialize, new_scratch_path

MAX_RATE = 0.5

# Fault types and their target fields per entity. Missing-value faults apply to every entity.
FAULT_FIELDS = {
    WAREHOUSES: {},
    ROUTES: {},
    ORDERS: {
        rules.DUPLICATE: "order_id",
        rules.OUT_OF_RANGE: "total_weight_kg",
        rules.VALUE_NOT_ALLOWED: "service_level",
    },
    SHIPMENTS: {
        rules.DUPLICATE: "shipment_id",
        rules.BROKEN_REFERENCE: "order_id",
        rules.OUT_OF_RANGE: "cost_eur",
        rules.OUT_OF_ORDER: "actual_delivery_ts",
        rules.VALUE_NOT_ALLOWED: "status",
    },
    DELIVERY_EVENTS: {
        rules.BROKEN_REFERENCE: "shipment_id",
        rules.VALUE_NOT_ALLOWED: "event_type",
        rules.UNPARSEABLE: "event_ts",
    },
}


@dataclass(frozen=True)
class FaultSpec:
    """A fault type's description and the SQL template for the corrupted value of ``{field}``."""

    detail: str
    text: str


FAULT_SPECS = {
    rules.MISSING: FaultSpec("required value emptied", "''"),
    rules.DUPLICATE: FaultSpec("row sent twice", "{field}"),
    rules.BROKEN_REFERENCE: FaultSpec(
        "reference to an unknown key", "concat('UNKNOWN-', {field})"
    ),
    rules.OUT_OF_RANGE: FaultSpec(
        "measure negated", r"regexp_replace(trim({field}), r'^\+?', '-')"
    ),
    rules.OUT_OF_ORDER: FaultSpec(
        "time moved an hour before its start",
        "replace(string(try_cast({start} AS timestamp_ntz) - INTERVAL 1 HOUR), ' ', 'T') || 'Z'",
    ),
    rules.VALUE_NOT_ALLOWED: FaultSpec("value outside its list", "'INVALID_VALUE'"),
    rules.UNPARSEABLE: FaultSpec("time garbled", "translate({field}, '-T:', '/ ?')"),
}

_HASH_SLICES = 1024


class UndetectedFaults(RuntimeError):
    """Raised when validation fails to detect an injected fault."""


def sample_faults(
    clean_df: DataFrame, entity: Entity, rate: float, seed: int
) -> DataFrame:
    """Sample a fraction ``rate`` of each date's rows and assign a fault to each.

    The rows with the lowest hashes are selected, at least one per date unless ``rate`` is zero.
    Fault types are assigned round-robin, so they occur about equally often. ``clean_df`` has one
    row of string values per key and date, and should be materialized.
    """
    if not 0 <= rate <= MAX_RATE:
        raise ValueError(f"the rate must lie between 0 and {MAX_RATE}, not {rate}")
    hashed_df = clean_df.withColumn("_draw", _draw(entity.key, seed))
    hashed_df = hashed_df.withColumn(SLICE, F.floor(F.col("_draw") * _HASH_SLICES))

    def get_sample_size(row_count: Column) -> Column:
        sample_size = F.bround(row_count * F.expr(f"{rate}BD"))
        return F.greatest(sample_size, F.lit(1 if rate else 0))

    sampled_df = take_first_n_per_group(
        hashed_df,
        [INGEST_DATE],
        ["_draw", entity.key],
        get_sample_size,
        few_slices=True,
    )

    target_fields = FAULT_FIELDS[entity]
    error_code = _pick_round_robin(
        [rules.MISSING, *target_fields], F.col("rank") + F.unix_date(INGEST_DATE) + seed
    )
    if rules.OUT_OF_ORDER in target_fields:
        end_field = entity.field(target_fields[rules.OUT_OF_ORDER])
        has_null_ts = " OR ".join(
            f"({parse_sql(name, end_field.type)}) IS NULL"
            for name in (end_field.name, end_field.after)
        )
        error_code = F.when(
            (error_code == rules.OUT_OF_ORDER) & F.expr(has_null_ts), rules.MISSING
        ).otherwise(error_code)
    required_fields = [field.name for field in entity.fields[1:] if field.required]
    target_field = F.coalesce(
        *(
            F.when(F.col("error_code") == code, name)
            for code, name in target_fields.items()
        ),
        _pick_round_robin(required_fields, F.xxhash64("_draw")),
    )
    return sampled_df.withColumn("error_code", error_code).select(
        INGEST_DATE,
        F.col("group_size").alias("clean_rows"),
        F.col(entity.key).alias("pk_value"),
        "error_code",
        target_field.alias("field_name"),
    )


def inject_faults(
    clean_df: DataFrame, entity: Entity, faults_df: DataFrame
) -> DataFrame:
    """Apply the faults from :func:`sample_faults`, leaving all other values unchanged."""
    fault_plan_df = faults_df.selectExpr(
        f"pk_value AS {entity.key}", INGEST_DATE, "error_code", "field_name"
    )

    def build_fault_sql(name: str) -> str:
        field_codes = [
            code for code, target in FAULT_FIELDS[entity].items() if target == name
        ]
        codes = [rules.MISSING, *field_codes]
        cases = " ".join(
            f"WHEN field_name = '{name}' AND error_code = '{code}'"
            f" THEN {FAULT_SPECS[code].text.format(field=name, start=entity.field(name).after)}"
            for code in codes
        )
        return f"CASE {cases} ELSE {name} END AS {name}"

    num_copies = F.when(F.col("error_code") == rules.DUPLICATE, 2).otherwise(1)
    return (
        clean_df.join(fault_plan_df, [entity.key, INGEST_DATE], "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), num_copies)))
        .selectExpr(
            *(
                build_fault_sql(name) if name in entity.field_names else name
                for name in clean_df.columns
            )
        )
    )


def run_fault_injection(
    spark: SparkSession,
    clean_dfs: Mapping[Entity, DataFrame],
    output_dir: str,
    rate: float,
    seed: int,
    clustered: bool = False,
) -> DataFrame:
    """Write a corrupted copy of clean raw rows, with manifests, and verify all faults are detected.

    ``output_dir`` becomes a raw folder that any job or report can read. If ``clean_dfs`` are
    ``clustered``, with few dates per partition, the rows without a fault are never shuffled.

    Returns:
        One row per fault, numbered by key within its entity and date.

    Raises:
        UndetectedFaults: If an injected fault is neither quarantined nor deduplicated.
    """

    def write_corrupted_table(entity: Entity) -> DataFrame:
        clean_df = materialize(clean_dfs[entity])
        faults_df = materialize(sample_faults(clean_df, entity, rate, seed))
        candidates_df, unaffected_df = _split_by_hash_threshold(
            clean_df, entity, faults_df, seed
        )
        table = raw_table(spark, output_dir, entity)
        corrupted_df = inject_faults(candidates_df, entity, faults_df)
        if clustered:
            table = table.clustered()
            corrupted_df = corrupted_df.hint("rebalance", INGEST_DATE)
        table.create(corrupted_df.unionByName(unaffected_df))
        return faults_df

    group_keys = ["entity", INGEST_DATE]
    faults_df = union_entity_reports(
        map_concurrently(spark, write_corrupted_table, ENTITIES).get
    )
    numbered_df = with_running_totals(
        assign_range_slices(faults_df, *group_keys, "pk_value"),
        group_keys,
        ["pk_value"],
        fault_no=F.lit(1),
    ).select(*group_keys, "fault_no", *faults_df.columns[2:])

    detail_by_code = F.create_map(
        *(
            F.lit(value)
            for code, spec in FAULT_SPECS.items()
            for value in (code, spec.detail)
        )
    )
    manifest_entries_df = numbered_df.withColumn(
        "detail", detail_by_code[F.col("error_code")]
    )
    undetected_df = flag_detected_faults(
        faults_df, open_layers(spark, output_dir)
    ).filter("NOT detected")
    publish_manifests = partial(
        write_manifests,
        build_manifest_bodies(manifest_entries_df, rate, seed),
        output_dir,
    )
    undetected_count, _ = run_concurrently(
        spark, [undetected_df.count, publish_manifests]
    )
    if undetected_count:
        raise UndetectedFaults(
            f"validation let {undetected_count} of the faults in {output_dir} through"
        )
    return numbered_df


def inject_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.02,
    seed: int = 42,
) -> DataFrame:
    """Call :func:`run_fault_injection` on a lake's valid rows, using their raw string values."""
    layers = open_layers(spark, data_dir).revalidated()

    def get_clean_rows(entity: Entity) -> DataFrame:
        return as_text(
            layers.judged(entity, lineage=True).filter(f"{rules.REASONS} = ''"), entity
        )

    target_dir = output_dir or new_scratch_path(spark, "rehearsal")
    return run_fault_injection(
        spark,
        map_concurrently(spark, get_clean_rows, ENTITIES),
        target_dir,
        rate,
        seed,
        clustered=True,
    )


def _split_by_hash_threshold(
    clean_df: DataFrame, entity: Entity, faults_df: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those at or below their date's highest fault hash and the fault-free rest."""
    thresholds_df = faults_df.groupBy(INGEST_DATE).agg(
        F.max(_draw("pk_value", seed)).alias("_limit")
    )
    # Small enough to broadcast: one row per date.
    joined_df = clean_df.join(F.broadcast(thresholds_df), INGEST_DATE, "left")
    is_candidate = F.coalesce(_draw(entity.key, seed) <= F.col("_limit"), F.lit(False))
    return joined_df.filter(is_candidate).select(clean_df.columns), joined_df.filter(
        ~is_candidate
    ).select(clean_df.columns)


def _draw(key: str, seed: int) -> Column:
    return uniform(seed, INGEST_DATE, key)


def _pick_round_robin(choices: list[str], index: Column) -> Column:
    return F.get(F.lit(choices), F.pmod(index, F.lit(len(choices))).cast("int"))
