"""A common interface for reading layers, whether stored in a lake or derived on the fly."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.entities import (
    DELIVERY_EVENTS,
    ENTITY_BY_NAME,
    INGEST_DATE,
    LINEAGE_COLUMNS,
    ROUTES,
    SHIPMENTS,
    WAREHOUSES,
    Entity,
)
from waybill.operators import validation
from waybill.operators.dedup import (
    COPY_COUNT,
    collapse_hot_keys,
    latest_per_key,
    least_per_key,
)
from waybill.operators.rules import (
    DUPLICATE,
    REASONS,
    STANDARD_VALIDATION,
    ValidationOptions,
)
from waybill.operators.scans import deduplicate_scans
from waybill.operators.skew import semi_join
from waybill.plans import star

_METADATA_COLUMNS = [INGEST_DATE, *LINEAGE_COLUMNS, REASONS]


class Layers(ABC):
    """The read interface used by reports. Every method covers all ingest dates."""

    @abstractmethod
    def raw(self, entity: Entity) -> DataFrame:
        """Return all records as strings, with lineage columns."""

    @abstractmethod
    def processed(self, entity: Entity, lineage: bool = False) -> DataFrame:
        """Return deduplicated, valid, typed rows: one per key and ingest date."""

    @abstractmethod
    def quarantine(self, entity: Entity, lineage: bool = False) -> DataFrame:
        """Return rejected rows with their original string values and ``error_reasons``."""

    @abstractmethod
    def verdicts(self, entity: Entity, keys_df: DataFrame) -> DataFrame:
        """Return the ``error_reasons`` of the deduplicated rows that match ``keys_df``.

        Valid rows have an empty string. ``keys_df`` has only the key and ingest date columns.
        """

    @abstractmethod
    def outcomes(self, entity: Entity) -> DataFrame:
        """Count raw rows by ingest date and ``error_reasons``. Callers must sum ``row_count``.

        The reasons are an empty string for valid rows, and 'E02' for removed duplicates.
        """

    @abstractmethod
    def dim_warehouse(self) -> DataFrame:
        """Return the daily warehouse dimension."""

    @abstractmethod
    def dim_route(self) -> DataFrame:
        """Return the daily route dimension."""

    @abstractmethod
    def facts(self) -> DataFrame:
        """Return the shipment fact table: one row per shipment and ingest date."""

    def curated(self) -> dict[str, DataFrame]:
        """Return the three star schema tables, keyed by name."""
        return {
            star.DIM_WAREHOUSE: self.dim_warehouse(),
            star.DIM_ROUTE: self.dim_route(),
            star.FACT_SHIPMENTS: self.facts(),
        }

    def candidates(self, entity: Entity) -> DataFrame:
        """Return processed rows, and possibly orphans that an inner join to the parent drops."""
        return self.processed(entity)

    def kept(self, entity: Entity) -> DataFrame:
        """Return the lineage and ``error_reasons`` of both processed and quarantined rows."""
        valid_df = self.processed(entity, lineage=True).withColumn(REASONS, F.lit(""))
        return valid_df.select(_METADATA_COLUMNS).unionByName(
            self.quarantine(entity, lineage=True).select(_METADATA_COLUMNS)
        )

    def scans(self) -> DataFrame:
        """Return distinct well-formed events of all dates, including those of unknown shipments."""
        return deduplicate_scans(self.raw(DELIVERY_EVENTS))

    def revalidated(
        self, options: ValidationOptions = STANDARD_VALIDATION
    ) -> DerivedLayers:
        """Return layers derived by revalidating the raw rows with the given options."""
        return DerivedLayers(self.raw, options)

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest processed row for each key."""
        return latest_per_key(self.processed(entity), [entity.key])

    def current_facts(self) -> DataFrame:
        """Return the latest fact row for each shipment."""
        return latest_per_key(self.facts(), [SHIPMENTS.key])


class DerivedLayers(Layers):
    """Layers as lazy query plans over raw rows. Nothing is persisted.

    Unless requested, lineage is dropped before the deduplication shuffle. It only breaks ties
    between rows with equal fields, so the fields of the retained row are the same either way.
    """

    def __init__(
        self,
        read_raw: Callable[[Entity], DataFrame],
        options: ValidationOptions = STANDARD_VALIDATION,
    ) -> None:
        self._read_raw = read_raw
        self._options = options
        self._parent_plans: dict[str, DataFrame] = {}

    def raw(self, entity: Entity) -> DataFrame:
        return self._read_raw(entity)

    def judged(self, entity: Entity, lineage: bool = False) -> DataFrame:
        """Return all deduplicated rows with raw and typed values, copy counts and error reasons.

        Eagerly counts the raw rows to size the plan's tasks.
        """
        raw_df = self._records(entity, lineage)
        return validation.deduplicate_and_judge(
            raw_df, entity, self._parents(entity), self._options
        )

    def valid(
        self, entity: Entity, lineage: bool = False, in_shards: bool = False
    ) -> DataFrame:
        """Return the processed rows with both their original strings and their typed values.

        Args:
            in_shards: Shuffle the rows once instead of again for each large parent. This helps when
                most of the string columns are needed. Eagerly measures the raw rows.
        """
        if in_shards:
            return self.judged(entity, lineage).filter(f"{REASONS} = ''").drop(REASONS)
        deduplicated_df = least_per_key(self._records(entity, lineage), entity.key)
        return validation.valid_rows(
            deduplicated_df, entity, self._parents(entity), self._options
        )

    def processed(self, entity: Entity, lineage: bool = False) -> DataFrame:
        return validation.as_typed(self.valid(entity, lineage), entity)

    def quarantine(self, entity: Entity, lineage: bool = False) -> DataFrame:
        return validation.rejected(self.judged(entity, lineage), entity)

    def kept(self, entity: Entity) -> DataFrame:
        return self.judged(entity, lineage=True).select(_METADATA_COLUMNS)

    def verdicts(self, entity: Entity, keys_df: DataFrame) -> DataFrame:
        records_df = collapse_hot_keys(self._records(entity, lineage=False), entity.key)
        deduplicated_df = least_per_key(semi_join(records_df, keys_df), entity.key)
        results_df = validation.judge(
            deduplicated_df, entity, self._parents(entity), self._options
        )
        return results_df.select(entity.key, INGEST_DATE, REASONS)

    def outcomes(self, entity: Entity) -> DataFrame:
        grouped = self.judged(entity).groupBy(INGEST_DATE, REASONS)
        grouped = grouped.agg(
            F.count("*").alias("kept"), F.sum(COPY_COUNT).alias("sent")
        )
        unpivot_sql = f"stack(2, {REASONS}, kept, '{DUPLICATE}', sent - kept) AS ({REASONS}, row_count)"
        return grouped.selectExpr(INGEST_DATE, unpivot_sql).filter("row_count > 0")

    def dim_warehouse(self) -> DataFrame:
        return star.build_warehouse_dimension(self.processed(WAREHOUSES))

    def dim_route(self) -> DataFrame:
        return star.build_route_dimension(
            self.candidates(ROUTES), *self._enriching(ROUTES)
        )

    def facts(self) -> DataFrame:
        return star.shipment_facts(
            self.candidates(SHIPMENTS), *self._enriching(SHIPMENTS)
        )

    def candidates(self, entity: Entity) -> DataFrame:
        if self._options.accept_earlier_parents:
            return self.processed(entity)
        deduplicated_df = least_per_key(
            self._records(entity, lineage=False), entity.key
        )
        return validation.as_typed(
            validation.sound_rows(deduplicated_df, entity, self._options), entity
        )

    def _enriching(self, entity: Entity) -> Iterator[DataFrame]:
        """Yield each foreign key's parent table. Joining it also enforces referential integrity."""
        for field in entity.foreign_keys:
            parent_df = self._parent(field.references)
            if self._options.accept_earlier_parents:
                unmatched_df = star.find_unmatched_keys(
                    self.processed(entity), field.name, parent_df
                )
                parent_df = star.union_fallback_parents(
                    parent_df, star.find_fallback_parents(unmatched_df, parent_df)
                )
            yield parent_df

    def _records(self, entity: Entity, lineage: bool) -> DataFrame:
        return self.raw(entity) if lineage else self.raw(entity).drop(*LINEAGE_COLUMNS)

    def _parents(self, entity: Entity) -> validation.Parents:
        return {
            field.references: self._parent(field.references)
            for field in entity.foreign_keys
        }

    def _parent(self, name: str) -> DataFrame:
        if name not in self._parent_plans:
            self._parent_plans[name] = self.processed(ENTITY_BY_NAME[name])
        return self._parent_plans[name]
