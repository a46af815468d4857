"""Contract versioning and schema evolution for the entities in a lake.

A new version may only append optional fields. Parquet resolves columns by name, so files from all
versions can be read as one table with any version's schema, without rewriting history.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.entities import INGEST_DATE, Entity
from waybill.plans.lake import Lake

_NOT_NULL_SUFFIX = " NOT NULL"


class IncompatibleContract(ValueError):
    """Raised when a contract is incompatible with a version already recorded in the lake."""


def require_compatible_contracts(lake: Lake) -> None:
    """Raise :class:`IncompatibleContract` if an entity conflicts with any recorded version."""
    entities = {entity.name: entity for entity in lake.entities}
    for name, _, version, recorded_fields in lake.contracts.latest().collect():
        if name not in entities:
            continue
        contracts = [
            (version, recorded_fields),
            (entities[name].version, _get_field_ddl(entities[name])),
        ]
        (old_version, old_fields), (new_version, new_fields) = sorted(contracts)
        if new_fields[: len(old_fields)] != old_fields:
            raise IncompatibleContract(
                f"{name} {new_version} drops, moves or changes a field"
            )
        if any(
            field.endswith(_NOT_NULL_SUFFIX) for field in new_fields[len(old_fields) :]
        ):
            raise IncompatibleContract(f"{name} {new_version} adds a required field")
        if old_version == new_version and old_fields != new_fields:
            raise IncompatibleContract(
                f"{name} {version} is recorded with other fields"
            )


def record_versions(lake: Lake, dates: Collection[date]) -> None:
    """Record that the given dates were written with the lake's current contracts."""
    lake.contracts.append(
        {
            "entity": entity.name,
            INGEST_DATE: day,
            "contract_version": entity.version,
            "fields": _get_field_ddl(entity),
        }
        for entity in lake.entities
        for day in dates
    )


def read_versioned(lake: Lake, entity: Entity) -> DataFrame:
    """Read all processed rows with the ``entity`` schema, adding each row's ``contract_version``.

    Fields missing from a row's version are null. Dates with no recorded version default to 1.
    """
    versions_df = lake.contracts.latest().filter(F.col("entity") == entity.name)
    versions_df = F.broadcast(versions_df.select(INGEST_DATE, "contract_version"))
    joined_df = lake.processed(entity).read().join(versions_df, INGEST_DATE, "left")
    return joined_df.fillna({"contract_version": 1})


def _get_field_ddl(entity: Entity) -> list[str]:
    return [
        f"{field.name} {field.type}{_NOT_NULL_SUFFIX * field.required}"
        for field in entity.fields
    ]
