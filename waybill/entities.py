"""The data contract: schemas and validation rules for the five daily feeds.

Everything else in the library (file schemas, type casting, validation, audits) is derived from
these declarations, so a new field or rule only needs to be added here.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter

FIELD_TYPES = ("string", "int", "double", "boolean", "date", "timestamp")
FILE_FORMATS = ("csv", "jsonl")

INGEST_DATE = "ingest_date"
LINEAGE_COLUMNS = ("_source_file", "_load_ts", "_batch_id")


@dataclass(frozen=True)
class Field:
    """A feed column and its validation rules.

    Attributes:
        type: Data type that the raw string is cast to; one of ``FIELD_TYPES``.
        required: Whether the value must be present and parseable. An unparseable optional value
            becomes null.
        values: Allowed values, if the field is an enum.
        above: Exclusive lower bound.
        at_most: Inclusive upper bound.
        after: Name of a field in the same row that must be strictly earlier.
        references: Name of the parent entity, if this field is a foreign key.
        convention: SQL predicate on ``$value`` agreed with the data producers. Only enforced by
            strict validation.
    """

    name: str
    type: str = "string"
    required: bool = True
    values: tuple[str, ...] = ()
    above: float | None = None
    at_most: float | None = None
    after: str | None = None
    references: str | None = None
    convention: str | None = None

    def __post_init__(self) -> None:
        if self.type not in FIELD_TYPES:
            raise ValueError(f"field {self.name!r} has unknown type {self.type!r}")
        has_bounds = self.above is not None or self.at_most is not None
        if has_bounds and self.type not in ("int", "double"):
            raise ValueError(f"field {self.name!r} has bounds but is not numeric")

    def convention_on(self, column: str) -> str:
        """Return the convention as a SQL predicate on the given typed column."""
        return self.convention.replace("$value", column)


@dataclass(frozen=True)
class Entity:
    """The schema of one feed. Fields are listed in file order, and the first is the primary key.

    Changing the fields requires a new ``version``; see :mod:`waybill.plans.versions` for the
    schema evolution rules.
    """

    name: str
    fields: tuple[Field, ...]
    file_format: str = "csv"
    version: int = 1

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"entity {self.name!r} has unknown format {self.file_format!r}"
            )
        if (
            not self.fields
            or self.fields[0].type != "string"
            or not self.fields[0].required
        ):
            raise ValueError(
                f"entity {self.name!r} must start with a required text key"
            )
        if len(set(self.field_names)) != len(self.fields):
            raise ValueError(f"entity {self.name!r} repeats a field name")
        for field in self.fields:
            if field.after is not None and field.after not in self.field_names:
                raise ValueError(
                    f"field {field.name!r} follows unknown field {field.after!r}"
                )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def text_schema(self) -> str:
        """DDL schema of the raw fields, all as strings."""
        return ", ".join(f"{field.name} string" for field in self.fields)

    @property
    def typed_schema(self) -> str:
        """DDL schema of the fields after type casting."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.field_names.index(name)]

    def next_version(self, *new_fields: Field) -> Entity:
        """Return the next schema version with the given fields appended."""
        return replace(
            self, fields=(*self.fields, *new_fields), version=self.version + 1
        )


def with_lineage_schema(schema: str) -> str:
    """Append the ingest date and the other lineage columns to a DDL schema."""
    return ", ".join(
        [schema, f"{INGEST_DATE} date", *(f"{name} string" for name in LINEAGE_COLUMNS)]
    )


def group_by_dependency_level(entities: Iterable[Entity]) -> list[list[Entity]]:
    """Sort entities topologically into levels, each referencing only earlier levels."""
    entity_by_name = {entity.name: entity for entity in entities}
    graph = {
        name: [field.references for field in entity.foreign_keys]
        for name, entity in entity_by_name.items()
    }
    unknown_parents = {
        parent for parents in graph.values() for parent in parents
    } - set(entity_by_name)
    if unknown_parents:
        raise ValueError(f"references to unknown entities: {sorted(unknown_parents)}")
    sorter = TopologicalSorter(graph)
    sorter.prepare()
    levels = []
    while sorter.is_active():
        ready = sorter.get_ready()
        levels.append([entity_by_name[name] for name in ready])
        sorter.done(*ready)
    return levels


def _regex_convention(pattern: str) -> str:
    """Build a convention that requires the entire value to match a regular expression."""
    return rf"$value RLIKE r'^{pattern}\z'"


# Enum values agreed with the data producers. Event types are in shipment lifecycle order.
CARRIERS = ("TransIberia", "RapidCargo", "EuroLink", "LogiFast")
SERVICE_LEVELS = ("standard", "express", "same_day")
STATUSES = ("created", "in_transit", "delivered", "delayed", "lost", "returned")
EVENT_TYPES = (
    "pickup",
    "depart_warehouse",
    "in_transit",
    "arrival_hub",
    "out_for_delivery",
    "delivered",
    "delivery_failed",
    "returned",
)

# Business groupings of the statuses and event types above.
INCIDENT_STATUSES = ("delayed", "lost", "returned")
OPEN_STATUSES = ("created", "in_transit", "delayed")
CLOSING_EVENTS = ("delivered", "returned")
ATTEMPT_EVENTS = ("delivered", "delivery_failed")

_UUID_V4 = "(?i:[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12})"

WAREHOUSES = Entity(
    "warehouses",
    (
        Field("warehouse_id", convention=_regex_convention("WH-[0-9]{3}")),
        Field("name"),
        Field("city"),
        Field("province"),
        Field("country_code", convention="$value IN ('ES', 'PT', 'FR')"),
        Field("capacity_packages", "int", above=0),
        Field("opened_date", "date", convention="$value <= ingest_date"),
        Field("is_active", "boolean"),
    ),
)

ROUTES = Entity(
    "routes",
    (
        Field("route_id", convention=_regex_convention("RT-[0-9]{4}")),
        Field("origin_warehouse_id", references="warehouses"),
        Field("destination_city"),
        Field("destination_province"),
        Field(
            "distance_km", "double", above=0, at_most=5000, convention="$value < 5000"
        ),
        Field("expected_transit_hours", "int", above=0, at_most=168),
        Field("carrier", values=CARRIERS),
    ),
)

ORDERS = Entity(
    "orders",
    (
        Field("order_id", convention=_regex_convention("ORD-[0-9]{8}-[0-9]{5}")),
        Field("customer_id", convention=_regex_convention("CUST-[0-9]{5}")),
        Field(
            "order_ts",
            "timestamp",
            convention="floor(unix_seconds($value) / 86400) <= unix_date(ingest_date)",
        ),
        Field("origin_warehouse_id", references="warehouses"),
        Field("destination_city"),
        Field("destination_postal_code", convention=_regex_convention("[0-9]{5}")),
        Field("num_packages", "int", above=0, at_most=200),
        Field("total_weight_kg", "double", above=0, at_most=5000),
        Field("declared_value_eur", "double", required=False, convention="$value >= 0"),
        Field("service_level", values=SERVICE_LEVELS),
    ),
)

SHIPMENTS = Entity(
    "shipments",
    (
        Field("shipment_id", convention=_regex_convention("SHP-[0-9]{8}-[0-9]{5}")),
        Field("order_id", references="orders"),
        Field("route_id", references="routes"),
        Field("planned_departure_ts", "timestamp"),
        Field("planned_delivery_ts", "timestamp", after="planned_departure_ts"),
        Field("actual_departure_ts", "timestamp", required=False),
        Field(
            "actual_delivery_ts",
            "timestamp",
            required=False,
            after="actual_departure_ts",
        ),
        Field("status", values=STATUSES),
        Field("cost_eur", "double", above=0),
    ),
)

DELIVERY_EVENTS = Entity(
    "delivery_events",
    (
        Field("event_id", convention=_regex_convention(_UUID_V4)),
        Field("shipment_id", references="shipments"),
        Field("event_ts", "timestamp"),
        Field("event_type", values=EVENT_TYPES),
        Field("location_city"),
        Field("notes", required=False),
    ),
    file_format="jsonl",
)

# In dependency order: parents before their children.
ENTITIES = (WAREHOUSES, ROUTES, ORDERS, SHIPMENTS, DELIVERY_EVENTS)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}
