"""Ad hoc SQL on a lake or a raw folder, without a catalog."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import functions as F

from waybill.entities import ENTITIES, INGEST_DATE
from waybill.plans.layers import Layers


def register_views(layers: Layers, dates: Collection[date] | None = None) -> list[str]:
    """Register every table as a temporary view and return the view names.

    The curated tables keep their names. The others are ``raw_<entity>``, ``processed_<entity>``
    and ``quarantine_<entity>``. Dimensions hold daily snapshots, so their join keys must
    include ``ingest_date``, unless ``dates`` filters all views to a single day.
    """
    tables = layers.curated()
    for entity in ENTITIES:
        tables[f"raw_{entity.name}"] = layers.raw(entity)
        tables[f"processed_{entity.name}"] = layers.processed(entity, lineage=True)
        tables[f"quarantine_{entity.name}"] = layers.quarantine(entity, lineage=True)
    for name, df in tables.items():
        view_df = (
            df if dates is None else df.filter(F.col(INGEST_DATE).isin(list(dates)))
        )
        view_df.createOrReplaceTempView(name)
    return list(tables)
