"""Bridge tables: one row per lead and list token of a list text.

``explode`` is a generator inside the scan stage, so a bridge is produced
without any shuffle; a lead with a huge list simply yields more rows from the
same task.  A null list gives no rows (inner flatten), an empty list one row
with a null value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.lists import list_tokens, normalized_name, token_key, token_value


@dataclass(frozen=True)
class Bridge:
    """A list column of the staged leads and the bridge table built from it."""

    table: str
    list_name: str
    list_column: str
    key_column: str
    value_column: str


CUISINES = Bridge("lead_cuisines_stg", "cuisines", "cuisine_types_json", "lead_cuisine_id", "cuisine")
MARKETPLACES = Bridge(
    "lead_marketplaces_stg", "marketplaces", "marketplaces_used_json", "lead_marketplace_id", "marketplace"
)
ONLINE_ORDERING = Bridge(
    "lead_online_ordering_stg",
    "online_ordering",
    "online_ordering_used_json",
    "lead_online_ordering_id",
    "online_ordering",
)
BRIDGES = (CUISINES, MARKETPLACES, ONLINE_ORDERING)


def explode_list_bridge(
    df: DataFrame, id_column: str, list_column: str, key_column: str, value_column: str
) -> DataFrame:
    """(hashed row key, id, token value) for every comma-separated token of ``list_column``."""
    tokens = df.select(F.col(id_column), F.explode(list_tokens(list_column)).alias("_token"))
    return tokens.select(
        token_key(id_column, "_token").alias(key_column),
        F.col(id_column),
        token_value("_token").alias(value_column),
    )


def build_bridge(leads_stg: DataFrame, bridge: Bridge) -> DataFrame:
    """The bridge table ``bridge.table`` of the staged leads."""
    return explode_list_bridge(leads_stg, "lead_id", bridge.list_column, bridge.key_column, bridge.value_column)


def normalized_bridge(leads_stg: DataFrame, bridge: Bridge, name: str = "name") -> DataFrame:
    """(lead_id, normalized value) pairs with null values and null lead ids dropped."""
    rows = build_bridge(leads_stg, bridge)
    return rows.select(
        "lead_id", normalized_name(bridge.value_column).alias(name)
    ).where(F.col("lead_id").isNotNull() & F.col(name).isNotNull())
