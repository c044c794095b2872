"""Group facilities by shared chains and legal owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    substr,
)

from rosterlake.datasets import PROVIDERS
from rosterlake.functions.text import match_key
from rosterlake.operators.graph import connected_components
from rosterlake.operators.joins import lookup_join

LINKING_COLUMNS = {"chain:": "affiliated_entity_id", "owner:": "legal_business_name"}
PROVIDER_PREFIX = "provider:"


def find_operator_groups(raw_providers: DataFrame) -> DataFrame:
    """Find connected components of providers linked by any current or past chain or legal owner.

    Each group's ID is its minimum provider ID. IDs without a digit are placeholders and are
    excluded. Chains and owners are modelled as graph nodes, so a chain of n facilities produces n
    edges instead of n squared.
    """
    provider_id = col(PROVIDERS.raw_provider_id)
    provider_node = concat(lit(PROVIDER_PREFIX), provider_id)
    linked_nodes = [
        concat(lit(prefix), match_key(column))
        for prefix, column in LINKING_COLUMNS.items()
    ]
    edges = raw_providers.filter(provider_id.rlike("[0-9]")).select(
        provider_node.alias("a"),
        explode(array(*(coalesce(node, provider_node) for node in linked_nodes))).alias(
            "b"
        ),
    )
    members = (
        connected_components(edges)
        .filter(col("node").startswith(PROVIDER_PREFIX))
        .select(
            substr("node", lit(len(PROVIDER_PREFIX) + 1)).alias("provider_id"),
            "component",
        )
    )
    groups = members.groupBy("component").agg(
        F.min("provider_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).drop("component")
