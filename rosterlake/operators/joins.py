"""Null-safe joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from rosterlake.storage import materialize

BROADCAST_LIMIT_SETTING = "spark.rosterlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Bytes per row and per value in a broadcast table, excluding variable-length data.
SLOT_BYTES = 16
SALT_BUCKETS = 4096


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named key columns."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined_df = left_df.join(right_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the broadcast limit, or a sort-merge join otherwise.

    Adaptive query execution also detects a small side, but only after the large side has started
    to shuffle. Measuring the size evaluates ``df``, so materialize it first if that is expensive.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df``, whose keys may be skewed, to a lookup table with unique keys.

    A small lookup is broadcast. A large one is replicated only to the salt buckets in which each
    key occurs, which spreads a hot key over many tasks without inflating the other keys.
    The salt is a hash of the row; ``df`` is read twice and must be deterministic.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), on, how)
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(SALT_BUCKETS)))
    replicated_df = join_null_safe(
        salted_df.select(*on, "_salt").distinct(), lookup_df.hint("merge"), on
    )
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the broadcast limit.

    Sums actual value sizes, since estimates based on compressed files can be far too low.
    """
    size_exprs = [f"{SLOT_BYTES * (len(df.columns) + 1)}L"]
    for name, sql_type in df.dtypes:
        if sql_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif sql_type.startswith(("array", "map", "struct")):
            # Every nested value takes at least two characters of JSON.
            size_exprs.append(
                f"{SLOT_BYTES // 2}L * coalesce(octet_length(to_json(`{name}`)), 0)"
            )
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0] <= limit
    )
