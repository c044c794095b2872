"""Blocked set-similarity self-join with bounded task sizes.

Sets are partitioned into blocks, co-locating similar sets. A set is replicated only for blocks with
which it shares a prefix shingle; the sets for one pair of blocks form a *tile*. Each tile is joined
using ``adaptive_prefix`` and returns a spanning forest instead of pairs: each matched ``set_id``
has a ``root`` that it is connected to and ``n_links``, the number of matching rows found.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    nvl2,
    pmod,
    size,
    when,
    xxhash64,
)

from rosterlake.llm.adaptive_prefix import PrefixIndex
from rosterlake.operators.graph import connected_components
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.reshape import union_all
from rosterlake.storage import materialize

# Target block size in shingles. Each set counts as its size plus a fixed overhead of SET_WEIGHT.
BLOCK_WEIGHT = 1_200_000
SET_WEIGHT = 2000


def find_forest_components(forests: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every ``set_id`` in the spanning forests."""
    components = connected_components(forests.selectExpr("set_id AS a", "root AS b"))
    return components.withColumnRenamed("node", "set_id")


@dataclass(frozen=True)
class TiledJoin:
    """Similarity self-join over the output of ``shingles.build_candidate_sets``."""

    sets: DataFrame
    threshold: Fraction
    block_weight: int = BLOCK_WEIGHT

    def all_links(self) -> DataFrame:
        """Return forests that count every match. Takes n * n / 2 comparisons for n near-duplicates."""
        tiles = self._tiles(self._prefixes().withColumn("component", col("set_id")))
        return _join_tiles(tiles, self.threshold, exhaustive=True)

    def enough_links(self) -> DataFrame:
        """Return forests with the same components as ``all_links``, skipping already connected pairs.

        Large near-duplicate clusters are first partitioned by two different blocking keys and
        joined within each block, which connects nearly all their sets in linear time. The full join
        then only compares sets that are still in different components.
        """
        initial_tiles = union_all(
            self._with_parts(self._weighed(), blocking_key).filter("part IS NOT NULL")
            for blocking_key in (
                array_min("shingles"),
                bitwise_not(array_max("shingles")),
            )
        ).selectExpr(
            "*", "set_id AS component", "part AS block", "part AS low", "part AS high"
        )
        initial_forests = _join_tiles(initial_tiles, self.threshold, exhaustive=False)
        prefixes = self._prefixes().join(
            find_forest_components(initial_forests), "set_id", "left"
        )
        prefixes = materialize(
            prefixes.withColumn("component", coalesce("component", "set_id"))
        )
        # Give each large component dedicated blocks, which need not be joined with each other.
        regrouped = self._with_parts(prefixes, col("component")).withColumn(
            "anchor", nvl2("part", "component", "anchor")
        )
        return initial_forests.union(
            _join_tiles(self._tiles(regrouped), self.threshold, exhaustive=False)
        )

    def _weighed(self) -> DataFrame:
        return self.sets.withColumn("weight", size("shingles") + SET_WEIGHT)

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix and minimum shingle (``anchor``), which similar sets usually share."""
        return self._weighed().select(
            "set_id",
            "weight",
            array_min("shingles").alias("anchor"),
            F.slice("shingles", 1, col("n_prefix").cast("int")).alias("prefix"),
        )

    def _n_blocks(self) -> Column:
        return ceil(F.sum("weight") / self.block_weight).alias("n_blocks")

    def _with_parts(self, weighted_sets: DataFrame, key: Column) -> DataFrame:
        """Add a salted ``part`` for ``key`` groups larger than one block; it is null for the rest."""
        keyed_sets = weighted_sets.withColumn("key", key)
        skewed_keys = (
            keyed_sets.groupBy("key").agg(self._n_blocks()).filter("n_blocks > 1")
        )
        salted_key = xxhash64("key", pmod(xxhash64("set_id", "key"), "n_blocks"))
        return (
            lookup_join(keyed_sets, skewed_keys, ["key"], "left")
            .withColumn("part", when(isnotnull("n_blocks"), salted_key))
            .drop("key", "n_blocks")
        )

    def _tiles(self, prefixes: DataFrame) -> DataFrame:
        """Assign each set a ``block`` and replicate it to every tile (``low``, ``high``) that needs it."""
        n_blocks = prefixes.agg(self._n_blocks()).first()[0] or 1
        block = coalesce("part", pmod(xxhash64("anchor"), lit(n_blocks))).alias("block")
        salted_prefixes = self._with_parts(prefixes, col("anchor"))
        postings = materialize(
            salted_prefixes.select("set_id", "component", block, "prefix")
        ).select("set_id", "component", "block", explode("prefix").alias("shingle"))
        blocks_by_shingle = (
            postings.groupBy("shingle", "block")
            .agg(
                expr(
                    "if(min(component) = max(component), min(component), NULL) AS sole"
                )
            )
            .groupBy("shingle", "sole")
            .agg(collect_list("block").alias("others"))
        )
        candidate_blocks = (
            postings.join(blocks_by_shingle.hint("merge"), "shingle")
            .filter("NOT sole <=> component")
            .withColumn("other", explode("others"))
            .groupBy("set_id", "component", "block")
            .agg(collect_set("other").alias("others"))
        )
        return (
            self.sets.join(candidate_blocks.hint("merge"), "set_id")
            .select(
                *self.sets.columns,
                "component",
                "block",
                explode("others").alias("other"),
            )
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
        )


def _join_tiles(tiles: DataFrame, threshold: Fraction, exhaustive: bool) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("set_id", "ascending")])
        set_ids, sizes, n_rows, block_ids = (
            tile[name].to_numpy()
            for name in ("set_id", "n_shingles", "n_rows", "block")
        )
        shingle_lists = tile["shingles"].combine_chunks()
        index = PrefixIndex(
            shingle_lists.values.to_numpy(),
            shingle_lists.offsets.to_numpy(),
            sizes,
            threshold,
        )
        components, roots = np.unique(tile["component"], return_inverse=True)
        n_links = np.zeros(len(set_ids), np.int64)
        # In a single-block tile each set probes earlier sets; otherwise the high block probes the low.
        n_low = np.searchsorted(block_ids, tile["high"][0].as_py())
        for probe in range(n_low or 1, len(set_ids)):
            candidates, _ = index.candidates(probe, n_low or probe)
            # Unless exhaustive, verify one candidate first: a match may connect the probe to the rest.
            for batch_size in (None,) if exhaustive else (1, None):
                candidates = (
                    candidates
                    if exhaustive
                    else candidates[roots[candidates] != roots[probe]]
                )
                matches = index.verified(probe, candidates[:batch_size])
                if len(matches):
                    n_links[matches] += n_rows[probe]
                    n_links[probe] += n_rows[matches].sum()
                    roots[np.isin(roots, roots[matches], kind="table")] = roots[probe]
                candidates = candidates[batch_size:]
        forest = pa.table(
            {"set_id": set_ids, "root": components[roots], "n_links": n_links}
        )
        return forest.filter(n_links > 0)

    schema = "set_id long, root long, n_links long"
    return materialize(tiles.groupBy("low", "high").applyInArrow(join_tile, schema))
