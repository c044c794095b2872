"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Documents with identical shingles are collapsed into one *set*, so exact duplicates add no join
cost. ``shingles`` orders each set's shingles, rarest first. ``tiles`` co-locates sets that share a
prefix shingle in one task, where ``adaptive_prefix`` chooses each set's prefix length and verifies
its candidates. Groups are the connected components of the resulting similarity graph. Texts are
scanned twice and never shuffled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from rosterlake.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    select_keyed_rows,
    select_keyed_texts,
)
from rosterlake.llm.shingles import build_candidate_sets, assign_shingle_sets
from rosterlake.llm.tiles import BLOCK_WEIGHT, TiledJoin, find_forest_components
from rosterlake.operators.joins import lookup_join
from rosterlake.storage import materialize


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set consists of its
    distinct shingles of ``shingle_words`` words; a shorter document forms a single shingle. Two
    documents are linked if their Jaccard similarity, computed in exact arithmetic, is at least
    ``threshold``. Documents without words are never linked; duplicate rows link to each other.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``
    (the group's smallest id, or null if all ids are null), ``is_first`` (whether this is the
    group's canonical document) and ``n_links`` (the number of other rows linked to it).

    With ``count_links=False``, ``has_links`` replaces ``n_links``, and large clusters of near
    duplicates take linear instead of quadratic time. ``block_weight`` controls task size and does
    not affect the results.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must be in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_keyed_texts(documents)
    members = materialize(assign_shingle_sets(texts, shingle_words))
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    shingle_sets = materialize(
        members.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            count("*").alias("n_rows"),
            F.min(sort_key).alias("first"),
        )
    )
    candidate_sets = build_candidate_sets(
        texts, members, shingle_sets.drop("first"), shingle_words, exact_threshold
    )
    join = TiledJoin(materialize(candidate_sets), exact_threshold, block_weight)
    groups = _assign_groups(
        shingle_sets, join.all_links() if count_links else join.enough_links()
    )

    canonical_key = coalesce("first", sort_key)
    n_links = coalesce("n_links", lit(0))
    return lookup_join(members.drop("common"), groups, ["set_id"], "left").select(
        *DOCUMENT_KEY,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        canonical_key.eqNullSafe(sort_key).alias("is_first"),
        n_links.alias("n_links") if count_links else (n_links > 0).alias("has_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one canonical row per ``find_near_duplicate_groups`` group, with all input columns.

    Rows without words are always kept. Ties between rows with the same id and text are broken by a
    hash of the full row.
    """
    duplicate_keys = materialize(
        find_near_duplicate_groups(
            documents, shingle_words, threshold, count_links=False
        )
        .filter("has_links")
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    keyed_rows = select_keyed_rows(documents)
    unique_rows = join_findings(
        keyed_rows, duplicate_keys.select(*DOCUMENT_KEY), "anti"
    )
    deduplicated_rows = (
        join_findings(
            keyed_rows, duplicate_keys.filter("is_first").select(*DOCUMENT_KEY), "semi"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _assign_groups(shingle_sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return ``n_links`` and the canonical key (``first``) for sets with duplicates or links."""
    link_counts = forests.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = materialize(
        shingle_sets.join(link_counts, "set_id", "left")
        .join(find_forest_components(forests), "set_id", "left")
        .selectExpr(
            "set_id",
            "first",
            "coalesce(component, set_id) AS component",
            "coalesce(n_links, 0) + n_rows - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    canonical_keys = linked_sets.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(linked_sets.drop("first"), canonical_keys, ["component"]).drop(
        "component"
    )
