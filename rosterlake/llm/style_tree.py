"""Main-text extraction from web pages using a site style tree.

The tree is a table with one row per node, aggregated from the outlines of all pages on a host, so
no task has to hold an entire site. Pages with the same nodes share a *layout*, whose nodes
``branch_importance`` classifies once. Pages are parsed twice to avoid storing the parsed form.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from rosterlake.llm.branch_importance import classify_content_nodes
from rosterlake.llm.documents import Columns, map_text_batches
from rosterlake.llm.dom import Page, hash_text
from rosterlake.operators.joins import lookup_join
from rosterlake.storage import materialize

HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)

NODE_FIELDS = {
    "node": pa.int64(),
    "parent": pa.int64(),
    "depth": pa.int32(),
    "tag": pa.string(),
    "named": pa.bool_(),
    "hint": pa.int32(),
}
CONTENT_TYPE = pa.struct({"content": pa.int64(), "n_chars": pa.int64()})
OUTLINE_TYPE = pa.list_(
    pa.struct(
        NODE_FIELDS
        | {
            "style": pa.int64(),
            "link_chars": pa.int64(),
            "texts": pa.list_(CONTENT_TYPE),
        }
    )
)
BLOCKS_TYPE = pa.list_(pa.struct({"node_rank": pa.int32(), "text": pa.string()}))


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. A branch is pruned if all its
    nodes have importance below ``threshold``, as a fraction of the main branch's. Character
    references are decoded, whitespace is collapsed, and blocks are joined with spaces in page order.
    Null HTML yields empty text. A page without a host is treated as its own site. Duplicate pages
    count once in their site's tree, but each gets an output row.
    """
    markup = coalesce(make_valid_utf8(col("html").cast("string")), lit(""))
    url = col("url").cast("string")
    host = nullif(lower(regexp_extract(url, HOST_PATTERN, 1)), lit(""))
    site_pages = pages.select(
        col("page_id").cast("long"),
        url,
        shiftrightunsigned(xxhash64(coalesce(host, markup)), 1).alias("site"),
        markup.alias("text"),
    )
    content_masks = _classify_nodes(
        materialize(_extract_outlines(site_pages)), threshold
    )
    text = expr("array_join(filter(blocks, block -> kept[block.node_rank]).text, ' ')")
    return (
        lookup_join(_extract_text_blocks(site_pages), content_masks, ["layout"])
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def _parse_pages(batch: pa.RecordBatch) -> list[Page]:
    return list(map(Page, batch["text"].to_pylist(), batch["site"].to_pylist()))


def _extract_outlines(site_pages: DataFrame) -> DataFrame:
    """Return each distinct page's ``layout`` and ``nodes``, with text replaced by hashes."""

    def extract_batch_outlines(batch: pa.RecordBatch) -> Columns:
        pages = _parse_pages(batch)
        return {
            "page": batch["page"],
            "layout": pa.array([page.layout() for page in pages], pa.int64()),
            "nodes": pa.array(list(map(_build_page_outline, pages)), OUTLINE_TYPE),
        }

    schema = (
        f"page long, layout long, nodes {from_arrow_type(OUTLINE_TYPE).simpleString()}"
    )
    hashed_pages = site_pages.select(
        xxhash64("site", "text").alias("page"), "site", "text"
    )
    return (
        map_text_batches(hashed_pages, extract_batch_outlines, schema)
        .dropDuplicates(["page"])
        .drop("page")
    )


def _build_page_outline(page: Page) -> list[tuple]:
    char_counts_by_node = {node_id: {} for node_id in page.nodes}
    for node, text in page.blocks:
        char_counts = char_counts_by_node[node.id]
        text_hash = hash_text(text)
        char_counts[text_hash] = char_counts.get(text_hash, 0) + len(text)
    return [
        (node.id, node.parent_id, node.depth, node.tag, node.named, node.hint)
        + (
            hash_text(str(node.style)),
            node.link_chars,
            list(char_counts_by_node[node.id].items()),
        )
        for node in page.nodes.values()
    ]


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Aggregate outlines into one row per site node, with the fields for ``branch_importance.Branch``."""
    nodes = outlines.select(inline("nodes"))
    n = col("n")
    style_stats = (
        nodes.groupBy(*NODE_FIELDS, "style")
        .agg(count("*").alias("n"), F.sum("link_chars").alias("link_chars"))
        .groupBy(*NODE_FIELDS)
        .agg(
            F.sum(n).alias("n_pages"),
            count("*").alias("n_styles"),
            (log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)).alias("style_entropy"),
            (F.sum("link_chars") / F.sum(n)).alias("link_chars"),
        )
    )
    content_stats = (
        nodes.select("node", inline("texts"))
        .groupBy("node", "content")
        .agg(count("*").alias("n"), F.sum("n_chars").alias("n_chars"))
        .groupBy("node")
        .agg(
            F.sum("n_chars").alias("n_chars"),
            (F.sum(col("n_chars") * log(n)) / F.sum("n_chars")).alias("repetition"),
        )
    )
    return (
        style_stats.join(content_stats, "node", "left")
        .withColumn("n_chars", col("n_chars") / col("n_pages"))
        .fillna(0, ["n_chars", "repetition"])
    )


def _classify_nodes(outlines: DataFrame, threshold: float) -> DataFrame:
    """Return each ``layout`` with a ``kept`` mask marking its content nodes, ordered by node ID."""

    @arrow_udf("array<boolean>")
    def classify_layout_nodes(layouts: pa.Array) -> pa.Array:
        content_masks = [
            classify_content_nodes(nodes.as_py(), threshold) for nodes in layouts
        ]
        return pa.array(content_masks, pa.list_(pa.bool_()))

    layout_nodes = outlines.select(
        "layout", explode("nodes.node").alias("node")
    ).distinct()
    tree = _build_style_tree(outlines)
    return (
        lookup_join(layout_nodes, tree, ["node"])
        .groupBy("layout")
        .agg(sort_array(collect_list(struct(*tree.columns))).alias("nodes"))
        .select("layout", classify_layout_nodes("nodes").alias("kept"))
    )


def _extract_text_blocks(site_pages: DataFrame) -> DataFrame:
    """Return each page's ``layout`` and text ``blocks``, tagged with the rank of their node ID."""

    def get_ranked_blocks(page: Page) -> list[tuple[int, str]]:
        ranks = {node_id: rank for rank, node_id in enumerate(sorted(page.nodes))}
        return [(ranks[node.id], text) for node, text in page.blocks]

    def extract_batch_blocks(batch: pa.RecordBatch) -> Columns:
        pages = _parse_pages(batch)
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "layout": pa.array([page.layout() for page in pages], pa.int64()),
            "blocks": pa.array(list(map(get_ranked_blocks, pages)), BLOCKS_TYPE),
        }

    blocks_ddl = from_arrow_type(BLOCKS_TYPE).simpleString()
    return map_text_batches(
        site_pages,
        extract_batch_blocks,
        f"page_id long, url string, layout long, blocks {blocks_ddl}",
    )
