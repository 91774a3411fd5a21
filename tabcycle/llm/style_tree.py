"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, whose nodes are positions in the layout. A node is important if it
varies across pages in *presentation* (the sequence of its children) or in *content* (its text blocks).
The tree is a table with one row per node, built with partial aggregation, so a host is never collected into
a single task. Each page is then pruned using the rows for its own nodes.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabcycle.llm.corpus import map_batches, materialize, materialized_briefly
from tabcycle.llm.markup import Page
from tabcycle.llm.pruning import Importance, extract_article_blocks
from tabcycle.llm.texts import slice_batches

# Pseudocount added to a node's page count when normalizing entropy, so that small samples carry less weight.
UNSEEN_PAGES = 1

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_OUTLINE_SCHEMA = "page long, nodes array<long>, styles array<long>, holders array<long>, texts array<long>, sizes array<int>"


def _hash_without_digits(text: str) -> int:
    """Hash the text with digits removed, so that dates and counters do not make boilerplate look unique."""
    return xxh64_intdigest(text.encode().translate(None, b"0123456789")) >> 1


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches, "html"):
        pages = list(map(Page, batch["html"].to_pylist(), batch["site"].to_pylist()))
        yield (
            batch["page"],
            [[node.key for node in page.nodes] for page in pages],
            [
                [_hash_without_digits("/".join(node.children)) for node in page.nodes]
                for page in pages
            ],
            [[node.key for node, _ in page.blocks] for page in pages],
            [[_hash_without_digits(text) for _, text in page.blocks] for page in pages],
            [[len(text) for _, text in page.blocks] for page in pages],
        )


def _build_style_tree(distinct_df: DataFrame) -> DataFrame:
    """Compute the `Importance` of every node that appears in at least two distinct outlines."""
    styles_df = distinct_df.selectExpr(
        "inline(arrays_zip(nodes, styles)) AS (node, feature)", "0 AS size"
    )
    texts_df = distinct_df.selectExpr(
        "inline(array_distinct(arrays_zip(holders, texts, sizes))) AS (node, feature, size)"
    )

    n_pages = F.col("n_pages")
    count = F.col("count")
    is_style = F.col("size") == 0
    node_stats_df = (
        styles_df.union(texts_df)
        .groupBy("node", "feature", "size")
        .count()
        .groupBy("node")
        .agg(
            F.sum(F.when(is_style, count)).alias("n_pages"),
            F.count_if(is_style).alias("n_styles"),
            F.sum(F.when(is_style, count * F.ln(count))).alias("style_agreement"),
            # A block distributed uniformly over `count` pages has entropy ln(count).
            F.try_divide(F.sum(F.col("size") * F.ln(count)), F.sum("size")).alias(
                "text_entropy"
            ),
        )
    )
    max_entropy = F.ln(n_pages + UNSEEN_PAGES)
    return node_stats_df.filter(n_pages > 1).select(
        "node",
        "n_styles",
        F.round(1 - F.col("style_agreement") / n_pages / max_entropy, 6).alias(
            "presentation"
        ),
        F.greatest(
            F.round(1 - F.zeroifnull("text_entropy") / max_entropy, 6), F.lit(1e-6)
        ).alias("content"),
    )


def _get_trees_by_page(outlines_df: DataFrame) -> DataFrame:
    """For each `page`, collect the style tree rows for its nodes into a `tree` column."""
    digest = F.xxhash64("nodes", "holders", "texts")
    with materialized_briefly(
        outlines_df.withColumn("page", digest).dropDuplicates(["page"])
    ) as distinct_df:
        tree_df = materialize(_build_style_tree(distinct_df))
    page_nodes_df = outlines_df.select("page", F.explode("nodes").alias("node")).join(
        tree_df, "node"
    )
    return materialize(
        page_nodes_df.groupBy("page").agg(
            F.collect_set(F.struct(*tree_df.columns)).alias("tree")
        )
    )


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches, "html"):
        texts = []
        for html, site, nodes in zip(
            *(batch[name].to_pylist() for name in ("html", "site", "tree")), strict=True
        ):
            tree = {node.pop("node"): Importance(**node) for node in nodes or ()}
            texts.append("\n\n".join(extract_article_blocks(Page(html, site), tree)))
        yield batch["page_id"], batch["url"], texts, list(map(len, texts))


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract the article from each page's full `html`, removing menus, ads, notices and comments.

    Returns `page_id`, `url`, `text` and `n_chars` for every row, including duplicates and rows with a null id. HTML
    entities are decoded, whitespace within a block is collapsed, and blocks are separated by blank lines.

    Entropy needs several pages and cannot detect boilerplate that differs on every page, such as comments, so scripts,
    links and elements marked as navigation, ads and the like are given no importance up front.
    A page whose `url` is null or has no host is treated as its own site, and duplicate pages count once. Null `html`
    gives empty text. Other columns are ignored, and empty input gives an empty result.
    """
    url = F.col("url").cast("string")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))
    site = F.shiftrightunsigned(F.xxhash64(F.coalesce(host, html)), 1)
    pages_df = pages_df.select(
        F.col("page_id").cast("long"), url, html.alias("html"), site.alias("site")
    )
    pages_df = pages_df.withColumn("page", F.xxhash64("page_id", "site", "html"))

    with materialized_briefly(
        map_batches(
            pages_df.select("page", "site", "html"), _extract_outlines, _OUTLINE_SCHEMA
        )
    ) as outlines_df:
        page_trees_df = _get_trees_by_page(outlines_df)
    # Force a sort-merge join: this table grows with the page count, but compresses so well that Spark would broadcast it.
    joined_df = pages_df.join(page_trees_df.hint("merge"), "page", "left")
    return map_batches(
        joined_df,
        _extract_articles,
        "page_id long, url string, text string, n_chars long",
    )
