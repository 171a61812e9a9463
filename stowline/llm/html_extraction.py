"""Extract the main text of web pages using a tree-structured CRF over each page's blocks.

Each node is classified as boilerplate (``FURNITURE``), a wrapper around the article, or article
content. Parent and child labels depend on each other, so a two-word paragraph inside an article is
kept, while a long comment is dropped along with its thread. A text node is kept if its marginal
probability of being article content exceeds 0.5.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, octet_length, xxhash64

from stowline.llm.arrays import lengths_to_offsets, row_lengths
from stowline.llm.documents import sanitize_text
from stowline.llm.dom import Node, extract_features, parse
from stowline.llm.page_layouts import generate_labelled_layouts
from stowline.llm.tasks import BATCH_BYTES, make_text_udf
from stowline.llm.tree_field import TreeCRF, Trees
from stowline.operators.rowwise import repartition_if_small

FURNITURE, WRAPPER, ARTICLE = STATES = range(3)

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 256 << 10
NUM_LAYOUTS = 600


def train_extractor(
    pages: DataFrame, sample_size: int = SAMPLE_PAGES, layouts: int = NUM_LAYOUTS
) -> TreeCRF:
    """Train the model on a labelled sample of ``pages`` plus ``layouts`` built-in pages.

    Labels come from the ``main_blocks`` column, which lists each page's main text blocks. Without
    that column, pages with a single ``<article>`` are labelled from their markup, so the model
    learns site-specific class names. At most ``sample_size`` pages of up to ``SAMPLE_PAGE_BYTES``
    are sampled by hash. Null pages and labels are ignored. If the input is empty, only the built-in
    layouts are used.
    """
    if dict(pages.dtypes).get("main_blocks") == "array<string>":
        sample = _sample_pages(
            pages.select("html", "main_blocks").dropna(), sample_size
        )
    else:
        articles_df = pages.select("html").where(col("html").contains("<article"))
        labelled_pages = (
            (html, extract_article_blocks(parse(html)))
            for (html,) in _sample_pages(articles_df, sample_size)
        )
        sample = [(html, blocks) for html, blocks in labelled_pages if blocks]
    return fit_extractor([*generate_labelled_layouts(layouts), *sample])


def with_main_text(pages: DataFrame, model: TreeCRF) -> DataFrame:
    """Add ``text``: the article blocks of each full ``html`` page, space-joined in document order.

    The text is empty if the page is null, empty or has no article. Malformed markup is repaired on
    a best-effort basis. Rows are processed independently, so extraction itself needs no shuffle.
    """
    spark = pages.sparkSession
    extract = partial(_extract_texts, spark.sparkContext.broadcast(model))
    main_text_udf = make_text_udf(spark, extract, "string", BATCH_BYTES // 4)
    return repartition_if_small(pages).withColumn(
        "text", main_text_udf(sanitize_text("html"))
    )


def fit_extractor(labelled_pages: Iterable[tuple[str, Collection[str]]]) -> TreeCRF:
    """Fit the model to (HTML, main text blocks) pairs."""
    pages, labels = [], []
    for html, blocks in labelled_pages:
        pages.append(parse(html))
        labels += _label_nodes(
            pages[-1], {" ".join(block.split()) for block in blocks if block}
        )
    return TreeCRF.fit(_build_trees(pages), np.array(labels), len(STATES))


def extract_main_texts(model: TreeCRF, htmls: Sequence[str]) -> list[str]:
    """Return the main text of each page."""
    pages = [parse(html) for html in htmls]
    predictions = iter(
        (model.marginals(_build_trees(pages))[:, ARTICLE] > 0.5).tolist()
    )
    return [
        " ".join(
            node.text
            for node, is_content in zip(nodes, predictions)
            if is_content and node.text
        )
        for nodes in pages
    ]


def extract_article_blocks(nodes: list[Node]) -> list[str]:
    """Return the non-boilerplate text blocks in ``<article>`` if there is exactly one, else ``[]``."""
    if sum(node.tag == "article" for node in nodes) != 1:
        return []
    content_mask = [False] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        is_candidate = node.role != "furniture" or "h1" in node.holds
        content_mask[index] = is_candidate and (
            node.tag == "article" or content_mask[node.parent]
        )
    return [
        node.text
        for node, is_content in zip(nodes, content_mask)
        if is_content and node.text
    ]


def _sample_pages(pages: DataFrame, sample_size: int) -> list[Row]:
    eligible_df = pages.where(octet_length("html") <= SAMPLE_PAGE_BYTES)
    # Run the top-k on the small hashes to avoid transferring every task's top-k full pages.
    hashes = (
        eligible_df.select(xxhash64("html").alias("hash"))
        .distinct()
        .orderBy("hash")
        .take(sample_size)
    )
    if not hashes:
        return []
    sample_df = eligible_df.where(xxhash64("html") <= hashes[-1].hash).dropDuplicates(
        ["html"]
    )
    return sorted(sample_df.collect())


def _label_nodes(nodes: list[Node], blocks: set[str]) -> list[int]:
    """Label nodes, rooting the article at the main blocks' lowest common ancestor.

    An enclosing ``<article>`` is preferred as the root. The root's ancestors are wrappers.
    """
    block_counts = [int(bool(node.text) and node.text in blocks) for node in nodes]
    for index in reversed(range(1, len(nodes))):
        block_counts[nodes[index].parent] += block_counts[index]
    ancestors = [
        node
        for node, count in zip(nodes, block_counts)
        if count == block_counts[0] and not node.text
    ]
    article_ancestors = [node for node in ancestors if node.tag == "article"]
    article_depth = (article_ancestors or ancestors)[-1].depth
    return [
        FURNITURE if not count else WRAPPER if node.depth < article_depth else ARTICLE
        for node, count in zip(nodes, block_counts)
    ]


def _build_trees(pages: Sequence[list[Node]]) -> Trees:
    sizes = row_lengths(pages)
    parents, depths = np.array(
        [(node.parent, node.depth) for nodes in pages for node in nodes]
    ).T
    parents = np.where(
        parents < 0, -1, parents + np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    )
    return Trees(
        parents,
        depths,
        [features for nodes in pages for features in extract_features(nodes)],
    )


def _extract_texts(model: Broadcast[TreeCRF], htmls: pa.Array) -> list[str]:
    return extract_main_texts(model.value, htmls.to_pylist())
