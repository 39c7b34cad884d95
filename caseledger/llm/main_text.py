"""Main text extraction from web pages, using boosted trees to classify DOM nodes."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct

from caseledger.llm.batches import slice_batches, sanitize_text
from caseledger.llm.boosted_trees import BoostedTrees
from caseledger.llm.dom import Forest
from caseledger.llm.dom_features import ForestArrays
from caseledger.llm.page_layouts import compose_pages

_MAX_SAMPLED_BYTES = 1 << 18


def fit_extractor(labelled_pages: list[str], seed: int = 0) -> BoostedTrees:
    """Train a main-text node classifier on pages with ``data-label="main"`` or ``"other"``."""
    dom_arrays = ForestArrays(Forest.parse(labelled_pages))
    return BoostedTrees.fit(
        dom_arrays.features(), dom_arrays.labels(), feature_share=0.3, seed=seed
    )


def bootstrap_extractor(
    pages: DataFrame, sample_size: int = 200, layouts: int = 1500, seed: int = 0
) -> BoostedTrees:
    """Fit an extractor on ``layouts`` synthetic pages built from an unlabelled crawl's text.

    The text comes from a bounded sample: at most ``sample_size`` pages of up to 256 KiB.
    """
    hashed_pages = pages.select(
        sanitize_text("html").alias("html"), F.hash(lit(seed), "html").alias("draw")
    )
    # Downsample first to reduce the data each task sends to the final sort and limit.
    stride = pages.count() // (4 * sample_size) + 1
    small_pages = hashed_pages.filter(octet_length("html") <= _MAX_SAMPLED_BYTES)
    sample = (
        small_pages.filter(col("draw") % stride == 0)
        .orderBy("draw", "html")
        .limit(sample_size)
    )
    forest = Forest.parse([row.html for row in sample.collect()])
    text_runs = zip(forest.texts, forest.link_chars)
    paragraphs = [text for text, link_chars in text_runs if text and not link_chars]
    return fit_extractor(compose_pages(paragraphs, layouts, seed), seed)


def extract_main_text(
    pages: DataFrame,
    extractor: BoostedTrees,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``passthrough_cols`` and the article ``text`` from each page's full ``html``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are joined with newlines in document order. A ``<br>`` also ends a block.

    A null or empty page, or one without an article, gives an empty string. A node whose best
    subtree log-odds is exactly zero is dropped. Pages are processed independently: duplicates are
    preserved, empty input gives empty output, and other columns are dropped.
    """
    inputs = pages.select(
        struct(*passthrough_cols).alias("carried"), sanitize_text("html").alias("text")
    )
    extracted = inputs.mapInArrow(partial(_extract_batches, extractor), inputs.schema)
    return extracted.select("carried.*", "text")


def extract_page_texts(pages: list[str], extractor: BoostedTrees) -> list[str]:
    """Return the main text of each HTML page."""
    forest = Forest.parse(pages)
    dom_arrays = ForestArrays(forest)
    selected_nodes = np.flatnonzero(
        dom_arrays.decode(extractor.log_odds(dom_arrays.features()))
        & (dom_arrays.chars > 0)
    )
    blocks_by_page = [[] for _ in pages]
    for node, page in zip(
        selected_nodes.tolist(), dom_arrays.page[selected_nodes].tolist()
    ):
        blocks_by_page[page].append(forest.texts[node])
    return ["\n".join(blocks) for blocks in blocks_by_page]


def _extract_batches(
    extractor: BoostedTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = pa.array(
            extract_page_texts(batch["text"].to_pylist(), extractor), pa.string()
        )
        yield pa.record_batch({"carried": batch["carried"], "text": texts})
