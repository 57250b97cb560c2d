"""Train a main-content extractor on labelled HTML pages and apply it to a DataFrame."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.documents import (
    bounded_sample,
    repartition_small_input,
    text_or_empty,
    with_fields,
)
from runledger.llm.html.blocks import Block, parse_page
from runledger.llm.html.crf import LinearChainCrf, train_crf
from runledger.llm.html.features import extract_block_features

BLOCK_SEPARATOR = "\n\n"


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, seed: int = 0
) -> LinearChainCrf:
    """Train an extractor on pages with `html` and the expected `main_text`.

    At most `max_pages` distinct pages are collected to the driver. Rows with a null in either column are ignored. A
    model trained on no pages extracts nothing.
    """
    examples = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages, seed
    )
    sequences, labels = [], []
    for html, expected_text in examples.collect():
        page = parse_page(html)
        sequences.append(extract_block_features(page))
        labels.append(_label_blocks(page.blocks, expected_text))
    return train_crf(sequences, labels)


def main_text(html: str, model: LinearChainCrf) -> str:
    """Return the text of the blocks classified as main content, in document order and separated by blank lines."""
    page = parse_page(html)
    labels = model.decode(extract_block_features(page))
    return BLOCK_SEPARATOR.join(
        block.text
        for block, is_main in zip(page.blocks, labels, strict=True)
        if is_main
    )


def extract_main_text(pages: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add a `text` column by applying `main_text` to the full `html`, without a shuffle.

    Null, empty and boilerplate-only pages yield an empty string. Malformed or truncated pages are parsed on a
    best-effort basis. Rows are processed independently, so duplicates are preserved.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py().decode(errors="replace"), model) for html in batch],
            pa.string(),
        )

    text = F.arrow_udf(extract_batch, "string")(text_or_empty("html").cast("binary"))
    return with_fields(repartition_small_input(pages), F.struct(text.alias("text")))


def _label_blocks(blocks: list[Block], expected_text: str) -> list[bool]:
    """Label blocks found in `expected_text`. Prefer later duplicates, as breadcrumbs often repeat the headline."""
    remaining = Counter(
        " ".join(paragraph.split())
        for paragraph in expected_text.split(BLOCK_SEPARATOR)
    )
    labels = []
    for block in reversed(blocks):
        labels.append(remaining[block.text] > 0)
        remaining[block.text] -= 1
    return labels[::-1]
