"""Main text extraction from web pages with a recurrent block classifier.

A bidirectional LSTM processes a page's text blocks in order, each encoded as its tag path and
hashed words, and labels them using the whole page as context (Leonhardt, Anand and Khosla, 2020).
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tillscope.llm.lstm import SequenceLabeller
from tillscope.llm.page_blocks import VECTOR_SIZE, vectorize_blocks, parse_blocks
from tillscope.llm.page_layouts import LayoutGenerator, labelled_by_markup
from tillscope.llm.staging import hash_sample
from tillscope.llm.tasks import map_text_batches


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 200_000,
    num_layouts: int = 2000,
    steps: int = 500,
) -> SequenceLabeller:
    """Train on a sample of the `html` column and `num_layouts` synthetic pages built from it.

    Up to `max_pages` pages of at most `max_page_bytes` each are sampled by hash. If the sample is
    empty, the labeller is trained on synthetic pages only.
    """
    eligible = pages.select("html").filter(octet_length("html") <= max_page_bytes)
    sample = hash_sample(eligible, "html", max_pages, among=pages.count())
    return train_labeller([row.html for row in sample.collect()], num_layouts, steps)


def train_labeller(sample: list[str], num_layouts: int, steps: int) -> SequenceLabeller:
    """Run the training step of `fit_labeller` on in-memory HTML pages."""
    parsed = [parse_blocks(html) for html in dict.fromkeys(sample)]
    generator = LayoutGenerator([block.text for page in parsed for block in page])
    labelled = [*filter(None, map(labelled_by_markup, parsed))]
    labelled += [generator.page() for _ in range(num_layouts)]
    examples = [
        (vectorize_blocks([page]), np.array(labels)) for page, labels in labelled
    ]
    labeller = SequenceLabeller.untrained(VECTOR_SIZE)
    labeller.train(examples, steps)
    return labeller


def with_main_text(pages: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """Add a `text` column with the article blocks of each full `html` page, in order, one per line.

    Null or empty pages, and pages without an article, produce an empty string. Malformed markup is
    parsed on a best-effort basis. Rows are processed independently, regardless of id, with no
    shuffle. An existing `text` column is replaced.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        raw_htmls = htmls.cast(pa.large_binary()).to_pylist()
        texts = extract_main_texts(
            [html.decode(errors="replace") for html in raw_htmls], labeller
        )
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", map_text_batches(pages.sparkSession, extract_batch, "string", "html")
    )


def extract_main_texts(htmls: list[str], labeller: SequenceLabeller) -> list[str]:
    """Extract the main text of each page in a batch."""
    pages = [parse_blocks(html) for html in htmls]
    lengths = np.array([len(page) for page in pages], np.int64)
    is_main = labeller.chances(vectorize_blocks(pages), lengths) >= 0.5
    return [
        "\n".join(block.text for block in compress(page, labels))
        for page, labels in zip(pages, np.split(is_main, np.cumsum(lengths)))
    ]
