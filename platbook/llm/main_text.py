"""Main text extraction from web pages, using a conditional random field (CRF) to label HTML blocks.

Extraction is a single pass with no shuffle. The model has only a few hundred weights because its features are
limited to tags, cues and shapes.
"""

from collections.abc import Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.llm.batches import with_computed_columns
from platbook.llm.crf import LinearChainCRF, fit_crf
from platbook.llm.html_blocks import described_blocks


def fit_extractor(labelled_df: DataFrame, max_pages: int = 2_000) -> LinearChainCRF:
    """Fit a CRF on a hash-based sample of up to `max_pages` rows of `html` and its main `text`.

    A block is labelled as main text if it matches a line of `text`. Rows containing a null are ignored, and a model
    trained on no pages extracts nothing. Use `generate_synthetic_pages` to bootstrap a training set.
    """

    def extract_features(column: pa.Array) -> dict[str, Sequence]:
        return dict(
            zip(("blocks", "features"), zip(*map(described_blocks, column.to_pylist())))
        )

    sample_df = (
        labelled_df.select("html", "text")
        .dropna()
        .orderBy(F.xxhash64("html", "text"))
        .limit(max_pages)
    )
    features_df = with_computed_columns(
        sample_df,
        "html",
        "blocks array<string>, features array<array<string>>",
        extract_features,
    )
    labels = F.transform(
        "blocks", lambda block: F.array_contains("lines", block)
    ).alias("labels")
    train_table = (
        features_df.withColumn("lines", F.split("text", "\n"))
        .select("features", labels)
        .toArrow()
    )
    return fit_crf(
        train_table["features"].to_pylist(), train_table["labels"].to_pylist()
    )


def extract_main_text(pages_df: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a `text` column with the `html` blocks classified as main text, one per line in page order.

    Character references are decoded, and whitespace within a block (including line breaks and non-breaking spaces)
    is collapsed to a single space. Scripts, styles, form controls and hidden elements are always excluded. Null or
    empty HTML yields ''. There is no limit on length or nesting depth, and missing end tags are inferred. Rows are
    processed independently.
    """

    def extract_batch(column: pa.Array) -> dict[str, Sequence]:
        parsed_pages = map(described_blocks, column.to_pylist())
        return {
            "text": [
                "\n".join(compress(texts, model.decode(features)))
                for texts, features in parsed_pages
            ]
        }

    return with_computed_columns(pages_df, "html", "text string", extract_batch)
