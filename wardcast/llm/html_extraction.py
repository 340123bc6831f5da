"""Extract the main text from HTML pages using a conditional random field (CRF) over leaf text blocks.

Training labels come from a page's reference main text or from its article and main elements. Each example is
augmented with two variants: one without ancestor and region features, and one without any tag features. This lets
the model rely on text features alone for pages without semantic markup.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.batches import prepare_workers, iter_text_slices
from wardcast.llm.corpus import bounded_sample
from wardcast.llm.crf import LinearChainCRF, fit_crf
from wardcast.llm.html_blocks import (
    TextBlock,
    extract_text_blocks,
    extract_block_features,
    classify_block_regions,
)
from wardcast.runtime import materialize, ensure_min_parallelism

CHAIN_BLOCKS = 64

# Priors: long blocks are usually content, links are navigation and copyright lines are footers.
# Region features derived from the markup outweigh text features.
PRIOR_WEIGHTS = {
    "region:furniture": -24.0,
    "region:landmark": 20.0,
    "region:named": 12.0,
    "region:outside": -12.0,
    "block": 0.5,
    "words:6": 3.0,
    "words:7": 4.0,
    "links:3": -8.0,
    "copyright:True": -8.0,
}

_SEQUENCE_SCHEMA = pa.schema(
    [("features", pa.list_(pa.list_(pa.string()))), ("labels", pa.list_(pa.int32()))]
)


def fit_extractor(pages: DataFrame, max_pages: int = 500) -> LinearChainCRF:
    """Train the CRF on up to ``max_pages`` labelled (page_id, html) rows, with an optional main_text column.

    If main_text is non-null, blocks that appear in it are labelled as content. Other pages are used only if they
    have an article or main element. Pages are split into sequences of up to ``CHAIN_BLOCKS`` blocks, and at most
    4 * ``max_pages`` sequences are used for training. Falls back to ``PRIOR_WEIGHTS`` if no pages are labelled.
    """
    prepare_workers(pages.sparkSession)
    main_text = F.col("main_text") if "main_text" in pages.columns else F.lit(None)
    examples = pages.select(
        "page_id", "html", main_text.cast("string").alias("main_text")
    )
    examples = examples.filter(
        F.col("main_text").isNotNull()
        | F.col("html").rlike(r"(?i)<(article|main)[\s>]")
    )
    sample = bounded_sample(examples, max_pages, "page_id")
    sequences = materialize(
        sample.mapInArrow(
            _build_training_sequences,
            "features array<array<string>>, labels array<int>",
        )
    )
    return fit_crf(
        bounded_sample(sequences, 4 * max_pages, "features", "labels").collect(),
        PRIOR_WEIGHTS,
    )


def _label_blocks(blocks: list[TextBlock], main_text: str | None) -> list[int]:
    if main_text is None:
        return [int(region == "landmark") for region in classify_block_regions(blocks)]
    reference_text = f" {' '.join(main_text.split())} "
    return [int(f" {block.text} " in reference_text) for block in blocks]


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequences = []
        for page in batch.to_pylist():
            blocks = extract_text_blocks(page["html"])
            labels = _label_blocks(blocks, page["main_text"])
            variants = (
                [fn(block) for block in blocks]
                for fn in (TextBlock.own_features, TextBlock.text_features)
            )
            for features in (extract_block_features(blocks), *variants):
                for start in range(0, len(blocks), CHAIN_BLOCKS):
                    chunk = slice(start, start + CHAIN_BLOCKS)
                    sequences.append(
                        {"features": features[chunk], "labels": labels[chunk]}
                    )
        yield pa.RecordBatch.from_pylist(sequences, _SEQUENCE_SCHEMA)


def extract_page_text(html: str | None, model: LinearChainCRF) -> str:
    """Label a page's blocks with Viterbi decoding and join the content blocks with single spaces."""
    blocks = extract_text_blocks(html)
    labels = model.decode(extract_block_features(blocks))
    return " ".join([block.text for block, label in zip(blocks, labels) if label])


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row as (page_id, url, text, n_chars), without a shuffle.

    Null or empty html and pages with no content produce an empty string. There is no limit on page length or nesting
    depth. Duplicate rows, null ids and null URLs are preserved, and other columns are ignored.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch):
                yield pa.array(
                    [
                        extract_page_text(html, model)
                        for html in batch[row_slice].to_pylist()
                    ],
                    pa.string(),
                )

    extracted = ensure_min_parallelism(
        pages.select("page_id", "url", "html")
    ).withColumn("text", extract("html"))
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))
