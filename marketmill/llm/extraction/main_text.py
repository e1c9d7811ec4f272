"""Train a leaf block classifier on labelled pages and use it to extract the main text from HTML.

Pages have ``page_id``, ``url`` and ``html``. Labelled pages have ``html`` and ``main_text``, with one block per line.
Extraction requires no shuffle, and the model has at most a few thousand weights.
"""

from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, length, xxhash64

from marketmill.errors import InvalidRequestError, InsufficientDataError
from marketmill.llm.core.blocks import iter_blocks
from marketmill.llm.core.words import text_or_empty
from marketmill.llm.extraction.crf import ChainModel, fit_chain_model
from marketmill.llm.extraction.dom import LeafBlock, parse_page
from marketmill.llm.extraction.features import Observations, compute_ancestries, observe

_EXAMPLE_SCHEMA = (
    "features array<array<string>>, edges array<long>, labels array<boolean>"
)

# Extra pages sampled on top of twice the requested count, so that small samples do not fall short by chance.
_OVERSAMPLE_PAGES = 50


def sample_pages(pages: DataFrame, count: int) -> DataFrame:
    """Sample at most ``count`` rows with distinct HTML by hash, and repartition them across all cores.

    Rows are pre-filtered by hash. Otherwise, every task would send ``count`` pages to the task that applies the limit.
    """
    non_empty_pages = pages.filter(length("html") > 0)
    hash_fraction = xxhash64("html") / 2.0**64 + 0.5
    distinct_count = non_empty_pages.agg(approx_count_distinct("html")).scalar()
    candidates = non_empty_pages.filter(
        hash_fraction * distinct_count <= 2 * count + _OVERSAMPLE_PAGES
    )
    sampled_pages = (
        candidates.dropDuplicates(["html"]).orderBy(hash_fraction).limit(count)
    )
    return sampled_pages.repartition(pages.sparkSession.sparkContext.defaultParallelism)


def _extract_text_by_markup(html: str) -> str:
    page = parse_page(html)
    ancestries = compute_ancestries(page)

    def is_article_content(block: LeafBlock) -> bool:
        allowed_roles = (
            {"content", "header"} if block.element.block.tag == "h1" else {"content"}
        )
        return (
            "article" in ancestries[block.element].tags
            and ancestries[block.element].roles <= allowed_roles
        )

    return "\n".join(block.text for block in filter(is_article_content, page.blocks))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Auto-label pages that have an ``article`` element, using its text minus the blocks marked as non-content."""

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, text="html"):
            texts = pa.array(
                map(_extract_text_by_markup, block["html"].to_pylist()), pa.string()
            )
            yield from block.append_column("main_text", texts).to_batches()

    labelled_pages = pages.select(text_or_empty("html").alias("html")).mapInArrow(
        label_batches, "html string, main_text string"
    )
    return labelled_pages.filter(col("main_text") != "")


def _labels(blocks: Sequence[LeafBlock], main_text: str) -> list[bool]:
    """Label blocks by aligning them with the main text's lines, so a menu item repeating a heading is not mislabelled."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [False] * len(blocks)
    matcher = SequenceMatcher(
        a=[block.text for block in blocks], b=lines, autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def _build_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, text="html"):
        pages = zip(
            map(parse_page, block["html"].to_pylist()), block["main_text"].to_pylist()
        )
        rows = [
            dict(observe(page)._asdict(), labels=_labels(page.blocks, text))
            for page, text in pages
        ]
        if rows := [row for row in rows if row["labels"]]:
            yield pa.RecordBatch.from_pylist(rows)


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, penalty: float = 1.0
) -> ChainModel:
    """Fit the model on a sample of at most ``max_pages`` labelled pages, collecting their features to the driver.

    A null ``main_text`` means the page has no main text. Raises ``InsufficientDataError`` if no page has visible text.
    """
    if penalty <= 0:
        raise InvalidRequestError(f"the penalty must be positive, not {penalty}")
    pages = labelled_pages.select(
        *(text_or_empty(name).alias(name) for name in ("html", "main_text"))
    )
    examples = (
        sample_pages(pages, max_pages)
        .mapInArrow(_build_training_examples, _EXAMPLE_SCHEMA)
        .collect()
    )
    if not examples:
        raise InsufficientDataError("no labelled page has any text to learn from")
    observations = [Observations(row.features, row.edges) for row in examples]
    return fit_chain_model(observations, [row.labels for row in examples], penalty)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url``, ``text`` and ``n_chars`` per input row.

    ``text`` contains the blocks classified as article content, in page order and one per line. Ties exclude the block.
    It is empty if the HTML is null, empty or has no article. Pages are parsed in full, however long, deeply nested or
    malformed. Rows are processed independently, so duplicate rows and null ids or URLs are allowed. Other columns are
    ignored, and empty input gives empty output.
    """

    def extract_text(html: str) -> str:
        page = parse_page(html)
        return "\n".join(
            block.text for block in compress(page.blocks, model.viterbi(observe(page)))
        )

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            texts = pa.array(map(extract_text, block["text"].to_pylist()), pa.string())
            yield from block.drop_columns("text").append_column(
                "text", texts
            ).to_batches()

    input_df = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    return input_df.mapInArrow(extract_batches, input_df.schema).withColumn(
        "n_chars", length("text").cast("long")
    )
