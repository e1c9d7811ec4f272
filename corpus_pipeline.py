"""Build packed training sequences from raw documents: quality filter, near-dedup, passage dedup and packing.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input schema, including any extra columns.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketmill.llm.core.storage import materialize
from marketmill.llm.dedup.jaccard import remove_near_duplicates
from marketmill.llm.dedup.passages import remove_repeated_passages
from marketmill.llm.dedup.sketches import SimilarityConfig
from marketmill.llm.filters.quality import filter_documents
from marketmill.llm.queries import packed_pieces, read_documents


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or mostly boilerplate.

    Null or empty text counts as short. Null sources form one group. Duplicate rows are counted once and are kept or
    dropped together.
    """
    return _refresh_char_count(filter_documents(docs, host="source"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Rows with no words or a null id are not clustered and are always kept.
    """
    return remove_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that appear in an earlier document, and drop documents that become empty.

    Documents are ordered by id, so rows with equal or null ids are not deduplicated against each other. Texts that
    were already empty are kept.
    """
    return _refresh_char_count(remove_repeated_passages(docs, window=13))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token ids, a position in a training sequence.

    Every row is packed, including duplicates. Null or empty text produces only the end token.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
