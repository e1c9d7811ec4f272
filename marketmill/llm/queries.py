"""Ready-made ``(spark, data_dir)`` queries over a folder with ``documents.parquet`` and ``embeddings.parquet``.

Those that tokenize find their vocabulary in the folder that the environment variable TOKENIZER_DIR names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from marketmill.llm.core.words import words_of
from marketmill.llm.dedup.embeddings import find_similar_vectors
from marketmill.llm.dedup.jaccard import find_near_duplicates
from marketmill.llm.dedup.passages import find_repeated_passages
from marketmill.llm.dedup.sketches import SimilarityConfig
from marketmill.llm.filters.licences import scan_licences
from marketmill.llm.filters.quality import evaluate_documents
from marketmill.llm.scoring.katz import train_and_score
from marketmill.llm.tokens.chunks import get_tokenizer_path
from marketmill.llm.tokens.counts import count_tokens
from marketmill.llm.tokens.packing import pack_documents
from marketmill.llm.tokens.sentence_pieces import encode_documents
from marketmill.sources.parquet import read_parquet, table_path

SEQUENCE_LENGTH = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read_documents(spark, data_dir))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack the documents' byte-level BPE tokens into sequences of ``SEQUENCE_LENGTH``, with a checksum per piece."""
    pieces = pack_documents(
        documents, get_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_LENGTH, end_id=0
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packed_pieces(read_documents(spark, data_dir)).drop("token_ids")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and connected component within its label, at a cosine similarity threshold of 0.98."""
    return find_similar_vectors(
        read_parquet(spark, table_path(data_dir, "embeddings")), threshold=0.98
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word windows against earlier documents, returning removed spans and a digest of the remaining words."""
    deduplicated_df = find_repeated_passages(read_documents(spark, data_dir), window=13)
    digest = sha2(array_join(words_of(col("text")), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "removed_spans"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than ``SEQUENCE_LENGTH`` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on about 6/7 of the corpus. Null ids are never held out."""
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model, scores = train_and_score(
        read_documents(spark, data_dir), training=~held_out, order=3
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids, whether they match the reference library, and whether they decode to the text."""
    encoded_df = encode_documents(
        read_documents(spark, data_dir), get_tokenizer_path("piece_bpe_32k.model")
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, its per-source boilerplate lines, and whether it passes the quality filter."""
    return evaluate_documents(read_documents(spark, data_dir), host="source")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    ).components
