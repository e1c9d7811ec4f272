"""Tests for the predefined queries and the corpus pipeline on realistic and empty tables."""

import hashlib
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketmill.llm import queries
from marketmill.llm.filters.quality import STATISTIC_COLUMNS
from marketmill.llm.tokens.chunks import get_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    load_realistic_rows,
    random_text,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows, get_data_dir, rows_of


@pytest.fixture(scope="module")
def rows():
    return load_realistic_rows("documents", "doc_id", "text")


@pytest.fixture
def run(spark):
    return lambda query, *columns: rows_of(
        query(spark, get_data_dir("sf0.001")).select("doc_id", *columns)
    )


def test_substring_dedup(run, rows):
    digests = [
        hashlib.sha256(" ".join(words).encode()).hexdigest()
        for words in brute_force.words_after_passage_dedup(rows, 13)
    ]
    assert_same_rows(
        run(queries.substring_dedup, "kept_sha256"),
        [(row[0], digest) for row, digest in zip(rows, digests)],
    )


def test_jaccard_components(run, rows):
    expected = brute_force.jaccard_components(rows, 3, 0.9)
    assert_same_rows(
        run(queries.jaccard_components, "n_shingles", "component_id"), expected
    )


def test_quality_verdicts(run, rows):
    expected = [(doc_id, *brute_force.text_statistics(text)) for doc_id, text in rows]
    assert_same_rows(
        run(queries.quality_verdicts, *STATISTIC_COLUMNS, "base_failed"), expected
    )


def test_token_counts(run, rows):
    encode = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json")).encode
    expected = [
        (doc_id, len(encode(text)), len(encode(text)) > 2048) for doc_id, text in rows
    ]
    assert_same_rows(run(queries.token_counts, "n_tokens", "over_limit"), expected)


def test_language_model_scores(run, rows):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    model = brute_force.ReferenceKatzModel(
        (text for doc_id, text in rows if not held_out[doc_id]), order=3
    )
    expected = [
        (doc_id, held_out[doc_id], model.following[()].total(), *model.scores(text))
        for doc_id, text in rows
    ]
    columns = ("held_out", "train_tokens", "n_tokens", "n_known", "base_score", "score")
    assert_same_rows(run(queries.language_model_scores, *columns), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.licence_scan,
        queries.best_fit_packing,
        queries.embedding_near_duplicates,
        queries.substring_dedup,
        queries.token_counts,
        queries.language_model_scores,
        queries.sentencepiece_round_trip,
        queries.quality_verdicts,
        queries.jaccard_components,
        corpus_pipeline.run,
    ],
)
def test_empty_table_returns_empty_result(spark, tmp_path, query):
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_table(f"{get_data_dir('sf0.001')}/{name}")[:0], tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        ("quality_rules", 4),
        ("near_duplicates", 15),
        ("repeated_passages", 16),
        ("packing", 16),
    ],
)
def test_stages_handle_edge_case_long_and_duplicate_rows(spark, stage, n_rows):
    input_rows = with_edge_case_rows([random_text(0, 100), random_text(1, 100_000)])
    docs_df = make_documents_df(spark, input_rows, [None] * len(input_rows)).selectExpr(
        "*", "string(NULL) AS `a.b c`", "0L AS n_chars"
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, "unused")
    if stage == "packing":
        assert result_df.filter("piece = 0").count() == n_rows
    else:
        assert result_df.dtypes == docs_df.dtypes and result_df.count() == n_rows


def test_pipeline_applies_every_stage(spark, tmp_path, event_log):
    clean_texts = {doc_id: random_text(doc_id, 300) for doc_id in range(8)}
    shared_passage = random_text("quoted", 60)
    input_rows = [
        *(
            (doc_id, f"{text}\nall about this site")
            for doc_id, text in clean_texts.items()
        ),
        *[
            (10, "too short"),
            (11, None),
            (12, "again " * 99),
            (13, clean_texts[1]),
            (14, apply_random_edits(clean_texts[2], 0, edits=2)),
        ],
        *(
            (doc_id, f"{random_text(doc_id, 2000)}\n{shared_passage}")
            for doc_id in (20, 21)
        ),
    ]
    make_documents_df(spark, input_rows).write.parquet(f"{tmp_path}/documents.parquet")
    with event_log.watch() as metrics:
        pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert not metrics.unscalable_operators()

    token_ids_by_doc = {}
    for piece in sorted(pieces):
        assert piece.ids_crc32 == zlib.crc32(piece.token_ids)
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            struct.unpack(f"<{piece.length}I", piece.token_ids)
        )
    expected = clean_texts | {
        20: f"{random_text(20, 2000)}\n{shared_passage}",
        21: random_text(21, 2000),
    }
    encode = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).encode
    assert token_ids_by_doc == {
        doc_id: [*encode(text).ids, 0] for doc_id, text in expected.items()
    }
