"""Tests for passage deduplication against a brute-force index of all word windows."""

import numpy as np
import pytest

from marketmill.llm.dedup import passages
from marketmill.llm.dedup.passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_text,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows, collect_by_key


def _make_corpus() -> list[tuple]:
    original = random_text("original", 300)
    notice = random_text("notice", 40)
    long_text = random_text("long", 20_000)
    return with_edge_case_rows(
        [
            *(apply_random_edits(original, seed, edits=seed % 5) for seed in range(30)),
            *(
                f"{random_text(seed, 30)}\n{notice}\t{random_text(-seed, seed)}"
                for seed in range(30)
            ),
            *(random_text(seed, 200, vocabulary=3) for seed in range(10)),
            *(" ".join(notice.split()[:n_words]) for n_words in (12, 13, 14)),
            *[
                long_text,
                apply_random_edits(long_text, 0, edits=3),
                "again " * 900,
                " ".join([random_text("own", 20)] * 2),
            ],
            *[" ".join(["y" * 30_000] * 14)] * 2,
        ]
    )


def _assert_equals_brute_force(spark, window: int) -> None:
    rows = _make_corpus()
    actual = find_repeated_passages(make_documents_df(spark, rows), window).collect()
    word_counts = [len(brute_force.words(text)) for _, text in rows]
    remaining_words = brute_force.words_after_passage_dedup(rows, window)
    expected = [
        (doc_id, n_words, n_words - len(words), words)
        for (doc_id, _), n_words, words in zip(rows, word_counts, remaining_words)
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, brute_force.words(row.text))
            for row in actual
        ],
        expected,
    )
    assert all(
        sum(span.length for span in row.removed_spans) == row.n_removed
        for row in actual
    )


@pytest.mark.parametrize("window", [1, 13])
def test_removes_only_windows_seen_in_earlier_documents(spark, window):
    _assert_equals_brute_force(spark, window)


def test_hash_collisions_and_small_automata_do_not_affect_results(spark, monkeypatch):
    original_window_hashes = passages.window_hashes
    monkeypatch.setattr(
        passages,
        "window_hashes",
        lambda hashes, width: original_window_hashes(hashes, width) % np.uint64(20_000),
    )
    monkeypatch.setattr(passages, "_WORDS_PER_AUTOMATON", 500)
    _assert_equals_brute_force(spark, window=5)


def test_dedup_preserves_line_breaks_and_columns(spark):
    texts = [
        "a b c",
        "x y\na  b\tc z",
        " x a b c\n\ny ",
        "a b c  w a b c",
        " a b c ",
        "xa b c",
        "",
    ]
    df = make_documents_df(spark, enumerate(texts))
    deduplicated_df = remove_repeated_passages(df, window=3)
    assert deduplicated_df.dtypes == df.dtypes
    expected = {0: "a b c", 1: "x y\nz", 2: " x\n\ny ", 3: "w", 5: "xa b c", 6: ""}
    assert collect_by_key(deduplicated_df, "doc_id", "text", "n_words") == {
        doc_id: (text, "extra") for doc_id, text in expected.items()
    }
