"""Tests for text statistics, boilerplate line removal and quality filtering."""

from marketmill.llm.filters.quality import (
    STATISTIC_COLUMNS,
    QualityRules,
    filter_documents,
    evaluate_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, random_text, with_edge_case_rows
from tests.support.compare import assert_same_rows, collect_by_key, rows_of


def test_statistics_match_brute_force_without_python_udfs(spark, event_log):
    texts = [
        random_text(0, 49),
        random_text(1, 50),
        random_text(2, 60_000, vocabulary=300),
        "a b\n\n \na b\na b \n\n#<a>&",
        "a a a a",
    ]
    half_repeated = random_text(3, 15, 10**9) + " x " + random_text(3, 15, 10**9)
    rows = with_edge_case_rows(
        [
            *texts,
            *(
                f"{half_repeated} {random_text(4, n_words, 10**9)}"
                for n_words in (28, 29)
            ),
        ]
    )
    with event_log.watch() as activity:
        actual = rows_of(
            evaluate_documents(make_documents_df(spark, rows)).select(
                "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept"
            )
        )
    expected = [(doc_id, *brute_force.text_statistics(text)) for doc_id, text in rows]
    assert_same_rows(actual, [(*row, not row[-1]) for row in expected])
    assert not [
        node
        for node in activity.operators
        if any(keyword in node["nodeName"] for keyword in ("Python", "Arrow"))
    ]


def test_line_frequency_counts_distinct_documents_per_host(spark):
    long_notice = random_text("notice", 60)
    corpus = [
        *(
            (i, f"{random_text(i, 60)}\n  Page {i} of\tTHE site", "busy")
            for i in range(5)
        ),
        (5, f"page 77 of the site\n\n{random_text(5, 60)}\npage 8 of the site", "busy"),
        *(
            (i, f"{random_text(i, 60)}\npage 1 of the site", "quiet")
            for i in (10, 10, 11, 12, 13, 14)
        ),
        *((20 + i, f"{long_notice}\n{random_text(i, 57 + i)}", None) for i in range(6)),
    ]
    df = make_documents_df(
        spark, [row[:2] for row in corpus], [row[2] for row in corpus]
    )
    evaluated_df = evaluate_documents(df).select(
        "doc_id", "removed_lines", "n_remaining_words", "kept"
    )
    assert sorted(rows_of(evaluated_df)) == [
        *((i, [1], 60, True) for i in range(5)),
        (5, [0, 3], 60, True),
        *((i, [], 65, True) for i in (10, 10, 11, 12, 13, 14)),
        *((20 + i, [0], 57 + i, i >= 3) for i in range(6)),
    ]

    filtered_df = filter_documents(df)
    assert filtered_df.dtypes == df.dtypes
    filtered_rows = rows_of(filtered_df.select("doc_id", "text", "kept"))
    assert len(filtered_rows) == len(corpus) - 3
    assert {
        (0, random_text(0, 60), "extra"),
        (5, f"\n{random_text(5, 60)}", "extra"),
        (*corpus[6][:2], "extra"),
    } < set(filtered_rows)


def test_line_is_removed_only_when_strictly_above_threshold(spark):
    df = make_documents_df(
        spark,
        (
            (n, "first\n" * (n < 10) + "second\n" * (n < 11) + random_text(n, 60))
            for n in range(20)
        ),
    )
    for rules in (
        QualityRules(max_line_percent=50),
        QualityRules(max_line_percent=100, max_line_documents=10),
    ):
        assert collect_by_key(
            evaluate_documents(df, rules=rules), "doc_id", "removed_lines"
        )[0] == [1]
