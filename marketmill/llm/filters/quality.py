"""Quality filtering based on text statistics and on boilerplate lines repeated across a host's documents.

Only built-in Spark functions are used. Texts are reduced to compact profiles with one hash per line, and the
aggregations and joins run on those profiles.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketmill.llm.core.blocks import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from marketmill.llm.core.expressions import bind_once
from marketmill.llm.core.storage import Workspace, materialize
from marketmill.llm.core.words import text_or_empty, words_of
from marketmill.operators.frames import with_columns_no_pushdown
from marketmill.operators.skew import select_keys_to_salt, salted_join

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL = "[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated n-grams. A line is boilerplate if it appears in more than ``max_line_documents`` or more than
    ``max_line_percent`` of a host's documents. Up to ``tolerated_line_documents`` may always share a line, however small
    the host. A document is also dropped if less than ``min_remaining_percent`` of its words are outside boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tolerated_line_documents: int = 5
    max_line_documents: int = 1000
    max_line_percent: float = 1
    min_remaining_percent: int = 50


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: key(item).isin(
                *(key(get(sorted_items, index + offset)) for offset in (-1, 1))
            ),
        )

    return bind_once(sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by comparing words."""

    def pack_hash_and_start(start: Column) -> Column:
        window_hash = F.hash(
            *(get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )
        return shiftleft(window_hash.cast("long"), 32).bitwiseOR(start)

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " ").alias("words"),
            start.alias("at"),
        )

    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    candidates = _filter_duplicate_keys(
        transform(starts, pack_hash_and_start), lambda item: shiftright(item, 32)
    )
    repeated_ngrams = _filter_duplicate_keys(
        transform(candidates, resolve_ngram), lambda item: item["words"]
    )
    covered_positions = flatten(
        transform(
            repeated_ngrams,
            lambda item: sequence(item["at"], item["at"] + _REPEAT_WINDOW - 1),
        )
    )
    return when(
        size(words) > _REPEAT_WINDOW, size(array_distinct(covered_positions))
    ).otherwise(0)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
    )
    return bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _line_hash(host: Column, words: Column) -> Column:
    """Hash a line together with its host, normalising case, whitespace and numbers. Return null for a blank line."""
    normalised = regexp_replace(lower(array_join(words, " ")), "[0-9]+", "0")
    return when(size(words) > 0, xxhash64(host, normalised))


def _with_document_key(
    documents: DataFrame, host: Column | str, *extra_columns: Column
) -> DataFrame:
    """Select the documents with an ``identity`` join key. Rows with the same id, host and text share a key."""
    host_hash = xxhash64(host)
    document_key = concat_ws(":", "doc_id", xxhash64(host_hash, text_or_empty()))
    base_columns = (
        document_key.alias("identity"),
        host_hash.alias("host"),
        text_or_empty().alias("text"),
    )
    return documents.select("doc_id", *base_columns, *extra_columns)


def _profile_documents(documents: DataFrame, host: Column | str) -> DataFrame:
    """Compute the row count, statistics, and per-line hashes and word counts of each distinct document."""
    text, words = col("text"), col("words")
    tokenized_df = with_columns_no_pushdown(
        _with_document_key(documents, host),
        line_words=transform(split(text, "\n"), words_of),
    )
    statistics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(words),
    }
    profiles = with_columns_no_pushdown(
        tokenized_df, words=flatten("line_words")
    ).select(
        "identity",
        "doc_id",
        "host",
        *(statistics[name].cast("long").alias(name) for name in STATISTIC_COLUMNS),
        transform("line_words", lambda line: _line_hash(col("host"), line)).alias(
            "lines"
        ),
        transform("line_words", lambda line: size(line)).alias("line_sizes"),
    )
    return profiles.groupBy(profiles.columns).count()


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line hashes that exceed the boilerplate thresholds, with their document counts."""
    host_counts = profiles.groupBy("host").agg(count("*").alias("host_documents"))
    lines = profiles.select(
        "host", explode(array_distinct("lines")).alias("line")
    ).dropna()
    shared_lines = (
        lines.groupBy("host", "line")
        .count()
        .filter(col("count") > rules.tolerated_line_documents)
    )
    joined_df = salted_join(
        shared_lines,
        host_counts,
        "host",
        "inner",
        select_keys_to_salt(host_counts, "host", "host_documents"),
    )
    exceeds_max_count = col("count") > rules.max_line_documents
    exceeds_max_percent = 100 * col("count") > rules.max_line_percent * col(
        "host_documents"
    )
    return joined_df.filter(exceeds_max_count | exceeds_max_percent).select(
        "line", "count"
    )


def _apply_quality_rules(
    documents: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    """Apply the quality rules and materialize one result row per distinct document."""
    with Workspace(documents.sparkSession) as workspace:
        profiles = workspace.store(_profile_documents(documents, host))
        boilerplate = workspace.store(_find_boilerplate_lines(profiles, rules))
        lines = profiles.select(
            "identity", posexplode("lines").alias("number", "line")
        ).dropna()
        matched_lines = salted_join(
            lines,
            boilerplate,
            "line",
            "left_semi",
            select_keys_to_salt(boilerplate, "line"),
        )
        removals = matched_lines.groupBy("identity").agg(
            sort_array(collect_list("number")).alias("numbers")
        )

        removed_lines = coalesce("numbers", array().cast("array<int>"))
        n_words = col("n_words")
        n_remaining_words = aggregate(
            removed_lines, n_words, lambda acc, index: acc - get("line_sizes", index)
        )
        base_failed = (n_words < rules.min_words) | (
            100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        below_min_remaining = (
            100 * n_remaining_words < rules.min_remaining_percent * n_words
        )
        results = profiles.join(removals, "identity", "left").select(
            "identity",
            "count",
            "doc_id",
            *STATISTIC_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & ~below_min_remaining).alias("kept"),
            removed_lines.alias("removed_lines"),
            n_remaining_words.alias("n_remaining_words"),
        )
        return materialize(results)


def evaluate_documents(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each row against the quality rules.

    Returns ``doc_id``, the ``STATISTIC_COLUMNS``, ``base_failed``, ``kept``, ``removed_lines`` and ``n_remaining_words``.
    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in repeated trigrams. ``removed_lines`` holds the zero-based indices of boilerplate
    lines. A document is ``kept`` unless it fails the base checks or loses too many words to boilerplate removal.

    A null or empty text has no words and fails. Null hosts are treated as one host. Rows with the same id, host and
    text count as one document, and each row gets that document's result. A value exactly at a threshold passes.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    results = _apply_quality_rules(documents, host, rules)
    document_keys = _with_document_key(documents, host).select("identity")
    joined_df = salted_join(
        document_keys,
        results,
        "identity",
        "inner",
        select_keys_to_salt(results, "identity"),
    )
    return joined_df.drop("identity", "count")


def filter_documents(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns preserved and boilerplate lines removed.

    Duplicate rows are kept or dropped together, and passthrough columns may have any names.
    """
    results = _apply_quality_rules(documents, host, rules)
    passed_df = results.filter("kept").select("identity", "removed_lines")
    keyed_df = _with_document_key(documents, host, pack_passthrough_columns())
    joined_df = salted_join(
        keyed_df,
        passed_df,
        "identity",
        "inner",
        select_keys_to_salt(results, "identity"),
    )

    def remove_boilerplate(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    cleaned_text = when(
        size("removed_lines") > 0, bind_once(split("text", "\n"), remove_boilerplate)
    ).otherwise(col("text"))
    return joined_df.withColumn("text", cleaned_text).select(
        unpack_passthrough_columns(documents.columns)
    )
