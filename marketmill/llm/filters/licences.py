"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Each text is split into sentences. Sentences with a legal keyword are normalised and mapped to the ids of known licence
sentences, and the id sequence is matched against ordered rules. No shuffle is required.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from marketmill.llm.core.expressions import bind_once
from marketmill.llm.core.words import text_or_empty
from marketmill.llm.filters.licence_rules import (
    FALLBACK_RULE,
    LICENCE_FAMILIES,
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from marketmill.operators.frames import with_columns_no_pushdown

UNKNOWN = "UNKNOWN"

# A sentence ends at terminal punctuation (except in "v." or "ver."), or at a line that is blank or only comment markers.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.)\s|\n[ \t\r#*/;%-]*+\n"

_NORMALISATIONS = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?<!\d)[.+]|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.+]+", " "),
)

# A sentence that matches this but no known pattern is reported as UNKNOWN, and breaks any sequence that it interrupts.
_LICENSING_PATTERN = r"\blicens(?:e|es|ed|ing)\b|\bredistribut"


def _normalised(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATIONS:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _extract_legal_sentences(text: Column, legal_keywords: Sequence[str]) -> Column:
    """Return the normalised sentences that contain a legal keyword. Multi-word keywords may span line breaks."""
    keyword_pattern = "|".join(
        r"\W+".join(map(re.escape, keyword.split())) for keyword in legal_keywords
    )
    sentences = split(lower(text), _SENTENCE_END)
    return transform(
        F.filter(sentences, lambda sentence: sentence.rlike(keyword_pattern)),
        _normalised,
    )


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids of the matching patterns, ordered by position. An unpunctuated header can match several."""
    padded = concat(lit(" "), sentence, lit(" "))
    positions = array(
        *(
            regexp_instr(padded, lit(f" (?:{pattern}) "))
            for pattern in sentence_patterns.values()
        )
    )
    pattern_ids = split(lit(" ".join(sentence_patterns)), " ")
    candidates = zip_with(
        positions,
        pattern_ids,
        lambda position, pattern_id: struct(
            position.alias("place"), pattern_id.alias("name")
        ),
    )
    matched_ids = sort_array(F.filter(candidates, lambda item: item["place"] > 0))[
        "name"
    ]

    def default_to_unknown(ids: Column) -> Column:
        return when(
            (size(ids) == 0) & sentence.rlike(_LICENSING_PATTERN), array(lit(UNKNOWN))
        ).otherwise(ids)

    return bind_once(matched_ids, default_to_unknown)


def _build_rule_pattern(rule: LicenceRule) -> str:
    """Convert a rule to a regular expression over sentence ids that are each enclosed in angle brackets."""
    steps = []
    for step in rule.sentences.split():
        alternatives = "|".join(map(re.escape, step.removesuffix("?").split("|")))
        steps.append(f"(?:<(?:{alternatives})>){'?' * step.endswith('?')}")
    return "".join(steps)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the licence and family of each matching rule. Rules apply in order and consume the ids they match."""
    serialised_rules = "\n".join(
        f"{rule.licence}\t{rule.family}\t{_build_rule_pattern(rule)}" for rule in rules
    )
    rule_table = transform(
        split(lit(serialised_rules), "\n"), lambda line: split(line, "\t")
    )
    empty_matches = array().cast("array<struct<licence: string, family: string>>")

    def apply_rule(state: Column, rule: Column) -> Column:
        matches = array_append(
            state["found"], struct(rule[0].alias("licence"), rule[1].alias("family"))
        )
        next_state = struct(
            regexp_replace(state["left"], rule[2], lit("<>")).alias("left"),
            matches.alias("found"),
        )
        return when(regexp_like(state["left"], rule[2]), next_state).otherwise(state)

    id_sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    initial_state = struct(id_sequence.alias("left"), empty_matches.alias("found"))
    return when(
        size(sentence_ids) > 0,
        aggregate(rule_table, initial_state, apply_rule)["found"],
    ).otherwise(empty_matches)


def scan_licences(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    legal_keywords: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Detect licences, returning ``doc_id``, ``licences``, ``family``, ``sentence_ids`` and ``unknown_sentences`` per row.

    ``licences`` holds the distinct licence identifiers in alphabetical order, and ``family`` is the most restrictive of
    their families. If no licence matches, ``family`` is ``unknown`` when ``sentence_ids`` is non-empty and ``none``
    otherwise, including for null or empty text. ``unknown_sentences`` lists sentences that mention licensing but match
    no pattern and need manual review.

    Rows are processed independently, so duplicate rows and duplicate or null ids are allowed.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    df = documents.select("doc_id", text_or_empty().alias("text"))
    df = with_columns_no_pushdown(
        df, legal=_extract_legal_sentences(col("text"), legal_keywords)
    )
    df = with_columns_no_pushdown(
        df,
        ids=transform(
            "legal", lambda sentence: _match_sentence_ids(sentence, sentence_patterns)
        ),
    )
    sentence_ids = flatten("ids")
    df = with_columns_no_pushdown(
        df,
        granted=_match_rules(sentence_ids, rules),
        reserved=_match_rules(sentence_ids, [FALLBACK_RULE]),
    )

    matches = when(size("granted") > 0, col("granted")).otherwise(col("reserved"))
    strictest_family = get(
        array_intersect(lit(list(reversed(LICENCE_FAMILIES))), matches["family"]), 0
    )
    return df.select(
        "doc_id",
        sort_array(array_distinct(matches["licence"])).alias("licences"),
        coalesce(
            strictest_family, when(size(sentence_ids) > 0, "unknown").otherwise("none")
        ).alias("family"),
        sentence_ids.alias("sentence_ids"),
        F.filter(
            "legal", lambda _, index: array_contains(get("ids", index), UNKNOWN)
        ).alias("unknown_sentences"),
    )
