"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import get_data_dir

# Generate the same examples on every run, with no time limit.
hypothesis_settings = settings(
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  leading,   inner\tand trailing \n\n",
    "no\N{NO-BREAK SPACE} break \N{IDEOGRAPHIC SPACE} wide\x1c \x85 spaces",
    "ÉCOLE e\N{COMBINING ACUTE ACCENT}cole ΟΔΟΣ 商店 \N{ROCKET} nul\x00byte",
    "it's 12,345.6 <|endoftext|> <|ENDOFTEXT|>x<|startoftext|>y <s> </s> <unk> <0x41>",
    "again " * 40,
    "x" * 3000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block row shard words lines identity document host count kept n_words n_tokens ids score component_id group "
    "length start piece legal point node root digest vector"
).split()


def random_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random alphabetic words, skewed towards the start of the vocabulary."""
    rng = random.Random(str(seed))
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(chr(ord("a") + int(digit)) for digit in str(word_id))
        for word_id in word_ids
    )


def apply_random_edits(text: str, seed: object, edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def random_noisy_texts(count: int) -> list[str]:
    """Generate short texts that randomly mix words, symbols and assorted whitespace."""
    rng = random.Random(0)
    parts = [
        "the",
        "Cat",
        "'s",
        "é",
        "7",
        ".",
        "<|endoftext|>",
        "商",
        "\N{COMBINING TILDE}",
        " " * 5,
        " " * 17,
    ]
    parts += list(
        "     \t\n\r\x1f\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{LOWER ONE EIGHTH BLOCK}"
    )
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(count)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding a source column and the CLASHING_COLUMNS."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array(
            ["site"] * len(rows) if sources is None else sources, pa.string()
        ),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)).coalesce(3))


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Assign random ids to the texts and EDGE_CASE_TEXTS, then repeat the first text with the same id and a null id."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = random.Random(0).sample(range(-5, 2 * len(texts)), len(texts))
    return [*zip(ids, texts), (ids[0], texts[0]), (None, texts[0])]


def load_realistic_rows(table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in the smallest realistic dataset (sf0.001) as row tuples."""
    table = pq.read_table(f"{get_data_dir('sf0.001')}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
