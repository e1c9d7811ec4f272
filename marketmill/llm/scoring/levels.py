"""A single order of a Katz backoff model (Katz, 1987): a sharded table of n-gram counts and backoff weights.

N-grams are partitioned by context, so each shard can normalise its contexts locally. A context that would fill half
a shard is a hot key (``Level.crowded``): to avoid skew, its n-grams are spread over all shards, and its total and
weight are stored as metadata. This allows at most two hot contexts per shard, plus the start-of-text context.

N-grams are represented as lists of token id columns, with the predicted token last.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, flatten, get, inline, lit

from marketmill.llm.core import arrays, cells, codec
from marketmill.llm.core.blocks import Layout, cogroup_apply
from marketmill.llm.core.memory import reusing_memory
from marketmill.llm.core.storage import Workspace, materialize
from marketmill.llm.scoring.vocabulary import START, grams_of

# ``grams`` packs the sorted n-grams and their counts; ``contexts`` packs each context's denominator and log10 weight.
LEVEL_SCHEMA = "shard long, grams binary, contexts binary"

_COUNTS_SCHEMA = (
    "shard long, grams binary, count_of_counts array<long>, frequent array<long>"
)
_PARTIAL_SUMS_DDL = (
    "crowded array<struct<context: long, total: long, freed: double, covered: double>>"
)

NGrams = Sequence[np.ndarray]


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Return the Good-Turing discount ratios for counts 1, 2 and so on, given the number of n-grams with each count.

    The last count is the first one considered reliable and is not discounted. Neither is a count whose estimated
    ratio falls outside (0, 1), as happens in tiny or heavily duplicated corpora.
    """
    reliable_count = len(count_of_counts)
    singletons = count_of_counts[0]
    correction = reliable_count * count_of_counts[-1] / singletons if singletons else 1
    discounts = []
    for count, (n_current, n_next) in enumerate(
        zip(count_of_counts, count_of_counts[1:]), 1
    ):
        ratio = (
            ((count + 1) * n_next / (count * n_current) - correction) / (1 - correction)
            if n_current and correction < 1
            else 1
        )
        discounts.append(ratio if 0 < ratio < 1 else 1.0)
    return [*discounts, 1.0]


def _normalisers(
    totals: np.ndarray, freed_mass: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the denominator and log10 backoff weight that make each context's probabilities sum to one.

    ``freed_mass`` is the count that discounting removed from the context's ``totals``. ``lower_order_mass`` is the
    probability of its observed tokens at the next lower order. If nothing was freed, one pseudocount is reserved so
    that no token has zero probability.
    """
    denominators = totals + (freed_mass == 0)
    return denominators, np.log10(
        np.where(freed_mass == 0, 1, freed_mass) / denominators / (1 - lower_order_mass)
    )


def _hash_contexts(ngrams: NGrams) -> np.ndarray:
    return (
        arrays.hash_rows(*ngrams[:-1]).view(np.int64)
        if len(ngrams) > 1
        else np.zeros(len(ngrams[0]), np.int64)
    )


def _find_context_runs(sorted_ngrams: NGrams) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of n-grams that share a context."""
    return arrays.find_runs(np.zeros(len(sorted_ngrams[0]), bool), *sorted_ngrams[:-1])


@dataclass(frozen=True)
class Level:
    """Metadata that tasks need for one n-gram order. ``crowded`` holds the hot context hashes in ascending order."""

    order: int
    shards: int
    crowded: Sequence[int]
    discounts: Sequence[float] = ()
    crowded_denominators: Sequence[int] = ()
    crowded_weights: Sequence[float] = ()

    def find_crowded(self, context_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hot contexts and their indices in ``crowded``."""
        indices = pc.index_in(context_hashes, pa.array(self.crowded, pa.int64()))
        return (
            indices.is_valid().to_numpy(zero_copy_only=False),
            indices.drop_null().to_numpy(),
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Apply the discount ratios to raw n-gram counts."""
        return (
            counts
            * np.array(self.discounts)[np.minimum(counts, len(self.discounts)) - 1]
        )

    def distinct(self, ngrams: NGrams) -> tuple[list[np.ndarray], np.ndarray]:
        """Deduplicate n-grams, returning their shard and id columns in cell order, and the inverse indices."""
        hashes = _hash_contexts(ngrams)
        is_hot, _ = self.find_crowded(hashes)
        hashes[is_hot] = arrays.hash_rows(hashes[is_hot], ngrams[-1][is_hot]).view(
            np.int64
        )
        columns = [arrays.hash_to_bucket(hashes.view(np.uint64), self.shards), *ngrams]
        unique_indices, inverse = arrays.unique_rows(*columns)
        return [column[unique_indices] for column in columns], inverse

    def read_answers(
        self, ngrams: NGrams, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of seen n-grams and each one's log10 probability, or its log10 backoff weight if unseen."""
        if not len(responses):
            return np.zeros(0, bool), np.zeros(0)
        _, inverse = self.distinct(ngrams)
        seen, log_values = cells.read_responses(responses)
        return seen[inverse], log_values[inverse]


def _unpack_shard_columns(shard: pa.Table) -> list[np.ndarray]:
    """Return a shard's n-gram columns followed by their counts."""
    deltas, *other_columns = codec.unpack_row(shard, "grams")
    return [arrays.downcast(np.cumsum(deltas)), *other_columns]


@reusing_memory
def _lookup_ngrams(
    level: Level, exchange: cells.Exchange, shard: pa.Table, questions: pa.Table
) -> pa.Table:
    """Answer lookups by merging the stored and requested n-grams and computing each distinct n-gram's value once."""
    requests = cells.read_requests(questions)
    ngrams, requests = requests.columns, requests._replace(columns=[])
    stored_counts = stored_denominators = stored_weights = np.zeros(0, np.int64)
    if len(shard):
        *stored_ngrams, stored_counts = _unpack_shard_columns(shard)
        ngrams = list(map(np.append, stored_ngrams, ngrams))
        stored_denominators, stored_weights = codec.unpack_row(shard, "contexts")
    unique_indices, inverse = arrays.unique_rows(*ngrams)
    ngrams = [column[unique_indices] for column in ngrams]
    stored_indices, requested_indices = np.split(inverse, [len(stored_counts)])

    starts, lengths = _find_context_runs(ngrams)
    contexts = arrays.parent_indices(lengths)
    stored_contexts = contexts[stored_indices][
        arrays.find_runs(contexts[stored_indices])[0]
    ]
    denominators = np.ones(len(starts))
    weights = np.zeros(len(starts))
    denominators[stored_contexts], weights[stored_contexts] = (
        stored_denominators,
        stored_weights,
    )
    is_hot, hot_indices = level.find_crowded(
        _hash_contexts([column[starts] for column in ngrams])
    )
    denominators[is_hot], weights[is_hot] = np.array(
        [level.crowded_denominators, level.crowded_weights]
    )[:, hot_indices]

    seen = np.zeros(len(contexts), bool)
    log_values = weights[contexts]
    seen[stored_indices], log_values[stored_indices] = True, np.log10(
        level.discounted(stored_counts) / denominators[contexts[stored_indices]]
    )
    return exchange.answer(
        requests, seen[requested_indices], log_values[requested_indices]
    )


class LevelTable(NamedTuple):
    """One n-gram order and its rows, bucketed by shard. ``copies`` is the replication factor used for lookups."""

    level: Level
    rows: DataFrame
    copies: int = 1

    def look_up(
        self, query_df: DataFrame, key: str, get_ngrams: Callable[[pa.Table], NGrams]
    ) -> DataFrame:
        """Look up each ``query_df`` row's n-grams and return response cells for ``read_answers``, keyed by ``key``."""
        level = self.level
        exchange = cells.Exchange(self.level.shards, self.copies)

        @reusing_memory
        def build_requests(row: pa.Table) -> pa.Table:
            return exchange.ask(
                row[key][0].as_py(), *level.distinct(get_ngrams(row))[0]
            )

        requests = query_df.groupBy(key).applyInArrow(build_requests, cells.CELL_SCHEMA)
        return exchange.consult(
            self.rows, requests, partial(_lookup_ngrams, level, exchange)
        ).withColumnRenamed("block", key)


def _unigram_counts(vocabulary_df: DataFrame, level: Level) -> DataFrame:
    """Return cells of unigram counts, reusing the counts already in the vocabulary."""
    exchange = cells.Exchange(level.shards)

    def emit_counts(shard: pa.Table) -> pa.Table:
        unique_ngrams, inverse = level.distinct(
            [arrays.downcast(shard["id"].to_numpy())]
        )
        return exchange.ask(
            shard["shard"][0].as_py(),
            *unique_ngrams,
            shard["count"].to_numpy()[np.argsort(inverse)],
        )

    return (
        vocabulary_df.drop("token")
        .groupBy("shard")
        .applyInArrow(emit_counts, cells.CELL_SCHEMA)
    )


def _count_block_ngrams(corpus: DataFrame, level: Level) -> DataFrame:
    """Return cells of per-block n-gram counts over the training documents."""
    exchange = cells.Exchange(level.shards)

    @reusing_memory
    def count_block(block: pa.Table) -> pa.Table:
        doc_indices, *ngrams = grams_of(block, level.order)
        is_training = block["training"][0].values.to_numpy(zero_copy_only=False)[
            doc_indices
        ]
        unique_ngrams, inverse = level.distinct(
            [column[is_training] for column in ngrams]
        )
        return exchange.ask(
            block["block"][0].as_py(), *unique_ngrams, np.bincount(inverse)
        )

    blocks = corpus.select("block", "training", "n_tokens", "packed")
    return blocks.groupBy("block").applyInArrow(count_block, cells.CELL_SCHEMA)


def _aggregate_counts(
    partial_counts: DataFrame, num_shards: int, reliable_count: int, hot_threshold: int
) -> DataFrame:
    """Return each shard's n-gram counts, its count-of-counts, and the hashes of n-grams above ``hot_threshold``."""

    @reusing_memory
    def aggregate_shard(shard_cells: pa.Table) -> pa.Table:
        *ngrams, block_counts = cells.read_requests(shard_cells).columns
        unique_indices, inverse = arrays.unique_rows(*ngrams)
        ngrams, counts = [column[unique_indices] for column in ngrams], np.zeros(
            len(unique_indices), np.int64
        )
        np.add.at(counts, inverse, block_counts)
        return pa.table(
            {
                "shard": shard_cells["shard"][:1],
                "grams": [
                    codec.pack(np.diff(ngrams[0], prepend=0), *ngrams[1:], counts)
                ],
                "count_of_counts": [
                    np.bincount(
                        counts[counts <= reliable_count], minlength=reliable_count + 1
                    )[1:]
                ],
                "frequent": [
                    arrays.hash_rows(
                        *(column[counts > hot_threshold] for column in ngrams)
                    ).view(np.int64)
                ],
            }
        )

    return (
        cells.Exchange(num_shards)
        .delivered(partial_counts, "shard")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _COUNTS_SCHEMA)
    )


def _compute_backoff_weights(
    counts: DataFrame, level: Level, lower_table: LevelTable | None
) -> DataFrame:
    """Return ``LEVEL_SCHEMA`` rows, each extended with the shard's partial sums for the hot contexts."""
    lower_level = lower_table and lower_table.level

    @reusing_memory
    def compute_shard_weights(shard: pa.Table, responses: pa.Table | None) -> pa.Table:
        *ngrams, ngram_counts = _unpack_shard_columns(shard)
        lower_probs = np.zeros(len(ngram_counts))
        if lower_level:
            lower_probs = 10 ** lower_level.read_answers(ngrams[1:], responses)[1]
        starts, _ = _find_context_runs(ngrams)
        sums = [
            np.add.reduceat(column, starts)
            for column in (
                ngram_counts,
                ngram_counts - level.discounted(ngram_counts),
                lower_probs,
            )
        ]
        hashes = _hash_contexts([column[starts] for column in ngrams])
        is_hot, _ = level.find_crowded(hashes)
        fields = [column[is_hot] for column in (hashes, *sums)]
        partial_sums = pa.StructArray.from_arrays(
            fields, ["context", "total", "freed", "covered"]
        )
        shard = shard.append_column("contexts", [[codec.pack(*_normalisers(*sums))]])
        return shard.append_column(
            "crowded", arrays.to_list_array(partial_sums, [len(partial_sums)])
        )

    counts = counts.select("shard", "grams")
    schema = f"{LEVEL_SCHEMA}, {_PARTIAL_SUMS_DDL}"
    if not lower_table:
        return counts.groupBy("shard").applyInArrow(
            lambda shard: compute_shard_weights(shard, None), schema
        )
    responses = lower_table.look_up(
        counts, "shard", lambda shard: _unpack_shard_columns(shard)[1:-1]
    )
    return cogroup_apply(counts, responses, "shard", compute_shard_weights, schema)


def _with_hot_context_sums(level: Level, level_df: DataFrame) -> Level:
    sums_df = (
        level_df.select(inline("crowded"))
        .groupBy("context")
        .sum("total", "freed", "covered")
    )
    sums = {context: values for context, *values in sums_df.collect()}
    denominators, weights = _normalisers(
        *np.array([sums.get(context, (0, 0, 0)) for context in level.crowded]).T
    )
    return replace(
        level,
        crowded_denominators=denominators.astype(np.int64).tolist(),
        crowded_weights=weights.tolist(),
    )


def train_levels(
    corpus: DataFrame,
    vocabulary_df: DataFrame,
    n_tokens: int,
    reliable_count: int,
    layout: Layout,
    paths: Sequence[str],
) -> list[LevelTable]:
    """Count, discount and normalise each order from 1 upwards on ``encode_blocks`` output, writing each to its path."""
    tables = []
    hot_contexts = []
    num_shards = layout.shards
    buckets = layout.by_shard
    for order, path in enumerate(paths, 1):
        start_context = _hash_contexts([np.array([START])] * order).item()
        level = Level(order, num_shards, crowded=sorted({start_context, *hot_contexts}))
        with Workspace(corpus.sparkSession) as workspace:
            partial_counts = (
                _count_block_ngrams(corpus, level)
                if tables
                else _unigram_counts(vocabulary_df, level)
            )
            counts = workspace.store(
                _aggregate_counts(
                    partial_counts,
                    num_shards,
                    reliable_count,
                    n_tokens // (2 * num_shards),
                ),
                buckets,
            )
            count_of_counts_exprs = (
                coalesce(F.sum(get("count_of_counts", i)), lit(0))
                for i in range(reliable_count)
            )
            hot_contexts, *count_of_counts = counts.agg(
                flatten(collect_list("frequent")), *count_of_counts_exprs
            ).first()
            level = replace(level, discounts=good_turing_discounts(count_of_counts))
            level_df = materialize(
                _compute_backoff_weights(counts, level, tables[-1] if tables else None),
                buckets,
                path,
            )
        tables.append(
            LevelTable(
                _with_hot_context_sums(level, level_df), level_df.drop("crowded")
            )
        )
    return tables
