"""Train a Katz backoff language model on a corpus and score documents with it.

The model is not pruned: it stores every training n-gram, so its tables grow with the corpus and are never
broadcast. A token's probability is that of its longest observed n-gram, multiplied by the backoff weights of the
longer contexts. Probability mass freed by discounting unigrams is assigned to a single out-of-vocabulary token.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, count, inline, lit

from marketmill.errors import InvalidRequestError, UnreadableInputError
from marketmill.llm.core import cells, codec
from marketmill.llm.core.blocks import BLOCK_BYTES, Layout, cogroup_apply
from marketmill.llm.core.memory import reusing_memory
from marketmill.llm.core.storage import (
    BucketSpec,
    Workspace,
    read_bucketed,
    materialize,
)
from marketmill.llm.scoring import levels, vocabulary
from marketmill.llm.scoring.levels import Level, LevelTable
from marketmill.session import default_settings
from marketmill.sources.files import Folder
from marketmill.sources.scratch import new_scratch_path

_METADATA_FILE = "model.json"

# Returns a block's unscored tokens as a column of document indices followed by the n-gram columns.
_PendingTokensFn = Callable[[pa.Table], list[np.ndarray]]


def _materialize_tokens(
    documents: DataFrame,
    training: Column,
    layout: Layout,
    exchange: cells.Exchange,
    workspace: Workspace,
) -> DataFrame:
    """Tokenize and store the documents, capping Arrow batches at one block to keep JVM and Python buffers small."""
    with default_settings(
        documents.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)},
    ):
        return workspace.store(
            vocabulary.tokenize_documents(
                documents, training, layout.block_bytes, exchange
            ),
            layout.by_block,
        )


def _score_with_backoff(
    blocks: DataFrame,
    get_pending: _PendingTokensFn,
    tables: Sequence[LevelTable],
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Score pending tokens at the highest order, recursively backing off to lower orders for unseen n-grams."""
    if not tables:
        return blocks
    level = tables[-1].level

    @reusing_memory
    def update_scores(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_indices, *ngrams = get_pending(block)
        seen, log_values = level.read_answers(ngrams, responses)
        scores = block["score"][0].values.to_numpy()
        unseen = np.flatnonzero(~seen)
        block = block.drop_columns(["score", "packed"])
        block = block.append_column(
            "score", [[scores + np.bincount(doc_indices, log_values, len(scores))]]
        )
        return block.append_column(
            "packed",
            [[codec.pack(*(column[unseen] for column in (doc_indices, *ngrams[1:])))]],
        )

    responses = tables[-1].look_up(
        blocks.select("block", "n_tokens", "packed"),
        "block",
        lambda row: get_pending(row)[1:],
    )
    scored_blocks = store(
        cogroup_apply(
            blocks, responses, "block", update_scores, vocabulary.ENCODED_SCHEMA
        )
    )
    return _score_with_backoff(scored_blocks, codec.unpack_row, tables[:-1], store)


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model, trained on ``n_tokens`` tokens of which ``n_distinct`` are distinct."""

    words: DataFrame
    tables: Sequence[LevelTable]
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        path: str | None = None,
        order: int = 3,
        cutoff: int = 5,
    ) -> "KatzModel":
        """Train on all rows and write the model to a new ``path``, by default in the shared scratch directory.

        Counts up to ``cutoff`` are discounted. A null or empty text yields only the end token, and rows are not
        deduplicated. A model trained on empty input contains only the unknown token and scores every text as 0.
        """
        with Workspace(documents.sparkSession) as workspace:
            return _train_model(
                documents,
                lit(True),
                Layout.of(documents),
                path,
                order,
                cutoff,
                workspace,
            )[0]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a trained model. Raises ``UnreadableInputError`` if it is missing or its training did not finish."""
        if not (metadata := Folder(spark, path).read_note(_METADATA_FILE)):
            raise UnreadableInputError(f"there is no finished language model at {path}")
        buckets = BucketSpec("shard", metadata["buckets"])
        tables = [
            LevelTable(
                Level(**level),
                read_bucketed(
                    spark,
                    f"{path}/order-{level['order']}",
                    levels.LEVEL_SCHEMA,
                    buckets,
                ),
            )
            for level in metadata["levels"]
        ]
        vocabulary_df = read_bucketed(
            spark, f"{path}/vocabulary", vocabulary.VOCABULARY_SCHEMA, buckets
        )
        return cls(vocabulary_df, tables, metadata["n_tokens"], metadata["n_distinct"])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the full text including the end token, and is always finite.
        ``unigram_score`` is the same measure under an add-one smoothed unigram baseline. ``n_known`` counts the tokens
        seen in training. A null or empty text yields only the end token. Rows are scored independently, so ids may be
        null or duplicated. Texts are never truncated, other columns are ignored, and empty input gives empty output.
        """
        spark = documents.sparkSession
        layout = Layout.of(documents)
        num_shards = self.tables[0].level.shards
        exchange = cells.Exchange(
            num_shards, copies=math.ceil(layout.shards / (2 * num_shards))
        )
        with Workspace(spark) as workspace:
            with Workspace(spark) as temp_workspace:
                blocks = _materialize_tokens(
                    documents, lit(False), layout, exchange, temp_workspace
                )
                corpus = workspace.store(
                    vocabulary.encode_blocks(blocks, self.words, exchange),
                    layout.by_block,
                )
            return _score_corpus(
                self,
                corpus,
                exchange.copies,
                partial(workspace.store, buckets=layout.by_block),
            )


def _train_model(
    documents: DataFrame,
    training: Column,
    layout: Layout,
    path: str | None,
    order: int,
    cutoff: int,
    workspace: Workspace,
) -> tuple[KatzModel, DataFrame]:
    """Train on the ``training`` rows and return the model along with all rows encoded as blocks of token ids."""
    if order < 1 or cutoff < 0:
        raise InvalidRequestError(
            f"the order must be positive and the cutoff not negative, not {order} and {cutoff}"
        )
    spark = documents.sparkSession
    folder = Folder(spark, path or new_scratch_path(spark, "language-model"))
    if folder.exists():
        raise InvalidRequestError(f"there is something at {folder.path} already")
    exchange = cells.Exchange(layout.shards)
    with Workspace(spark) as temp_workspace:
        blocks = _materialize_tokens(
            documents, training, layout, exchange, temp_workspace
        )
        vocabulary_df = materialize(
            vocabulary.build_vocabulary(blocks, exchange),
            layout.by_shard,
            f"{folder.path}/vocabulary",
        )
        corpus = workspace.store(
            vocabulary.encode_blocks(blocks, vocabulary_df, exchange), layout.by_block
        )
    n_tokens, n_distinct = vocabulary_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    paths = [f"{folder.path}/order-{n}" for n in range(1, order + 1)]
    tables = levels.train_levels(
        corpus, vocabulary_df, n_tokens, cutoff + 1, layout, paths
    )
    sizes = {"n_tokens": n_tokens, "n_distinct": n_distinct, "buckets": layout.buckets}
    folder.write_note(
        _METADATA_FILE, {**sizes, "levels": [asdict(table.level) for table in tables]}
    )
    return KatzModel(vocabulary_df, tables, n_tokens, n_distinct), corpus


def _score_corpus(
    model: KatzModel,
    corpus: DataFrame,
    num_replicas: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    tables = [table._replace(copies=num_replicas) for table in model.tables]
    scored_blocks = _score_with_backoff(
        corpus, partial(vocabulary.grams_of, order=len(tables)), tables, store
    )
    scores_df = scored_blocks.select(
        inline(arrays_zip("doc_id", "n_tokens", "n_known", "log_counts", "score"))
    )
    baseline = col("log_counts") - col("n_tokens") * math.log10(
        model.n_tokens + model.n_distinct + 1
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return materialize(
        scores_df.select(
            "doc_id",
            "n_tokens",
            "n_known",
            baseline.alias("unigram_score"),
            "score",
            perplexity,
        )
    )


def train_and_score(
    documents: DataFrame,
    training: Column,
    path: str | None = None,
    order: int = 3,
    cutoff: int = 5,
) -> tuple[KatzModel, DataFrame]:
    """Train a ``KatzModel`` on the rows where ``training`` is true and score all rows, tokenizing only once."""
    layout = Layout.of(documents)
    with Workspace(documents.sparkSession) as workspace:
        model, corpus = _train_model(
            documents, training, layout, path, order, cutoff, workspace
        )
        return model, _score_corpus(
            model, corpus, 1, partial(workspace.store, buckets=layout.by_block)
        )
