"""Tests for the sharded Katz back-off language model against the reference implementation."""

import pytest

from marketmill.errors import InvalidRequestError, UnreadableInputError
from marketmill.llm.core.blocks import Layout
from marketmill.llm.scoring.katz import KatzModel
from marketmill.llm.scoring.levels import good_turing_discounts
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, random_text, with_edge_case_rows
from tests.support.compare import assert_same_rows, collect_by_key, rows_of

# One bigram makes up a third of the words, so both one-word and two-word contexts have hot keys.
TRAINING_ROWS = with_edge_case_rows(
    [
        *(random_text(seed, 80, 3000) for seed in range(90)),
        *(random_text(-seed, 40).replace(" ", " of The ") for seed in range(60)),
    ]
)
SCORING_ROWS = [
    *TRAINING_ROWS[::4],
    *((1000 + n, random_text(f"new {n}", 10**n)) for n in range(5)),
    (2000, "of the unseen"),
]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_reloaded_model_scores_match_reference(spark, tmp_path, order):
    KatzModel.train(make_documents_df(spark, TRAINING_ROWS), f"{tmp_path}/model", order)
    model = KatzModel.load(spark, f"{tmp_path}/model")
    assert all(len(table.level.crowded) > 1 for table in model.tables[1:3])
    reference = brute_force.ReferenceKatzModel(
        (text for _, text in TRAINING_ROWS), order
    )
    scores_df = model.score(make_documents_df(spark, SCORING_ROWS)).drop("perplexity")
    assert_same_rows(
        rows_of(scores_df),
        [(doc_id, *reference.scores(text)) for doc_id, text in SCORING_ROWS],
    )


def test_corpus_much_larger_than_model_is_scored_with_replicated_shards(
    spark, monkeypatch
):
    monkeypatch.setattr("marketmill.llm.core.cells.FAN_OUT", 7)
    model = KatzModel.train(make_documents_df(spark, TRAINING_ROWS[:20]), order=2)
    monkeypatch.setattr("marketmill.llm.core.blocks.BLOCK_BYTES", 1000)
    df = make_documents_df(spark, SCORING_ROWS)
    assert Layout.of(df).shards > 2 * model.tables[0].level.shards
    reference = brute_force.ReferenceKatzModel(
        (text for _, text in TRAINING_ROWS[:20]), order=2
    )
    scores_df = model.score(df).drop("perplexity")
    assert_same_rows(
        rows_of(scores_df),
        [(doc_id, *reference.scores(text)) for doc_id, text in SCORING_ROWS],
    )


def test_reference_probabilities_sum_to_one_per_context():
    model = brute_force.ReferenceKatzModel((text for _, text in TRAINING_ROWS), order=3)
    tokens = [*model.following[()], brute_force.UNKNOWN]
    for context in [
        (brute_force.START,) * 2,
        ("of", "the"),
        ("again", "again"),
        ("b", "of"),
        ("never", "seen"),
    ]:
        probabilities = [model.probability(context, token) for token in tokens]
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(
            1, abs=1e-12
        )


def test_good_turing_reserved_mass_equals_singleton_count():
    count_of_counts = [1000, 300, 150, 90, 60, 42]
    discounts = good_turing_discounts(count_of_counts)
    reserved_mass = sum(
        count * n_ngrams * (1 - discount)
        for count, (n_ngrams, discount) in enumerate(zip(count_of_counts, discounts), 1)
    )
    assert reserved_mass == pytest.approx(1000)
    assert discounts[0] == pytest.approx((0.6 - 0.252) / 0.748) and discounts[-1] == 1
    assert (
        good_turing_discounts([0, 5, 0])
        == good_turing_discounts([3, 9, 1])
        == [1, 1, 1]
    )


def test_held_out_text_has_lower_perplexity_than_reversed_text(spark):
    def make_text(seed: int) -> str:
        return " ".join(
            random_text(phrase_seed, 5)
            for phrase_seed in random_text(seed, 20, vocabulary=60).split()
        )

    model = KatzModel.train(
        make_documents_df(spark, ((seed, make_text(seed)) for seed in range(100))),
        order=2,
    )
    scores_df = model.score(
        make_documents_df(
            spark, [(0, make_text(-1)), (1, " ".join(reversed(make_text(-1).split())))]
        )
    )
    scores = collect_by_key(scores_df, "doc_id", "perplexity", "score", "unigram_score")
    assert 10 * scores[0][0] < scores[1][0] and scores[0][1] > scores[0][2]


def test_existing_output_path_and_missing_model_raise(spark, tmp_path):
    with pytest.raises(InvalidRequestError):
        KatzModel.train(make_documents_df(spark, TRAINING_ROWS), str(tmp_path))
    with pytest.raises(UnreadableInputError):
        KatzModel.load(spark, str(tmp_path))
