"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the feature weights of every block labelled 1, plus one transition weight
per pair of adjacent labels. Transition weights depend on the type of edge between the two blocks.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from marketmill.llm.core import arrays
from marketmill.llm.extraction.features import NUM_EDGE_TYPES, Observations

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ChainModel:
    """JSON-serializable CRF weights. ``transitions`` is indexed by ``[edge_type][previous_label][next_label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def viterbi(self, observations: Observations) -> list[bool]:
        """Return the highest-scoring label sequence. Ties are broken in favour of 0, from the last block backwards."""
        scores, backpointers = None, []
        for features, edge_type in zip(*observations):
            incoming_scores = [0.0, 0.0]
            if scores:
                path_scores = [
                    (scores[0] + weight_0, scores[1] + weight_1)
                    for weight_0, weight_1 in zip(*self.transitions[edge_type])
                ]
                backpointers.append([from_1 > from_0 for from_0, from_1 in path_scores])
                incoming_scores = list(map(max, path_scores))
            scores = incoming_scores[0], incoming_scores[1] + sum(
                self.weights.get(feature, 0.0) for feature in features
            )
        labels = [scores[1] > scores[0]] if scores else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


class NegativeLogLikelihood:
    """The negative log-likelihood of labelled chains. Its parameters are the feature weights, then the transitions."""

    def __init__(
        self, chains: Sequence[Observations], label_sequences: Sequence[Sequence[bool]]
    ):
        blocks = [features for chain in chains for features in chain.features]
        self.features = sorted({feature for features in blocks for feature in features})
        feature_to_index = {
            feature: index for index, feature in enumerate(self.features)
        }
        self._columns = np.array(
            [
                index
                for features in blocks
                for index in sorted(map(feature_to_index.get, features))
            ]
        )
        self._rows = arrays.parent_indices([len(features) for features in blocks])
        self._edges = np.concatenate([chain.edges for chain in chains])
        self._labels = np.concatenate(label_sequences).astype(np.int64)
        lengths = np.array([len(labels) for labels in label_sequences])
        offsets = arrays.offsets_of(lengths)
        self._chains = arrays.parent_indices(lengths)
        self._lasts = offsets[1:] - 1
        # Vectorize across chains: each step indexes one position, from the second on, in every chain that is long enough.
        self._steps = [
            offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
        ]
        self._inner = np.setdiff1d(np.arange(len(blocks)), offsets)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the loss and its gradient with the forward-backward algorithm."""
        weights, transitions = np.split(parameters, [len(self.features)])
        labels, non_initial = self._labels, self._inner
        emission_scores = np.outer(
            np.bincount(self._rows, weights[self._columns], len(labels)), [0, 1]
        )
        transition_scores = transitions.reshape(-1, 2, 2)[self._edges]
        log_potentials = transition_scores + emission_scores[:, None, :]
        forward = emission_scores.copy()
        backward = np.zeros_like(emission_scores)
        for indices in self._steps:
            forward[indices] = np.logaddexp.reduce(
                forward[indices - 1, :, None] + log_potentials[indices], axis=1
            )
        for indices in reversed(self._steps):
            backward[indices - 1] = np.logaddexp.reduce(
                log_potentials[indices] + backward[indices, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward[self._lasts], axis=1)

        block_log_z = log_z[self._chains]
        residuals = np.exp(forward[:, 1] + backward[:, 1] - block_log_z) - labels
        pair_residuals = np.exp(
            forward[non_initial - 1, :, None]
            + log_potentials[non_initial]
            + (backward - block_log_z[:, None])[non_initial, None, :]
        )
        pair_residuals[
            np.arange(len(non_initial)), labels[non_initial - 1], labels[non_initial]
        ] -= 1
        transition_gradients = [
            pair_residuals[self._edges[non_initial] == edge_type].sum(axis=0)
            for edge_type in range(NUM_EDGE_TYPES)
        ]
        gold_score = (
            emission_scores[:, 1] @ labels
            + transition_scores[
                non_initial, labels[non_initial - 1], labels[non_initial]
            ].sum()
        )
        gradient = np.append(
            np.bincount(self._columns, residuals[self._rows], len(weights)),
            transition_gradients,
        )
        return log_z.sum() - gold_score, gradient


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS, stopping once the relative improvement is within tolerance."""
    value, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        s, y = (
            history[-1]
            if history
            else (gradient, gradient * (1 + np.linalg.norm(gradient)))
        )
        step = step * (s @ y) / (y @ y or 1)
        for (s, y), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - y @ step / (s @ y)) * s
        while (trial := objective(x + step))[0] > value + _TOLERANCE * gradient @ step:
            step = step / 2
        if value - trial[0] <= _TOLERANCE * value:
            return x + step
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial


def fit_chain_model(
    chains: Sequence[Observations],
    label_sequences: Sequence[Sequence[bool]],
    l2_penalty: float,
) -> ChainModel:
    """Fit a CRF to non-empty chains by maximum likelihood, with the regularisation term ``l2_penalty * |w|^2 / 2``."""
    nll = NegativeLogLikelihood(chains, label_sequences)

    def regularised_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = nll(parameters)
        return (
            value + l2_penalty * parameters @ parameters / 2,
            gradient + l2_penalty * parameters,
        )

    n_features = len(nll.features)
    weights, transitions = np.split(
        _minimise_lbfgs(regularised_loss, np.zeros(n_features + 4 * NUM_EDGE_TYPES)),
        [n_features],
    )
    return ChainModel(
        dict(zip(nll.features, weights.tolist())),
        transitions.reshape(-1, 2, 2).tolist(),
    )
