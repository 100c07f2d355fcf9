"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 250
_LEARNING_RATE = 0.15
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores ``features @ weights`` per label 1 and ``transitions[a, b]`` per transition from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode the labels of the sequences delimited by ``offsets``. Ties resolve to 1."""
        scores = (features @ self.weights).tolist()
        labels = np.empty(len(scores), bool)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            if start < end:
                labels[start:end] = self._best_path(scores[start:end])
        return labels

    def _best_path(self, scores: list[float]) -> list[bool]:
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            to_0 = (best_0 + trans_00, best_1 + trans_10)
            to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + score
        path = [best_1 >= best_0]
        for previous_labels in reversed(backpointers):
            path.append(previous_labels[path[-1]])
        return path[::-1]


def fit_chain(features: np.ndarray, labels: np.ndarray) -> ChainModel:
    """Fit a CRF to equal-length labelled sequences, maximising the L2-regularised log-likelihood with Adam.

    ``features`` has shape (sequences, positions, features) and ``labels`` has shape (sequences, positions).
    """
    parameters, first_moment, second_moment = np.zeros((3, features.shape[2] + 4))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = (
            likelihood_gradient(_model(parameters), features, labels)
            - _L2_PENALTY * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters += (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return _model(parameters)


def likelihood_gradient(
    model: ChainModel, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gradient with the forward-backward algorithm.

    Returns observed minus expected totals for the features, followed by those for the transitions.
    """
    scores = (features @ model.weights).T
    emissions = np.exp(
        np.stack([-np.logaddexp(0, scores), -np.logaddexp(0, -scores)], axis=2)
    )
    transitions = np.exp(model.transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for position in range(1, len(scores)):
        forward[position] = _normalise_weights(
            forward[position - 1] @ transitions * emissions[position]
        )
        backward[-position - 1] = _normalise_weights(
            (backward[-position] * emissions[-position]) @ transitions.T
        )
    positive_marginals = _normalise_weights(forward * backward)[:, :, 1].T
    pair_weights = (
        forward[:-1, :, :, None] * transitions * (emissions * backward)[1:, :, None, :]
    )
    expected = _normalise_weights(pair_weights.reshape(-1, 4)).sum(axis=0)
    observed = np.bincount((2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4)
    return np.append(
        np.tensordot(labels - positive_marginals, features), observed - expected
    )


def _model(parameters: np.ndarray) -> ChainModel:
    return ChainModel(parameters[:-4], parameters[-4:].reshape(2, 2))


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / (weights @ np.ones(weights.shape[-1]))[..., None]
