"""A generative model of noisy labeling functions (data programming; Ratner et al., 2016).

The latent label generates the votes, and each labeling function (LF) may also depend on one other
LF, so that correlated LFs are not double-counted. Expectation-maximization learns both the vote
probabilities and the dependency tree (Chow and Liu, 1968). It needs only the frequency of each
combination of votes, regardless of the number of documents.
"""

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
_SMOOTHING = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


@dataclass(frozen=True)
class LabelModel:
    """The fitted parameters of the label model.

    ``likelihoods[y, j, a, b]`` is the probability that LF j outputs b, given label y and parent
    output a. An output is 1 for a vote and 0 for an abstention. The root of the tree is its own
    parent, and its likelihoods do not depend on a. ``accuracies`` holds each LF's accuracy when it
    votes, and ``correlations`` holds the pairwise LF correlations conditional on the label.
    """

    toxic_share: float
    parents: np.ndarray
    likelihoods: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic label for each row of votes."""
        outputs = votes.astype(np.int8)
        lf_idx = np.arange(votes.shape[1])
        log_ratios = np.log(self.likelihoods[1] / self.likelihoods[0])
        prior_log_odds = np.log(self.toxic_share / (1 - self.toxic_share))
        return sigmoid(
            prior_log_odds
            + log_ratios[lf_idx, outputs[:, self.parents], outputs].sum(axis=1)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, votes_toxic: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of votes, their counts, and their labels or ``UNLABELLED``.

    EM is initialized from the majority vote. Labels are optional. Known labels stay fixed, and
    the total weight of unlabelled rows is then capped at that of the labelled rows (Nigam et al.,
    2000).
    """
    is_labelled = labels != UNLABELLED
    discount = (
        min(1.0, counts[is_labelled].sum() / max(counts[~is_labelled].sum(), 1)) or 1.0
    )
    weights = np.where(is_labelled, counts, discount * counts)
    majority_probs = sigmoid(2.0 * votes @ np.where(votes_toxic, 1, -1) - 1)
    probs = np.where(is_labelled, labels, majority_probs)
    for _ in range(_MAX_ITERATIONS):
        model = _m_step(votes, np.stack([1 - probs, probs]) * weights, votes_toxic)
        prev_probs = probs
        probs = np.where(is_labelled, labels, model.posterior(votes))
        if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
            break
    return model


def _pairwise_vote_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a weighted 2x2 contingency table of votes for each pair of LFs."""
    both = (votes.T * weights) @ votes
    marginals = np.broadcast_to(both.diagonal(), both.shape)
    neither = weights.sum() - marginals - marginals.T + both
    cells = np.stack([neither, marginals - both, marginals.T - both, both], axis=-1)
    return np.maximum(cells, 0).reshape(*both.shape, 2, 2)


def _m_step(
    votes: np.ndarray, weights: np.ndarray, votes_toxic: np.ndarray
) -> LabelModel:
    counts = np.stack(
        [_pairwise_vote_counts(votes, class_weights) for class_weights in weights]
    )
    priors = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
    # Smooth in proportion to the class priors so that an unseen vote favours neither class.
    counts += _SMOOTHING * priors.reshape(2, 1, 1, 1, 1)
    joint = counts / counts.sum(axis=(3, 4), keepdims=True)
    independent = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
    mutual_info = np.tensordot(
        priors, (joint * np.log(joint / independent)).sum(axis=(3, 4)), 1
    )
    std_product = np.sqrt(independent[..., 0, 0] * independent[..., 1, 1])
    correlations = np.tensordot(
        priors, (joint - independent)[..., 1, 1] / std_product, 1
    )

    parents = _maximum_spanning_tree(mutual_info)
    lf_idx = np.arange(votes.shape[1])
    edge_counts = counts[:, parents, lf_idx]
    edge_counts[:, 0] = edge_counts[:, 0].sum(axis=1, keepdims=True)
    likelihoods = edge_counts / edge_counts.sum(axis=3, keepdims=True)
    vote_counts = counts[:, lf_idx, lf_idx, 1, 1]
    accuracies = np.where(
        votes_toxic, vote_counts[1], vote_counts[0]
    ) / vote_counts.sum(axis=0)
    return LabelModel(float(priors[1]), parents, likelihoods, accuracies, correlations)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.zeros(len(edge_weights), np.int64)
    unvisited = np.arange(len(edge_weights)) > 0
    while unvisited.any():
        frontier_weights = np.where(
            ~unvisited[:, None] & unvisited, edge_weights, -np.inf
        )
        parent, child = np.unravel_index(frontier_weights.argmax(), edge_weights.shape)
        parents[child], unvisited[child] = parent, False
    return parents
