"""A generative label model that combines noisy labeling function (LF) votes into a probability.

Given the true label, each LF fires with its own probability, which may depend on whether one other
LF fired. These dependencies form the tree that maximizes conditional mutual information (Chow and
Liu, 1968), so correlated LFs are not double-counted. The tree and the probabilities are estimated
jointly by expectation-maximization from the count of each vote pattern. Gold labels are optional,
but anchor the estimate when available.
"""

from dataclasses import dataclass

import numpy as np

from patronlens.llm.training import sigmoid

_PSEUDO_COUNT = 0.5
_TOLERANCE = 1e-6
# The tree can change between iterations, making the estimates oscillate without converging.
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """A label model with tree-structured dependencies between labeling functions.

    `joint[y, i, j, a, b]` is the weight of label y with LF i in state a and LF j in state b.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        gold_labels: np.ndarray,
        polarities: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to rows of binary `votes`, weighted by their `counts`.

        `gold_labels` holds each row's manual label, or NaN. Labeled rows are upweighted so their
        total weight is at least that of the unlabeled rows. `polarities` holds the label that each
        LF votes for when it fires.
        """
        is_labeled = ~np.isnan(gold_labels)
        labeled_weight = max(
            counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1), 1
        )
        weights = counts * np.where(is_labeled, labeled_weight, 1)
        states = np.stack([1 - votes, votes], axis=2).astype(float)
        # Initialize the posteriors with a soft majority vote.
        posteriors = np.where(
            is_labeled, gold_labels, sigmoid(3.0 * votes @ (2 * polarities - 1) - 1.5)
        )
        for _ in range(_MAX_ITERATIONS):
            soft_counts = weights * np.stack([1 - posteriors, posteriors])
            joint = np.einsum(
                "yn,nia,njb->yijab", soft_counts, states, states, optimize=True
            )
            model = cls(
                joint, _maximum_spanning_tree(_conditional_mutual_information(joint))
            )
            previous = posteriors
            posteriors = np.where(is_labeled, gold_labels, model.posterior(votes))
            if weights @ np.abs(posteriors - previous) <= _TOLERANCE * weights.sum():
                break
        return model

    @property
    def prior(self) -> np.ndarray:
        """The prior probabilities of labels 0 and 1."""
        label_counts = self.joint[:, 0, 0].sum((1, 2)) + _PSEUDO_COUNT
        return label_counts / label_counts.sum()

    def accuracies(self, polarities: np.ndarray) -> np.ndarray:
        """Return the probability that each LF is correct when it fires."""
        vote_counts = np.einsum("yii->yi", self.joint[..., 1, 1]) + _PSEUDO_COUNT
        return np.choose(polarities, vote_counts) / vote_counts.sum(0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditioned on the label."""
        label_counts = np.maximum(self.joint.sum((3, 4)), 1e-12)
        within_class_scatter = (np.linalg.det(self.joint) / label_counts).sum(0)
        scales = np.sqrt(np.maximum(np.diag(within_class_scatter), 1e-12))
        return within_class_scatter / np.outer(scales, scales)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of `votes`."""
        lf_indices = np.arange(len(self.parents))
        # Smooth in proportion to the prior so that an LF that never fired contributes no evidence.
        smoothing = _PSEUDO_COUNT * self.prior.reshape(2, 1, 1, 1)
        tables = self.joint[:, self.parents, lf_indices] + smoothing
        tables[:, 0] = tables[:, 0].sum(1, keepdims=True)
        log_prob_neg, log_prob_pos = np.log(tables / tables.sum(3, keepdims=True))
        log_ratio = (log_prob_pos - log_prob_neg)[
            lf_indices, votes[:, self.parents], votes
        ].sum(1)
        return sigmoid(np.log(self.prior[1] / self.prior[0]) + log_ratio)


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    counts = joint + 1e-12
    marginal_product = counts.sum(3, keepdims=True) * counts.sum(4, keepdims=True)
    return (
        counts * np.log(counts * counts.sum((3, 4), keepdims=True) / marginal_product)
    ).sum((0, 3, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree. The root, 0, is its own parent."""
    parents = np.zeros(len(edge_weights), np.intp)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
