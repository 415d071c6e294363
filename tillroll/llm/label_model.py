"""A generative model of voters that each hint at the same hidden label.

Every document has a hidden label, 0 or 1, and each voter fires with one
probability if it is 1 and another if it is 0. Both are estimated from how the
voters agree with each other, by expectation maximisation, and from known
labels where there are some. Voters that agree more than their accuracies
explain are not independent witnesses, so such voters form a group whose
joint votes are modelled as a whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Voters whose correlation exceeds what the label explains by this much are modelled together, up to so many in a group.
CORRELATED, GROUP_VOTERS = 0.2, 4


class LabelModel(NamedTuple):
    """Log-odds of label 1 before any vote, and for each group of voters by their joint votes."""

    base: float
    groups: list[list[int]]
    odds: list[np.ndarray]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of a 0/1 matrix with one column per voter."""
        total = np.full(len(votes), self.base)
        for group, odds in zip(self.groups, self.odds):
            total += odds[_joint(votes, group)]
        return 1 / (1 + np.exp(-total))


def _joint(votes: np.ndarray, group: list[int]) -> np.ndarray:
    """The votes of a group as one number."""
    return votes[:, group] @ (1 << np.arange(len(group)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, prior: float = 0.1, rounds: int = 60) -> LabelModel:
    """Fit a model to vote patterns (rows of 0 and 1) that occur ``counts`` times.

    ``known`` has each pattern's label, or -1 where it is unknown. ``prior`` is
    the share of label 1 assumed at first. Without any known label, documents
    on which some voter fires are taken to be likelier to have label 1.
    """
    votes, counts = votes.astype(np.int64), counts.astype(float)
    groups = correlated_groups(votes, counts)
    share = np.where(known >= 0, known, np.where(votes.any(axis=1), 0.5, prior / 2))
    if (known >= 0).any():
        # The first estimates come from known labels alone.
        start = _estimate(votes, np.where(known >= 0, counts, 0), share, groups)
        share = np.where(known >= 0, known, start.posterior(votes))
    for _ in range(rounds):
        model = _estimate(votes, counts, share, groups)
        share = np.where(known >= 0, known, model.posterior(votes))
    return model


def _estimate(votes: np.ndarray, counts: np.ndarray, share: np.ndarray, groups: list[list[int]]) -> LabelModel:
    """The likeliest model if each pattern has label 1 with probability ``share``."""
    ones, zeros = counts * share, counts * (1 - share)
    odds = []
    for group in groups:
        joint, size = _joint(votes, group), 1 << len(group)
        # One document more for every outcome, so that no vote ever settles the label alone.
        fired = [np.bincount(joint, weight, size) + 1 for weight in (ones, zeros)]
        odds.append(np.log(fired[0] / fired[0].sum()) - np.log(fired[1] / fired[1].sum()))
    return LabelModel(float(np.log((ones.sum() + 1) / (zeros.sum() + 1))), groups, odds)


def correlated_groups(votes: np.ndarray, counts: np.ndarray) -> list[list[int]]:
    """Join voters that are more correlated than a common label explains, the closest first.

    If voters had nothing but the label in common, the correlation of any two
    would be the product of their own correlations with it. These follow from
    triples of voters: what one shares with two others, over what those share.
    """
    voters, total = votes.shape[1], max(counts.sum(), 1)
    apart = votes - counts @ votes / total
    together = (apart * counts[:, None]).T @ apart / total
    spread = np.sqrt(np.maximum(np.diag(together), 1e-12))
    shared = np.abs(together / np.outer(spread, spread))
    chance = 3 / np.sqrt(total)
    with_label = np.zeros(voters)
    for i in range(voters):
        others = [(j, k) for j in range(voters) for k in range(j) if i not in (j, k) and shared[j, k] > chance]
        if others:
            with_label[i] = min(1.0, np.median([shared[i, j] * shared[i, k] / shared[j, k] for j, k in others]))
    excess = shared - np.sqrt(np.outer(with_label, with_label)) - chance
    group = {i: [i] for i in range(voters)}
    for _, i, j in sorted((-excess[i, j], i, j) for i in range(voters) for j in range(i) if excess[i, j] > CORRELATED):
        if group[i] is not group[j] and len(group[i]) + len(group[j]) <= GROUP_VOTERS:
            joined = sorted(group[i] + group[j])
            group |= {voter: joined for voter in joined}
    return [members for voter, members in group.items() if voter == members[0]]
