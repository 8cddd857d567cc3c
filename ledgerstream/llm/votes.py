"""Weak supervision: how reliable voters are, estimated from how they agree.

Voters say yes (+), no (-) or abstain (0).  Expectation-maximisation fits how often each
voter says what about either class, without labels, from counts of vote patterns alone.
An abstention says nothing about a text: some rules can't judge short ones, for example.
"""

from __future__ import annotations

import numpy as np


class VoteModel:
    """Class probabilities from patterns of votes such as ``"+0-"``."""

    def __init__(self, prior: float, chances: np.ndarray):
        self.prior = prior
        #: chances[class][voter][vote]: class 1 is yes; votes in the order - 0 +, where
        #: an abstention has chance 1 under either class.
        self.chances = chances

    def posterior(self, patterns: list[str]) -> np.ndarray:
        """The probability of yes for each pattern."""
        if not patterns:
            return np.zeros(0)
        votes = _votes(patterns)
        voters = np.arange(votes.shape[1])
        yes = np.log(self.prior) + np.log(self.chances[1][voters, votes]).sum(axis=1)
        no = np.log(1 - self.prior) + np.log(self.chances[0][voters, votes]).sum(axis=1)
        return 1 / (1 + np.exp(np.clip(no - yes, -700, 700)))


def _votes(patterns: list[str]) -> np.ndarray:
    return np.array([["-0+".index(v) for v in p] for p in patterns])


#: How likely a vote is taken to be a yes at first, about class no and class yes.
EVEN_START = (0.15, 0.85)


def fit_votes(
    counts: dict[str, int],
    prior: float = 0.5,
    start=EVEN_START,
    rounds: int = 100,
    smoothing: float = 1.0,
    anchor: float = 0.0,
) -> VoteModel:
    """Fit a model to how often each pattern occurs.

    ``start`` has the chance that a vote is yes for class no, then for class yes, and
    ``prior`` the share of yes, that fitting starts from; so yes keeps its meaning.
    ``smoothing`` pseudo-votes keep every chance above 0.  Where few voters speak about each
    text, how they agree can't tell how good they are, or what share is yes.  With an
    ``anchor``, that many times the votes count as cast by the start, and ``prior`` stays.
    """
    patterns = list(counts)
    if not patterns:
        return VoteModel(prior, np.ones((2, 0, 3)))
    votes, weight = _votes(patterns), np.array([counts[p] for p in patterns], float)
    first = np.array([[1 - yes, 1, yes] for yes in start])
    model = VoteModel(prior, np.repeat(first[:, None, :], votes.shape[1], axis=1))
    yes = model.posterior(patterns)
    for _ in range(rounds):
        chances = np.ones((2, votes.shape[1], 3))
        for side, share in enumerate((1 - yes, yes)):
            started = anchor * (weight * share).sum() * first[side]
            against, in_favour = (
                smoothing + started[v] + ((votes == v) * (weight * share)[:, None]).sum(axis=0) for v in (0, 2)
            )
            chances[side, :, 0] = against / (against + in_favour)
            chances[side, :, 2] = in_favour / (against + in_favour)
        share = float(np.clip((weight * yes).sum() / weight.sum(), 1e-6, 1 - 1e-6))
        model = VoteModel(prior if anchor else share, chances)
        before, yes = yes, model.posterior(patterns)
        if np.abs(yes - before).max() < 1e-6:
            break
    return model
