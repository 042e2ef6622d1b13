"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into a single chain whose state resets at the start of each sequence. The forward and
backward passes are prefix scans, so one very long sequence costs no more than many short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pledgebook.llm.training import minimize_rprop

_MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. `weights` holds each feature's log odds for tag 1; `transitions` scores adjacent tag pairs."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        tags: np.ndarray,
        num_features: int,
        l2_penalty: float = 0.3,
    ) -> LinearChainCRF:
        """Maximize the L2-regularized conditional likelihood of `tags`. With no data, the prior makes tag 1 rare.

        `features` has one column of feature indices per token, padded with -1. Self-transition scores are fixed at 0
        and tag changes are constrained to score at most 0, so adjacent tokens never weaken each other's evidence.
        """
        prior = np.concatenate([np.zeros(num_features), [-10.0], np.zeros(4)])
        token_indices = np.nonzero(features >= 0)[1]
        feature_indices = features[features >= 0]
        observed_pairs = np.bincount(
            (2 * np.roll(tags, 1) + tags)[~is_start], minlength=4
        )

        def unpack(params: np.ndarray) -> LinearChainCRF:
            return cls(params[:-5], params[-5], params[-4:].reshape(2, 2))

        def gradient(params: np.ndarray) -> np.ndarray:
            model = unpack(params)
            pair_probs = model.pair_marginals(model.log_odds(features), is_start)
            residuals = pair_probs[:, 1].sum(axis=0) - tags
            weight_grad = np.bincount(
                feature_indices, residuals[token_indices], num_features
            )
            pair_grad = (pair_probs @ (1.0 - is_start)).ravel() - observed_pairs
            return np.concatenate(
                [weight_grad, [residuals.sum()], pair_grad * [0, 1, 1, 0]]
            ) + l2_penalty * (params - prior)

        upper_bounds = np.append(np.full(num_features + 1, np.inf), np.zeros(4))
        return unpack(minimize_rprop(gradient, prior, 50, upper_bounds))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each token's log odds of tag 1 from its features alone, ignoring transitions."""
        return self.bias + np.append(self.weights, 0.0)[features].sum(axis=0)

    def marginals(self, log_odds: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the probability of tag 1 at each token, given its whole sequence."""
        forward, backward = _forward_backward(self._potentials(log_odds, is_start))
        beliefs = forward * backward
        return beliefs[1] / (beliefs[0] + beliefs[1])

    def pair_marginals(self, log_odds: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return pairwise marginals: [a, b, t] is the probability that token t - 1 has tag a and token t has tag b."""
        potentials = self._potentials(log_odds, is_start)
        forward, backward = _forward_backward(potentials)
        beliefs = np.roll(forward, 1, axis=1)[:, None] * potentials * backward
        return beliefs / beliefs.sum(axis=(0, 1))

    def _potentials(self, log_odds: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        potentials = np.repeat(
            np.exp(self.transitions)[:, :, None], len(log_odds), axis=2
        )
        potentials[:, :, np.flatnonzero(is_start)] = 1.0
        potentials[:, 1] *= np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        return potentials


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    backward = np.ones(potentials.shape[1:])
    backward[:, :-1] = _prefix_scan(potentials[:, :, :0:-1].swapaxes(0, 1))[:, ::-1]
    return _prefix_scan(potentials), backward


def _prefix_scan(matrices: np.ndarray) -> np.ndarray:
    """Return a vector of ones multiplied by each prefix product of `matrices`, up to a scale factor.

    Adjacent matrices are multiplied pairwise to halve the chain, then the skipped positions are filled in.
    """
    vectors = np.empty(matrices.shape[1:])
    vectors[:, :1] = matrices[:, :, :1].sum(axis=0)
    if matrices.shape[2] > 1:
        products = np.einsum(
            "abt,bct->act", matrices[:, :, 0:-1:2], matrices[:, :, 1::2]
        )
        vectors[:, 1::2] = _prefix_scan(products / products.sum(axis=(0, 1)))
        vectors[:, 2::2] = np.einsum(
            "at,abt->bt", vectors[:, 1:-1:2], matrices[:, :, 2::2]
        )
    return vectors
