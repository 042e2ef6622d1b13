"""A skip-chain conditional random field (CRF) with multiple edge types between tokens (Sutton and McCallum, 2004).

Skip edges between distant tokens form cycles with the edges between adjacent tokens, so marginals are approximated by
loopy belief propagation. Label 0 is the background label, and all scores are relative to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pledgebook.llm.training import minimize_rprop

UNLABELED = -1

_MASKED_LOG_SCORE = -50.0


@dataclass(frozen=True)
class Graph:
    """The input graph of a skip-chain CRF.

    `features` has one column of feature indices per node, with -1 for a missing feature. `fixed` has each node's
    observed label, or UNLABELED. `edges` has one array per edge type, with the earlier node of each edge in the first
    row and the later node in the second.
    """

    features: np.ndarray
    fixed: np.ndarray
    edges: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with unary `weights` per label and feature, and a matrix of pairwise label `couplings` per edge type."""

    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        positive_weight_mask: np.ndarray,
        coupling_mask: np.ndarray,
        l2_penalty: float = 0.05,
    ) -> SkipChainCRF:
        """Maximize the L2-regularized likelihood of `labels`, estimating expectations by belief propagation.

        Only the features in `positive_weight_mask` can have positive weights, so linked tokens cannot reinforce a
        label that none of them has evidence for. Couplings in `coupling_mask` are non-positive, and the rest stay 0.
        """
        num_labels = coupling_mask.shape[1]
        weight_upper_bounds = np.tile(
            np.where(positive_weight_mask, np.inf, 0.0), (num_labels, 1)
        )
        one_hot = np.eye(num_labels)[:, labels]
        observed_pair_counts = np.array(
            [
                one_hot[:, sources] @ one_hot[:, targets].T
                for sources, targets in graph.edges
            ]
        )
        node_indices = np.nonzero(graph.features >= 0)[1]
        feature_indices = graph.features[graph.features >= 0]

        def unpack_params(params: np.ndarray) -> SkipChainCRF:
            weights, couplings = np.split(params, [weight_upper_bounds.size])
            return cls(
                weights.reshape(weight_upper_bounds.shape),
                couplings.reshape(coupling_mask.shape),
            )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            marginals, expected_pair_counts = unpack_params(params).propagate(
                graph, max_rounds=4, from_all_nodes=True
            )
            weight_gradient = np.array(
                [
                    np.bincount(
                        feature_indices,
                        residuals[node_indices],
                        len(positive_weight_mask),
                    )
                    for residuals in marginals - one_hot
                ]
            )
            weight_gradient[0] = 0.0
            return (
                np.append(
                    weight_gradient,
                    (expected_pair_counts - observed_pair_counts) * coupling_mask,
                )
                + l2_penalty * params
            )

        upper_bounds = np.append(weight_upper_bounds, np.zeros(coupling_mask.shape))
        return unpack_params(
            minimize_rprop(
                compute_gradient, np.zeros(len(upper_bounds)), 40, upper_bounds
            )
        )

    def propagate(
        self,
        graph: Graph,
        max_rounds: int = 1_000,
        tolerance: float = 0.01,
        from_all_nodes: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label marginals (one column per node) and the expected label-pair counts per edge type.

        Messages are initialized as if every sender had the background label. Unless `from_all_nodes` is set, only
        nodes with evidence for another label start out active. After that, a node sends messages on all its edges
        whenever its belief changes by more than `tolerance`, so subgraphs without evidence need almost no work.
        """
        padded_weights = np.pad(self.weights, [(0, 0), (0, 1)])
        beliefs = sum(
            padded_weights.take(feature_indices, axis=1)
            for feature_indices in graph.features
        )
        observed_nodes = np.flatnonzero(graph.fixed != UNLABELED)
        beliefs[:, observed_nodes] = _MASKED_LOG_SCORE
        beliefs[graph.fixed[observed_nodes], observed_nodes] = 0.0
        potentials = np.exp(self.couplings)
        is_pending = (beliefs[1:].max(axis=0) > beliefs[0]) | from_all_nodes
        messages = []
        for endpoints, coupling in zip(graph.edges, self.couplings):
            messages.append(
                np.repeat(
                    np.array([coupling[0], coupling[:, 0]])[:, :, None],
                    endpoints.shape[1],
                    axis=2,
                )
            )
            _accumulate_messages(messages[-1][0], endpoints[1], beliefs)
            _accumulate_messages(messages[-1][1], endpoints[0], beliefs)

        for _ in range(max_rounds):
            is_active = is_pending
            is_pending = np.zeros_like(is_pending)
            for endpoints, potential, edge_messages in zip(
                graph.edges, potentials, messages
            ):
                for direction, directed_potential in enumerate(
                    (potential.T, potential)
                ):
                    active_edges = np.flatnonzero(is_active[endpoints[direction]])
                    senders = endpoints[direction, active_edges]
                    receivers = endpoints[1 - direction, active_edges]
                    message = np.log(
                        directed_potential
                        @ _softmax(
                            beliefs[:, senders]
                            - edge_messages[1 - direction][:, active_edges]
                        )
                    )
                    delta = (
                        message - message[0] - edge_messages[direction][:, active_edges]
                    )
                    edge_messages[direction][:, active_edges] += delta
                    _accumulate_messages(delta, receivers, beliefs)
                    is_pending[receivers[np.abs(delta).max(axis=0) > tolerance]] = True
            if not is_pending.any():
                break

        pair_counts = np.empty_like(potentials)
        for edge_type, (endpoints, potential, edge_messages) in enumerate(
            zip(graph.edges, potentials, messages)
        ):
            source_probs = _softmax(beliefs[:, endpoints[0]] - edge_messages[1])
            target_probs = _softmax(beliefs[:, endpoints[1]] - edge_messages[0])
            pair_counts[edge_type] = potential * (
                source_probs
                / (source_probs * (potential @ target_probs)).sum(axis=0)
                @ target_probs.T
            )
        return _softmax(beliefs), pair_counts


def _accumulate_messages(
    messages: np.ndarray, receivers: np.ndarray, beliefs: np.ndarray
) -> None:
    """Add messages to their receivers' beliefs in place. `receivers` may contain duplicates."""
    for label_beliefs, label_messages in zip(beliefs, messages):
        np.add.at(label_beliefs, receivers, label_messages)


def _softmax(log_scores: np.ndarray) -> np.ndarray:
    scores = np.exp(np.subtract(log_scores, log_scores.max(axis=0), order="C"))
    return scores / scores.sum(axis=0)
