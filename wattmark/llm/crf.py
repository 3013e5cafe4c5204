"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

Sequences are concatenated, and `is_start` marks the first position of each. Scores are in log
space: `emissions` is indexed by (label, position) and `transitions` by (previous, next) label.
"""

import numpy as np

BLOCK_LENGTH = 64
# Lower bound on log scores, so that no label's probability underflows to zero in float32.
MIN_SCORE = -30


def marginals(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given its full sequence."""
    forward, unary, backward, _ = _forward_backward(emissions, is_start, transitions)
    return _normalise(forward * unary * backward)


def gradients(
    emissions: np.ndarray,
    is_start: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels' log-likelihood gradients with respect to emissions and transitions."""
    forward, unary, backward, pairwise = _forward_backward(
        emissions, is_start, transitions
    )
    one_hot = np.eye(len(transitions), dtype=np.float32)[:, labels]
    next_idx = np.flatnonzero(~is_start)
    prev_scores = (forward * unary)[:, next_idx - 1]
    next_scores = (unary * backward)[:, next_idx]
    expected_counts = pairwise * (
        (prev_scores / (prev_scores * (pairwise @ next_scores)).sum(axis=0))
        @ next_scores.T
    )
    return (
        one_hot - _normalise(forward * unary * backward),
        one_hot[:, next_idx - 1] @ one_hot[:, next_idx].T - expected_counts,
    )


def _forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple:
    unary = np.exp(
        np.maximum(emissions - emissions.max(axis=0), MIN_SCORE), dtype=np.float32
    )
    pairwise = np.exp(transitions - transitions.max(), dtype=np.float32)
    forward = _propagate_messages(unary, is_start, pairwise.T)
    backward = _propagate_messages(
        unary[:, ::-1], np.roll(is_start, -1)[::-1], pairwise
    )[:, ::-1]
    return forward, unary, backward, pairwise


def _propagate_messages(
    unary: np.ndarray, is_start: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Compute each position's incoming message from the earlier positions in its sequence.

    Positions are split into blocks that are processed in parallel. Each block is recomputed from
    the previous block's outgoing message until convergence. The influence of distant positions
    decays quickly, so this rarely takes more than two iterations, and the cost per word does not
    grow with text length.
    """
    n_labels, n_positions = unary.shape
    padding = -n_positions % BLOCK_LENGTH
    unary = np.pad(unary, ((0, 0), (0, padding)), constant_values=1)
    unary = unary.reshape(n_labels, -1, BLOCK_LENGTH).transpose(2, 0, 1).copy()
    is_start = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(-1, BLOCK_LENGTH)
        .T.copy()
    )

    messages = np.empty_like(unary)
    incoming = np.ones_like(unary[0])
    while True:
        message = incoming
        for pos in range(BLOCK_LENGTH):
            messages[pos] = np.where(is_start[pos], 1, message)
            message = np.einsum(
                "ij,jb->ib", steps, _normalise(messages[pos] * unary[pos])
            )
        next_incoming = np.roll(message, 1, axis=1)
        if np.allclose(next_incoming, incoming, rtol=1e-6, atol=0):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
        incoming = next_incoming


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
