"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import numpy as np

from headrace.llm.arrays import sizes_to_offsets, concat_ranges


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    Args:
        scores: Emission scores with one row per position, concatenated across sequences.
        transitions: Transition scores indexed by ``[from_label, to_label]``.
    """
    # Use a time-major layout, longest sequence first, so that each time step is a contiguous slice.
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = np.bincount(lengths)[:0:-1].cumsum()[::-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    time_steps = concat_ranges(0, lengths)
    packed_idx = step_offsets[time_steps] + np.repeat(rank, lengths)
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), step_offsets[2:].tolist()
        )
    ]

    exp_transitions = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(exp_transitions), 1), scores.dtype)
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(scores - np.maximum.reduce(list(scores.T))[:, None])
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for prev, curr in step_slices:
        message = forward[prev] @ exp_transitions
        forward[curr] *= message / (message @ ones)
    for prev, curr in reversed(step_slices):
        message = (emissions[curr] * backward[curr]) @ exp_transitions.T
        backward[prev] = message / (message @ ones)

    dst_idx = np.flatnonzero(time_steps)
    src_weights = forward.take(packed_idx[dst_idx - 1], axis=0)
    dst_weights = (emissions * backward).take(packed_idx[dst_idx], axis=0)
    counts = exp_transitions * (
        (src_weights / ((src_weights @ exp_transitions * dst_weights) @ ones)).T
        @ dst_weights
    )
    marginals = (forward * backward).take(packed_idx, axis=0)
    return marginals / (marginals @ ones), counts
