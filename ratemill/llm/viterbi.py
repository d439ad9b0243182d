"""Batched Viterbi decoding with a fixed penalty for each label transition."""

import numpy as np

from ratemill.llm.arrays import Lists

SEGMENT_STEPS = 128


def viterbi_decode_spans(
    scores: np.ndarray, sequences: Lists, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Viterbi algorithm over ``sequences`` of symbols using the integer ``scores[label, symbol]``.

    Returns the start position of each single-label span, in ascending order, and the spans' labels.
    Ties are broken by keeping the current label, then by choosing the lowest label.
    """
    is_nonempty = sequences.lengths > 0
    firsts = sequences.offsets[:-1][is_nonempty]
    lasts = sequences.offsets[1:][is_nonempty] - 1
    if not len(firsts):
        return firsts, firsts
    deficits = _compute_score_deficits(scores, sequences.values, firsts, penalty)

    # For each label, mark the positions where its best path starts or transitions into that label.
    is_span_start = np.roll(deficits, 1, axis=1) < -penalty
    is_span_start[:, firsts] = True
    candidate_starts = np.flatnonzero(is_span_start)
    n_positions = deficits.shape[1]
    starts, labels = [], []
    while len(lasts):
        label = deficits[:, lasts].argmax(axis=0)
        start = (
            candidate_starts[
                np.searchsorted(candidate_starts, label * n_positions + lasts, "right")
                - 1
            ]
            % n_positions
        )
        starts.append(start)
        labels.append(label)
        lasts = start[start > firsts] - 1
        firsts = firsts[start > firsts]
    starts = np.concatenate(starts)
    labels = np.concatenate(labels)
    sort_order = np.argsort(starts)
    return starts[sort_order], labels[sort_order]


def _compute_score_deficits(
    scores: np.ndarray, symbols: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """For each label and position, compute the best path score ending there minus the best score over all labels.

    Positions are split into segments that are processed in lockstep, so a long sequence takes no more steps than a
    short one. Each segment starts from a guessed state and is recomputed until its initial state matches the previous
    segment's final state. The recurrence quickly becomes independent of its initial state, so two passes almost
    always suffice.
    """
    padding = -len(symbols) % SEGMENT_STEPS
    floors = np.full(len(symbols) + padding, -penalty, np.int32)
    floors[sequence_starts] = 0
    floors, step_symbols = (
        flat.reshape(-1, SEGMENT_STEPS).T.copy()
        for flat in (floors, np.pad(symbols, (0, padding)))
    )
    deficits = np.empty((SEGMENT_STEPS, len(scores), step_symbols.shape[1]), np.int32)
    initial_states = np.zeros(deficits.shape[1:], np.int32)
    stale = np.arange(step_symbols.shape[1])
    while len(stale):
        state = np.ascontiguousarray(initial_states[:, stale])
        for step in range(SEGMENT_STEPS):
            state = np.maximum(state, floors[step][stale]) + scores.take(
                step_symbols[step][stale], axis=1
            )
            state -= state.max(axis=0)
            for label, label_deficits in enumerate(state):
                deficits[step, label][stale] = label_deficits
        carried_states = np.roll(deficits[-1], 1, axis=1)
        stale = np.flatnonzero(
            (
                np.maximum(carried_states, floors[0])
                != np.maximum(initial_states, floors[0])
            ).any(axis=0)
        )
        initial_states = carried_states
    return deficits.transpose(1, 2, 0).reshape(len(scores), -1)[:, : len(symbols)]
