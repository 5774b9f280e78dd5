"""A linear-chain conditional random field (CRF) for BIO tagging over hashed token features."""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
TAGS = 3

_EPOCHS = 6
_BATCH = 48
_STEP = 0.6
_RIDGE = 1e-3


@dataclass(frozen=True)
class Crf:
    """A CRF with weights ``emissions[feature, tag]`` and ``transitions[tag, next_tag]``.

    Every sequence has implicit ``OUTSIDE`` start and end states.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi tags of the sequences delimited by ``offsets``. ``features`` has one column per token.

        A token whose ``OUTSIDE`` emission score outweighs any possible transition gain is tagged ``OUTSIDE``
        on every optimal path. Sequences are split at these tokens, and the remaining short segments are
        decoded as one vectorized batch.
        """
        scores = sum(self.emissions.take(row, axis=0) for row in features)
        max_gain = (self.transitions - self.transitions[:, [OUTSIDE]]).max(axis=0)
        max_gain += (self.transitions - self.transitions[OUTSIDE]).max(axis=1)
        max_entity_scores = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        candidates = np.flatnonzero(max_entity_scores >= scores[:, OUTSIDE])
        starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
        )
        tags = np.full(len(scores), OUTSIDE)
        tags[candidates] = self._viterbi(
            scores[candidates], starts, np.diff(starts, append=len(candidates))
        )
        return tags

    def _viterbi(
        self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        best_scores = scores.copy()
        backpointers = np.zeros(scores.shape, np.int64)
        best_scores[starts] += self.transitions[OUTSIDE]
        steps = range(1, lengths.max(initial=0))
        for step in steps:
            positions = starts[lengths > step] + step
            path_scores = best_scores[positions - 1, :, None] + self.transitions
            best_scores[positions] += path_scores.max(axis=1)
            backpointers[positions] = path_scores.argmax(axis=1)
        tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for step in reversed(steps):
            positions = starts[lengths > step] + step
            tags[positions - 1] = backpointers[positions, tags[positions]]
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    feature_count: int,
    seed: int = 0,
) -> Crf:
    """Fit a CRF by maximizing the regularized likelihood, using AdaGrad on batches of similar-length sequences."""
    emissions = np.zeros((feature_count, TAGS))
    transitions = np.zeros((TAGS, TAGS))
    emission_grad_sq = np.ones_like(emissions)
    transition_grad_sq = np.ones_like(transitions)
    lengths = np.diff(offsets)
    length_order = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    batch_starts = np.tile(np.arange(0, len(length_order), _BATCH), _EPOCHS)
    for start in np.random.default_rng(seed).permutation(batch_starts):
        sequence_ids = length_order[start : start + _BATCH]
        # Pad each sequence on both sides with tokens constrained to OUTSIDE.
        positions = np.arange(-1, lengths[sequence_ids].max() + 1)[:, None]
        token_mask = (positions >= 0) & (positions < lengths[sequence_ids])
        token_idx = (offsets[sequence_ids] + positions)[token_mask]
        targets = np.tile(np.eye(TAGS)[OUTSIDE], (*token_mask.shape, 1))
        potentials = targets.copy()
        scores = emissions[features[:, token_idx]].sum(axis=0)
        targets[token_mask], potentials[token_mask] = np.eye(TAGS)[
            tags[token_idx]
        ], np.exp(scores - scores.max(axis=1, keepdims=True))

        marginals, expected_transitions = _forward_backward(
            potentials, np.exp(transitions)
        )
        feature_ids, inverse = np.unique(
            features[:, token_idx].ravel(), return_inverse=True
        )
        errors = np.tile((marginals - targets)[token_mask], (len(features), 1))
        gradient = (
            np.stack([np.bincount(inverse, column) for column in errors.T], axis=1)
            + _RIDGE * emissions[feature_ids]
        )
        emission_grad_sq[feature_ids] += gradient**2
        emissions[feature_ids] -= (
            _STEP * gradient / np.sqrt(emission_grad_sq[feature_ids])
        )
        gradient = expected_transitions - np.einsum(
            "tca,tcb->ab", targets[:-1], targets[1:]
        )
        transition_grad_sq += gradient**2
        transitions -= _STEP * gradient / np.sqrt(transition_grad_sq)
    return Crf(emissions.astype(np.float32), transitions.astype(np.float32))


def _forward_backward(
    potentials: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts from ``potentials[position, sequence, tag]``."""

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for step in range(1, len(potentials)):
        forward[step] = normalize(
            forward[step - 1] @ transition_potentials * potentials[step]
        )
        backward[-step - 1] = normalize(
            (backward[-step] * potentials[-step]) @ transition_potentials.T
        )
    pair_scores = (
        forward[:-1, :, :, None]
        * transition_potentials
        * (backward * potentials)[1:, :, None, :]
    )
    return normalize(forward * backward), (
        pair_scores / pair_scores.sum(axis=(2, 3), keepdims=True)
    ).sum(axis=(0, 1))
