"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model."""

from __future__ import annotations

import numpy as np

MAX_SWEEPS = 20
# Convergence threshold on the log-likelihood gain of a sweep, in nats per bigram.
MIN_GAIN = 1e-4


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(pairs: np.ndarray) -> float:
    """Compute the class-dependent part of the training log-likelihood from class bigram counts."""
    return (
        _x_log_x(pairs).sum()
        - _x_log_x(pairs.sum(axis=0)).sum()
        - _x_log_x(pairs.sum(axis=1)).sum()
    )


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _compute_assignment_gains(
    pairs: np.ndarray, following: np.ndarray, preceding: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned word to each class.

    ``following`` and ``preceding`` count the word's neighbours by class, excluding the word itself.
    ``self_count`` is the number of times the word follows itself.
    """
    has_following = following > 0
    has_preceding = preceding > 0
    diagonal = pairs.diagonal()
    bigram_gains = _x_log_x_delta(
        pairs[:, has_following], following[has_following]
    ).sum(axis=1)
    bigram_gains += _x_log_x_delta(
        pairs[has_preceding], preceding[has_preceding, None]
    ).sum(axis=0)
    diagonal_correction = (
        _x_log_x_delta(diagonal, following + preceding + self_count)
        - _x_log_x_delta(diagonal, following)
        - _x_log_x_delta(diagonal, preceding)
    )
    marginal_deltas = _x_log_x_delta(
        pairs.sum(axis=1), following.sum() + self_count
    ) + _x_log_x_delta(pairs.sum(axis=0), preceding.sum() + self_count)
    return bigram_gains + diagonal_correction - marginal_deltas


def _reassign_word(
    pairs: np.ndarray,
    current_class: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_count: float,
) -> int:
    """Move a word to the best class other than 0, updating ``pairs`` in place. Ties keep ``current_class``."""

    def update_counts(class_id: int, sign: int) -> None:
        pairs[class_id] += sign * following
        pairs[:, class_id] += sign * preceding
        pairs[class_id, class_id] += sign * self_count

    update_counts(current_class, -1)
    gains = _compute_assignment_gains(pairs, following, preceding, self_count)
    best_class = 1 + gains[1:].argmax()
    new_class = (
        best_class if gains[best_class] > gains[current_class] else current_class
    )
    update_counts(new_class, 1)
    return new_class


def fit_exchange_clustering(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Return the class of each word, where ``bigrams[a, b]`` counts word ``b`` after word ``a``.

    Class 0 is reserved for word 0, the text boundary token. The other words are initialised
    round-robin, then greedily reassigned until convergence or for at most ``MAX_SWEEPS`` sweeps.
    """
    classes = np.append(0, 1 + np.arange(len(bigrams) - 1) % (n_classes - 1))
    pairs = count_class_bigrams(bigrams, classes, n_classes)
    for _ in range(MAX_SWEEPS):
        prev_log_likelihood = log_likelihood(pairs)
        for word in range(1, len(bigrams)):
            current_class = classes[word]
            self_count = bigrams[word, word]
            following, preceding = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            following[current_class] -= self_count
            preceding[current_class] -= self_count
            classes[word] = _reassign_word(
                pairs, current_class, following, preceding, self_count
            )
        if log_likelihood(pairs) - prev_log_likelihood <= MIN_GAIN * pairs.sum():
            break
    return classes
