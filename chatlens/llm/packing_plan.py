"""Plan sequence packing with non-negative least squares (NNLS) on the length histogram (Krell et al., 2021).

The cost depends only on the context window size, not on the size of the corpus.
"""

from collections import Counter, defaultdict

import numpy as np

PackingPattern = tuple[int, ...]

_SHORTLIST = 2048
_STEPS_PER_RATING = 16
_LEAST_GAIN = 1e-2


def plan_packing_patterns(histogram: np.ndarray) -> Counter[PackingPattern]:
    """Return the number of sequences to build per packing pattern so that every chunk is used exactly once.

    ``histogram[n]`` is the number of chunks with ``n`` tokens. Its last index is the context window size.
    """
    remaining = histogram.astype(np.int64)
    pattern_counts = Counter()
    combinations = find_exact_fits(histogram)
    # Weight by length, since an unmatched long chunk wastes more space than a short one.
    repeats = solve_repeat_counts(
        combinations, histogram, weights=np.arange(len(histogram)) / len(histogram)
    )
    for index in np.flatnonzero(repeats >= 0.5):
        pattern = tuple(int(length) for length in combinations[index] if length)
        available = min(
            remaining[length] // needed for length, needed in Counter(pattern).items()
        )
        pattern_counts[pattern] = int(min(round(repeats[index]), available))
        np.subtract.at(remaining, list(pattern), pattern_counts[pattern])
    return pattern_counts + best_fit_decreasing(remaining)


def find_exact_fits(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill the window, longest first and zero-padded."""
    window = len(histogram) - 1
    usable = (histogram > 0) | (np.arange(window + 1) == 0)
    lengths = np.flatnonzero(usable)[::-1]
    fits = [np.empty((0, 3), np.int64)]
    for first in lengths[3 * lengths >= window]:
        remaining = window - first
        second_lengths = lengths[
            (lengths <= min(first, remaining)) & (2 * lengths >= remaining)
        ]
        second_lengths = second_lengths[usable[remaining - second_lengths]]
        fits.append(
            np.column_stack(
                [
                    np.full(len(second_lengths), first),
                    second_lengths,
                    remaining - second_lengths,
                ]
            )
        )
    return np.concatenate(fits)


def solve_repeat_counts(
    combinations: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimize the weighted squared error against the histogram.

    Uses the Lawson-Hanson active set method, which selects at most one combination per length and so keeps the
    rounding error small. ``weights[0]`` corresponds to padding and must be 0.
    """
    active_set = _ActiveSet(combinations, histogram, weights)
    error = np.inf
    while len(combinations):
        residual = active_set.residual()
        previous_error = error
        error = weights @ residual**2
        if error >= previous_error:
            break
        # Scoring all combinations costs far more than a solver step, so reuse each shortlist for several steps.
        gains = sum((weights * residual)[lengths] for lengths in combinations.T)
        shortlist = np.argpartition(gains, -min(_SHORTLIST, len(gains)))[-_SHORTLIST:]
        for _ in range(_STEPS_PER_RATING):
            gains = (weights * active_set.residual())[combinations[shortlist]].sum(
                axis=1
            )
            if gains.max() < _LEAST_GAIN:
                break
            active_set.admit(shortlist[gains.argmax()])
    return active_set.repeats()


def best_fit_decreasing(histogram: np.ndarray) -> Counter[PackingPattern]:
    """Pack chunks, longest first, into the fullest sequence that fits them, processing identical sequences in bulk."""
    window = len(histogram) - 1
    by_capacity: dict[int, list[tuple[PackingPattern, int]]] = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity.get(capacity)
                ),
                window,
            )
            pattern, available = (
                by_capacity[capacity].pop() if capacity < window else ((), remaining)
            )
            per_sequence = min(capacity // length, remaining)
            used = min(available, remaining // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                (pattern + (length,) * per_sequence, used)
            )
            if pattern and used < available:
                by_capacity[capacity].append((pattern, available - used))
            remaining -= per_sequence * used
    pattern_counts = Counter()
    for pattern, count in (
        entry for entries in by_capacity.values() for entry in entries
    ):
        pattern_counts[pattern] += count
    return pattern_counts


class _ActiveSet:
    """NNLS solver state: the active combinations, one per slot, and their optimal positive repeat counts.

    Adding or removing a combination is a rank-one update to the inverse Gram matrix. Updates are buffered and
    applied in batches.
    """

    def __init__(
        self, combinations: np.ndarray, histogram: np.ndarray, weights: np.ndarray
    ):
        self._combinations = combinations
        self._histogram = histogram
        self._weights = weights
        size = len(histogram)
        self._members = np.full(size, -1)
        self._lengths = np.zeros((size, 3), np.int64)
        self._counts = np.zeros(size)
        self._inverse = np.zeros((size, size))
        self._directions = np.zeros((64, size))
        self._scales = []

    def residual(self) -> np.ndarray:
        return self._histogram - np.bincount(
            self._lengths.ravel(), np.repeat(self._counts, 3), len(self._histogram)
        )

    def repeats(self) -> np.ndarray:
        occupied = self._members >= 0
        return np.bincount(
            self._members[occupied], self._counts[occupied], len(self._combinations)
        )

    def admit(self, combination: int) -> None:
        """Add a combination and step towards the unconstrained optimum, removing any whose count reaches zero."""
        lengths = self._combinations[combination]
        slot = self._members.argmin()
        column = self._weights * np.bincount(lengths, minlength=len(self._weights))
        inner_products = column[self._lengths].sum(axis=1)
        direction = self._inverse_times(inner_products)
        schur_complement = column[lengths].sum() - inner_products @ direction
        if schur_complement < 1e-9:
            return
        direction[slot] = -1
        target_counts = (
            self._counts - direction * (column @ self.residual()) / schur_complement
        )
        self._members[slot], self._lengths[slot] = combination, lengths
        self._add_outer(direction, 1 / schur_complement)

        while len(negative := np.flatnonzero(target_counts < 0)):
            step_sizes = self._counts[negative] / (
                self._counts[negative] - target_counts[negative]
            )
            self._counts += step_sizes.min() * (target_counts - self._counts)
            slot = negative[step_sizes.argmin()]
            direction = self._inverse_times(np.arange(len(target_counts)) == slot)
            target_counts -= direction * target_counts[slot] / direction[slot]
            self._members[slot], self._lengths[slot], target_counts[slot] = -1, 0, 0
            self._add_outer(direction, -1 / direction[slot])
        self._counts = target_counts

    def _inverse_times(self, sparse_vector: np.ndarray) -> np.ndarray:
        slots = np.flatnonzero(sparse_vector)
        pending = self._directions[: len(self._scales)]
        product = (
            sparse_vector[slots] @ self._inverse[slots]
            + (pending[:, slots] @ sparse_vector[slots] * self._scales) @ pending
        )
        return product * (self._members >= 0)

    def _add_outer(self, direction: np.ndarray, scale: float) -> None:
        self._directions[len(self._scales)] = direction
        self._scales.append(scale)
        if len(self._scales) == len(self._directions):
            self._inverse += (self._directions.T * self._scales) @ self._directions
            self._scales = []
