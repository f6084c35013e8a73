"""Plan sequence packing from a histogram of chunk lengths.

The method is from Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate the
combinations of a few lengths that fill a sequence, then solve for each combination's repeat count with
non-negative least squares. The cost depends on the sequence length, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Allocation(NamedTuple):
    """An assignment of ``count`` chunks of one ``length``, starting at rank ``first``, to consecutive sequences.

    Every sequence receives ``each`` chunks. A chunk contributes ``take`` tokens starting at offset ``skip``, which
    is the whole chunk unless it is split.
    """

    length: int
    first: int
    count: int
    first_sequence: int
    each: int
    skip: int
    take: int


def plan_sequences(
    histogram: np.ndarray,
    max_depth: int = 3,
    num_bins: int = 512,
    max_padding: float = 1.0,
) -> list[Allocation]:
    """Allocate ``histogram[n]`` chunks of each length ``n`` to sequences. The last index is the sequence length.

    Lengths are rounded up to one of ``num_bins`` sizes to form combinations of up to ``max_depth`` chunks. Chunks
    left over by the rounded solution are packed best-fit decreasing at their exact lengths. They are limited to
    the number of sequences needed at a padding ratio of ``max_padding``, and are split if they do not fit.
    """
    seq_len = len(histogram) - 1
    bin_width = -(-seq_len // num_bins)
    capacity = seq_len // bin_width
    bin_counts = np.bincount(
        -(-np.arange(seq_len + 1) // bin_width), histogram, capacity + 1
    )[: capacity + 1].astype(np.int64)
    combinations = np.array(
        list(enumerate_packing_combinations(capacity, max_depth, capacity))
    )
    repeat_counts = solve_repeat_counts(combinations, bin_counts)

    plan = _PackingPlan(histogram)
    for index in np.argsort(-repeat_counts, kind="stable")[
        : np.count_nonzero(repeat_counts)
    ]:
        sizes = combinations[index][combinations[index] > 0]
        required = np.bincount(sizes, minlength=len(bin_counts))
        count = int(
            min(
                round(repeat_counts[index]),
                (bin_counts[sizes] // required[sizes]).min(),
            )
        )
        bin_counts -= count * required
        first_sequence = plan.open(count)
        for size in sizes.tolist():
            plan.give_longest(size * bin_width, count, first_sequence)
    _best_fit_remainder(plan, seq_len, max(1, seq_len - int(seq_len * max_padding)))
    return plan.allotments


def enumerate_packing_combinations(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield every non-increasing tuple of ``depth`` sizes that sums to ``total``. A size of 0 is an unused slot."""
    if depth == 0:
        yield ()
        return
    for size in range(min(total, max_size), -(-total // depth) - 1, -1):
        for rest in enumerate_packing_combinations(total - size, depth - 1, size):
            yield size, *rest


def solve_repeat_counts(combinations: np.ndarray, bin_counts: np.ndarray) -> np.ndarray:
    """Solve for the repeat count of each combination that best matches ``bin_counts``, weighted by token count.

    Uses the Lawson-Hanson active-set method. Only the few columns in use are materialized, never the full
    matrix, so the solution is sparse and the rounding error is small.
    """
    weights = np.arange(len(bin_counts)) / (len(bin_counts) - 1)
    target = weights * bin_counts
    support = np.empty(0, np.int64)
    coeffs = np.empty(0)
    columns = np.empty((0, len(bin_counts)))
    gram = np.empty((0, 0))
    for _ in range(4 * len(bin_counts)):
        gains = (weights * (target - coeffs @ columns))[combinations].sum(axis=1)
        gains[support] = 0
        best = gains.argmax()
        if gains[best] <= 1e-7 * target.max():
            break
        columns = np.vstack(
            [
                columns,
                weights * np.bincount(combinations[best], minlength=len(bin_counts)),
            ]
        )
        support = np.append(support, best)
        coeffs = np.append(coeffs, 0)
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ columns[-1]
        # Step towards the unconstrained solution, dropping each column whose coefficient reaches zero.
        while ((unconstrained := np.linalg.solve(gram, columns @ target)) < 0).any():
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = (
                coeffs[negative_indices] / (coeffs - unconstrained)[negative_indices]
            )
            keep_mask = np.arange(len(support)) != negative_indices[step_sizes.argmin()]
            coeffs = (coeffs + step_sizes.min() * (unconstrained - coeffs)).clip(0)[
                keep_mask
            ]
            support = support[keep_mask]
            columns = columns[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        coeffs = unconstrained
    return np.bincount(support, coeffs, len(combinations))


class _PackingPlan:
    def __init__(self, histogram: np.ndarray):
        self.left: list[int] = histogram.tolist()
        self.allotments: list[Allocation] = []
        self._sequences = 0

    def open(self, count: int) -> int:
        """Reserve ``count`` new sequences and return the id of the first."""
        self._sequences += count
        return self._sequences - count

    def give_longest(
        self, max_length: int, num_sequences: int, first_sequence: int
    ) -> None:
        """Assign one chunk to each sequence, using the longest remaining chunks up to ``max_length``."""
        while num_sequences:
            if num_assigned := min(num_sequences, self.left[max_length]):
                self.left[max_length] -= num_assigned
                self.allotments.append(
                    Allocation(
                        max_length,
                        self.left[max_length],
                        num_assigned,
                        first_sequence,
                        1,
                        0,
                        max_length,
                    )
                )
            max_length = max_length - 1
            num_sequences = num_sequences - num_assigned
            first_sequence = first_sequence + num_assigned


def _best_fit_remainder(plan: _PackingPlan, seq_len: int, min_fill: int) -> None:
    """Pack the remaining chunks best-fit, in ranges of equal-length chunks and of sequences with equal free space.

    Once the sequence budget is used up, a chunk that fits nowhere is split to fill the largest free space, and its
    remainder is requeued.
    """
    sequence_budget = -(
        -sum(length * remaining for length, remaining in enumerate(plan.left))
        // min_fill
    )
    # Indexed by the number of unassigned tokens per chunk. Entries are (full length, first rank, chunk count).
    pending = [
        [(length, 0, remaining)] if remaining else []
        for length, remaining in enumerate(plan.left)
    ]
    free_ranges: list[tuple[int, int, int]] = []
    for size in range(seq_len, 0, -1):
        while pending[size]:
            length, first_rank, remaining = pending[size].pop()
            index = bisect_left(free_ranges, (size,))
            if index < len(free_ranges) or not sequence_budget:
                free_space, first_sequence, num_available = free_ranges.pop(
                    min(index, len(free_ranges) - 1)
                )
            else:
                free_space = seq_len
                num_available = min(
                    sequence_budget, max(1, remaining // (seq_len // size))
                )
                first_sequence = plan.open(num_available)
                sequence_budget = sequence_budget - num_available
            take = min(size, free_space)
            per_sequence = min(free_space // take, remaining)
            num_filled = min(num_available, remaining // per_sequence)
            count = num_filled * per_sequence
            plan.allotments.append(
                Allocation(
                    length,
                    first_rank,
                    count,
                    first_sequence,
                    per_sequence,
                    length - size,
                    take,
                )
            )
            if count < remaining:
                pending[size].append((length, first_rank + count, remaining - count))
            if take < size:
                pending[size - take].append((length, first_rank, count))
            if free_space > per_sequence * take:
                insort(
                    free_ranges,
                    (free_space - per_sequence * take, first_sequence, num_filled),
                )
            if num_filled < num_available:
                insort(
                    free_ranges,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_available - num_filled,
                    ),
                )
