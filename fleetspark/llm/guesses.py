"""Estimate the guessing entropy of a string, in bits.

As in Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016), the attacker is assumed to know the
structure of the string: a concatenation of words, dates, repeats, keyboard walks and brute-force spans.
Dynamic programming finds the minimum-cost segmentation. Pattern length is unbounded, and memory usage is
about 40 bytes per input character.
"""

import heapq
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from math import comb, inf, log2
from operator import attrgetter, eq
from typing import NamedTuple

import numpy as np

from fleetspark.llm.lexicon import Lexicon

# Common passwords and documentation placeholders, most likely first.
COMMON_WORDS = """
    password admin secret token test example changeme welcome letmein login default root user guest pass key
    api your my here none null true false undefined string value sample dummy placeholder redacted required
    hidden todo hello iloveyou monkey dragon master sunshine princess football baseball shadow superman
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column, layer is _SHIFTED_KEY_ROWS)
    for layer in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(layer)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_TURN_BITS = log2(2 * len(_ADJACENT_KEY_OFFSETS))
# Maps each pair of adjacent keys to their (row, column) offset and whether the shift state changes.
_KEY_TRANSITIONS = {
    (key, next_key): (step, shifted != next_shifted)
    for key, (row, column, shifted) in _KEY_POSITIONS.items()
    for next_key, (next_row, next_column, next_shifted) in _KEY_POSITIONS.items()
    if (step := (next_row - row, next_column - column)) in _ADJACENT_KEY_OFFSETS
}

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LEET_TABLE = str.maketrans("4@31!05$7", "aaeiiosst")
_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_YEAR = r"(?:19|20)?\d\d"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_PATTERN = re.compile(
    "|".join("[-/._]?".join(order) for order in _DATE_ORDERS), re.ASCII
)
_FULL_YEAR_PATTERN = re.compile(r"(?:19|20)\d\d", re.ASCII)

_MIN_PATTERN_LENGTH = 3
_BITS_PER_SEGMENT = 2.0
# Maximum keys that one end of a keyboard walk may leave to an adjacent segment; the other end is unconstrained.
_LOOSE_KEYS = 3
_EMPTY_WORD_MATCHES = np.empty((0, 3), np.int64)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class GuessModel:
    """Entropy estimator. ``words`` must be lowercase, most frequent first, and are ranked after ``COMMON_WORDS``.

    For a dictionary too large to hold in memory, pass precomputed ``word_matches`` with each value instead:
    (start, end, rank) rows for the matches in its ``plain_spelling``, sorted by start.
    """

    def __init__(self, words: Iterable[str] = ()):
        self._lexicon = Lexicon(
            (word, rank)
            for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words]), 1)
        )

    def bits(self, value: str, word_matches: np.ndarray = _EMPTY_WORD_MATCHES) -> float:
        if len(value) < 2:
            return sum(map(character_bits, value), 0.0)
        return self._cheapest(value, word_matches)[0][-1] - _BITS_PER_SEGMENT

    def segment(
        self, value: str, word_matches: np.ndarray = _EMPTY_WORD_MATCHES
    ) -> list[Segment]:
        """Return the minimum-cost segmentation of the value, with a small penalty per additional segment."""
        (costs, starts, kinds), segments, end = (
            self._cheapest(value, word_matches),
            [],
            len(value),
        )
        while end:
            segments.append(
                Segment(
                    kinds[end],
                    starts[end],
                    end,
                    costs[end] - costs[starts[end]] - _BITS_PER_SEGMENT,
                )
            )
            end = starts[end]
        return segments[::-1]

    def patterns(
        self, value: str, word_matches: np.ndarray = _EMPTY_WORD_MATCHES
    ) -> Iterator[Segment]:
        """Yield every pattern match that may cost less than brute force, sorted by start."""
        words = heapq.merge(
            self._lexicon.occurrences(plain_spelling(value)),
            (tuple(m.tolist()) for m in word_matches),
        )
        hits = (
            _words(value, words),
            self._repeats(value, word_matches),
            _find_dates(value),
            _find_keyboard_walks(value),
        )
        return heapq.merge(
            *hits, _sequences(value, 1), _sequences(value, -1), key=attrgetter("start")
        )

    def _cheapest(
        self, value: str, word_matches: np.ndarray
    ) -> tuple[array, array, list[str]]:
        """Return the DP tables: the minimum cost of each prefix, and the start and kind of its last segment."""
        costs = array("d", [0.0]) + array("d", [inf]) * len(value)
        starts = array("i", [0]) * (len(value) + 1)
        kinds = [""] * (len(value) + 1)
        patterns = self.patterns(value, word_matches)

        def update_min_cost(kind: str, start: int, end: int, bits: float) -> None:
            if (total := costs[start] + bits + _BITS_PER_SEGMENT) < costs[end]:
                costs[end], starts[end], kinds[end] = total, start, kind

        pattern = next(patterns, None)
        brute_start = 0
        brute_bits = 0.0
        for pos, character in enumerate(value):
            while pattern and pattern.start == pos:
                update_min_cost(*pattern)
                pattern = next(patterns, None)
            # Extend the current brute-force span unless starting a new one here costs less.
            if costs[pos] < costs[brute_start] + brute_bits:
                brute_start, brute_bits = pos, 0.0
            brute_bits += character_bits(character)
            update_min_cost("brute force", brute_start, pos + 1, brute_bits)
        return costs, starts, kinds

    def _repeats(self, value: str, word_matches: np.ndarray) -> Iterator[Segment]:
        word_starts = word_matches[:, 0].copy()
        for start, period, count in sorted(_find_repeats(value)):
            words = word_matches[
                slice(*word_starts.searchsorted((start, start + period)))
            ]
            bits = self.bits(
                value[start : start + period],
                words[words[:, 1] <= start + period] - (start, start, 0),
            )
            yield Segment("repeat", start, start + period * count, bits + log2(count))


def plain_spelling(value: str) -> str:
    """Lowercase the value and replace leetspeak digits and symbols with the letters they represent."""
    return value.translate(_LOWERCASE_TABLE).translate(_LEET_TABLE)


def character_bits(character: str) -> float:
    """Return log2 of the character's class size: digits, single-case letters, ASCII symbols or non-ASCII."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _words(
    value: str, occurrences: Iterable[tuple[int, int, int]]
) -> Iterator[Segment]:
    for start, end, rank in occurrences:
        word = value[start:end]
        num_substitutions = sum(ord(character) in _LEET_TABLE for character in word)
        yield Segment(
            "word",
            start,
            end,
            log2(rank) + num_substitutions + _capitalization_bits(word),
        )


def _find_repeats(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, period, repeat count) for each maximal run of a substring repeated two or more times.

    Such a run spans two consecutive multiples of its period, so only those positions are compared. Positions
    inside a known run whose period divides the current one are skipped.
    """
    known_period = np.ones(len(value), np.int32)
    known_end = np.zeros(len(value), np.int32)
    for period in range(1, len(value) // 2 + 1):
        is_equal = bytes(map(eq, value[::period], value[period::period]))
        index = 0
        while (index := is_equal.find(1, index)) >= 0:
            pos = index * period
            if pos + period < known_end[pos] and period % known_period[pos] == 0:
                end = int(known_end[pos])
            else:
                start = pos - _periodic_match_length(value, pos, period, -1)
                end = pos + period + _periodic_match_length(value, pos, period, 1)
                if (
                    end - start >= 2 * period
                    and value.find(value[start : start + period], start + 1)
                    == start + period
                ):
                    known_period[start:end], known_end[start:end] = period, end
                    yield start, period, (end - start) // period
            index = (end - 1) // period


def _periodic_match_length(value: str, pos: int, period: int, direction: int) -> int:
    """Count consecutive characters, forward or backward from ``pos``, that match those one period later."""
    limit = len(value) - pos - period if direction > 0 else pos
    matched = 0
    step = 1
    while step := min(step, limit - matched):
        start = pos + matched if direction > 0 else pos - matched - step
        if value.startswith(value[start : start + step], start + period):
            matched, step = matched + step, 2 * step
        else:
            limit, step = matched + step - 1, step // 2
    return matched


def _capitalization_bits(word: str) -> float:
    num_upper = sum(map(str.isupper, word))
    if not num_upper:
        return 0.0
    return (
        1.0
        if word.isupper() or (num_upper == 1 and word[0].isupper())
        else 1 + log2(comb(len(word), num_upper))
    )


def _find_dates(value: str) -> Iterator[Segment]:
    for digits in re.finditer(r"[0-9][-/._0-9]{3,}", value):
        for start in range(digits.start(), digits.end() - 3):
            if _FULL_YEAR_PATTERN.match(value, start):
                yield Segment("date", start, start + 4, log2(200))
            for end in range(start + 6, min(start + 10, digits.end()) + 1):
                if _DATE_PATTERN.fullmatch(value, start, end):
                    yield Segment(
                        "date",
                        start,
                        end,
                        log2(366 * 200) + 2 * (not value[start:end].isdigit()),
                    )


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, direction changes and shift state changes."""
    is_adjacent = bytes(map(_KEY_TRANSITIONS.__contains__, pairwise(value)))
    for walk in re.finditer(b"\1{%d,}" % (_MIN_PATTERN_LENGTH - 1), is_adjacent):
        first, last = walk.start(), walk.end() + 1
        moves = pairwise(
            [(None, False), *map(_KEY_TRANSITIONS.get, pairwise(value[first:last]))]
        )
        costs = (
            (step != prev_step) * _TURN_BITS + 2 * shift_change
            for (prev_step, _), (step, shift_change) in moves
        )
        cumulative_bits = array("d", accumulate(costs))
        for start in range(first, last - _MIN_PATTERN_LENGTH + 1):
            base_bits = (
                log2(len(_KEY_POSITIONS))
                + _TURN_BITS
                + 2 * _KEY_TRANSITIONS[value[start], value[start + 1]][1]
            )
            min_end = start + _MIN_PATTERN_LENGTH
            for end in range(
                (
                    min_end
                    if start <= first + _LOOSE_KEYS
                    else max(min_end, last - _LOOSE_KEYS)
                ),
                last + 1,
            ):
                transition_bits = (
                    cumulative_bits[end - 2 - first] - cumulative_bits[start - first]
                )
                yield Segment(
                    "keyboard walk",
                    start,
                    end,
                    base_bits + transition_bits + log2(end - start),
                )


def _sequences(value: str, step: int) -> Iterator[Segment]:
    """Yield ascending or descending character sequences, such as ``abcd`` or ``987``."""
    start = 0
    for end in range(1, len(value) + 1):
        if end == len(value) or ord(value[end]) - ord(value[end - 1]) != step:
            if end - start >= _MIN_PATTERN_LENGTH:
                yield Segment(
                    "sequence",
                    start,
                    end,
                    character_bits(value[start]) + 1 + log2(end - start),
                )
            start = end
