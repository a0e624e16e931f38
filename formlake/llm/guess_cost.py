"""Estimate the number of guesses an attacker who knows common patterns needs to crack a password.

A value is segmented into dictionary words, dates, repeats, sequences, keyboard walks and brute-force spans. Each
match has a guess count, and dynamic programming finds the segmentation with the smallest product, following
Wheeler, "Low-Budget Password Strength Estimation" (2016). Costs are base-10 logarithms, so they are additive.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from typing import Any, NamedTuple

import numpy as np

from formlake.llm.repetitions import find_repetitions

MATCH_KINDS = ("brute_force", "word", "date", "repeat", "sequence", "keyboard")

# Common passwords, placeholders and words that follow "password" in prose or code, most likely first.
COMMON_WORDS = """
password admin secret test example changeme your none null true false default qwerty letmein welcome login
user root guest pass passwd token key api access here the my new old not set is was to change me enter insert
replace placeholder redacted hidden masked removed required optional missing invalid incorrect wrong correct
empty blank unknown undefined expired reset stored string text value name field input sample dummy fake demo
temp todo foo bar baz env config self this get read hash hashed encrypted secure strong weak short long super
master private public hello love iloveyou dragon monkey sunshine princess football baseball shadow summer
winter spring autumn hunter trustno freedom whatever computer internet database server system local host
""".split()

# The unshifted and shifted rows of a US keyboard. Each row starts half a key to the right of the one above.
KEYBOARD = ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD = ("!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")
# Maps leetspeak digits and symbols to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))", re.ASCII), math.log10(guesses))
    for pattern, guesses in (
        (_YEAR, 200),
        (f"{_YEAR}[-./]?{_MONTH}[-./]?{_DAY}", 200 * 365),
        (
            rf"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})[-./]?(?:{_YEAR}|\d\d)",
            2 * 200 * 365,
        ),
    )
]
# The attacker also has to guess which kind of match comes next.
_CONCATENATION_COST = math.log10(6)
_MATCH_DTYPE = np.dtype(
    [("end", np.int32), ("start", np.int32), ("cost", np.float64), ("kind", np.uint8)]
)


class PatternMatch(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


class GuessCostEstimator:
    """Estimates password guess costs using a dictionary of ``words``, in the order an attacker would try them."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._ranks = {
            word.lower(): rank
            for rank, word in reversed(list(enumerate(words, start=1)))
        }
        self._beginnings = {
            word[:length] for word in self._ranks for length in range(1, len(word) + 1)
        }

    def cheapest(
        self, value: str, cost_cache: dict[str, float] | None = None
    ) -> tuple[float, list[PatternMatch]]:
        """Return the minimum cost of ``value`` and its segmentation. ``cost_cache`` memoises costs of repeated units.

        The DP table is stored in flat arrays, so even a multi-megabyte value takes only dozens of bytes per character.
        """
        matches = self.patterns(value, cost_cache)
        packed = np.fromiter(
            (
                (end, start, cost, MATCH_KINDS.index(kind))
                for kind, start, end, cost in matches
            ),
            _MATCH_DTYPE,
        )
        matches_by_end = map(packed.item, np.argsort(packed["end"], kind="stable"))
        next_match = next(matches_by_end, None)
        char_cost = brute_force_cost(value)
        brute_force_start = 0
        # For each prefix: its minimum cost, and the start and kind of its last match.
        costs = array("d", [-_CONCATENATION_COST])
        starts = array("i", [0])
        kinds = bytearray(1)
        for end in range(1, len(value) + 1):
            # Every character has the same brute-force cost, so only the best start for a brute-force span is tracked.
            if costs[end - 1] < costs[brute_force_start] + char_cost * (
                end - 1 - brute_force_start
            ):
                brute_force_start = end - 1
            best = (
                costs[brute_force_start] + char_cost * (end - brute_force_start),
                brute_force_start,
                0,
            )
            while next_match and next_match[0] == end:
                _, start, cost, kind = next_match
                best = min(best, (costs[start] + cost, start, kind))
                next_match = next(matches_by_end, None)
            costs.append(best[0] + _CONCATENATION_COST)
            starts.append(best[1])
            kinds.append(best[2])

        segments, end = [], len(value)
        while end:
            segments.append(
                PatternMatch(
                    MATCH_KINDS[kinds[end]],
                    starts[end],
                    end,
                    costs[end] - costs[starts[end]] - _CONCATENATION_COST,
                )
            )
            end = starts[end]
        return max(costs[-1], 0.0), segments[::-1]

    def patterns(
        self, value: str, cost_cache: dict[str, float] | None = None
    ) -> Iterator[PatternMatch]:
        """Return all pattern matches in ``value``. Matches may overlap."""
        repeats = self._repeats(value, {} if cost_cache is None else cost_cache)
        return chain(
            repeats,
            self._words(value),
            _find_dates(value),
            _find_sequences(value),
            _find_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[PatternMatch]:
        lower = value.translate(
            {ord(character): character.lower()[0] for character in set(value)}
        )
        for variant in dict.fromkeys([lower, lower.translate(LEET_SUBSTITUTIONS)]):
            for start in range(len(value)):
                end = start + 1
                while (
                    end <= len(value)
                    and (word := variant[start:end]) in self._beginnings
                ):
                    if word in self._ranks:
                        n_substitutions = sum(
                            decoded != original
                            for decoded, original in zip(word, lower[start:end])
                        )
                        guesses = (
                            self._ranks[word]
                            * _count_case_variants(value[start:end])
                            * 2**n_substitutions
                        )
                        yield PatternMatch("word", start, end, math.log10(guesses))
                    end += 1

    def _repeats(
        self, value: str, cost_cache: dict[str, float]
    ) -> Iterator[PatternMatch]:
        for start, end, period in find_repetitions(value):
            unit = value[start : start + period]
            n_repeats = (end - start) // period
            if unit not in cost_cache:
                cost_cache[unit] = self.cheapest(unit, cost_cache)[0]
            yield PatternMatch(
                "repeat",
                start,
                start + period * n_repeats,
                cost_cache[unit] + math.log10(n_repeats),
            )


def brute_force_cost(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes that ``value`` uses."""
    classes = (
        (str.islower, 26),
        (str.isupper, 26),
        (str.isdigit, 10),
        (lambda character: not character.isalnum(), 33),
    )
    return math.log10(
        sum(size for predicate, size in classes if any(map(predicate, set(value))))
        or 100
    )


def _count_case_variants(word: str) -> int:
    n_uppercase = sum(map(str.isupper, word))
    return 2 if word.istitle() or word.isupper() else math.comb(len(word), n_uppercase)


def _find_dates(value: str) -> Iterator[PatternMatch]:
    return (
        PatternMatch("date", *match.span(1), cost)
        for pattern, cost in _DATE_PATTERNS
        for match in pattern.finditer(value)
    )


def _stretches(steps: Iterable, key=None) -> Iterator[tuple[int, int, Any, int]]:
    """Yield ``(start, length, key, n_directions)`` for each run of two or more ``steps`` with the same truthy ``key``.

    ``n_directions`` is one plus the number of direction changes within the run.
    """
    start = 0
    for group_key, group in groupby(steps, key):
        length, n_directions, previous = 0, 0, None
        for step in group:
            length = length + 1
            n_directions = n_directions + (step != previous)
            previous = step
        if group_key and length >= 2:
            yield start, length, group_key, n_directions
        start += length


def _find_sequences(value: str) -> Iterator[PatternMatch]:
    for start, length, step, _ in _stretches(
        ord(right) - ord(left) for left, right in pairwise(value)
    ):
        if abs(step) <= 2:
            alphabet_size = 10 if value[start].isdigit() else 26
            yield PatternMatch(
                "sequence",
                start,
                start + length + 1,
                math.log10(4 * alphabet_size * length),
            )


def _find_keyboard_walks(value: str) -> Iterator[PatternMatch]:
    moves = (
        prev and curr and (curr[0] - prev[0], curr[1] - prev[1])
        for prev, curr in pairwise(map(_KEY_POSITIONS.get, value))
    )
    for start, length, _, n_directions in _stretches(
        moves, _NEIGHBOUR_OFFSETS.__contains__
    ):
        cost = math.log10(len(_KEY_POSITIONS) * length) + n_directions * math.log10(
            len(_NEIGHBOUR_OFFSETS)
        )
        yield PatternMatch("keyboard", start, start + length + 1, cost)
