"""Task-local matching that checks whether a line shares a template with enough other lines in its leaf.

A set of lines shares a template if and only if they all match at enough token positions. The positions at which two
lines match are stored as an integer bitmask, so the positions common to several lines are the AND of their masks.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np

# Extra matches, beyond ``min_documents``, to check before reading the rest. When there are many near-duplicates,
# this fast path resolves almost every line.
FIRST_TRY = 8


class Line(NamedTuple):
    """A distinct line. ``rows`` lists the input rows that contain it, capped at the recurrence threshold."""

    wording: int
    tokens: np.ndarray
    constants: int
    rows: Sequence[int]
    first_id: float


class Match(NamedTuple):
    """Rows that match a line at the same ``positions``, and whether any precedes the line's first document."""

    positions: int
    rows: frozenset[int]
    is_earlier: bool


class Block:
    """A group of lines from one leaf, sorted by first document id."""

    def __init__(self, lines: Iterable[Line]):
        self.lines = sorted(lines, key=lambda line: line.first_id)
        self._tokens = np.array([line.tokens for line in self.lines])

    def matches(self, line: Line) -> Iterable[Match]:
        """Yield the template matches for a line from the same leaf, including itself if it is in this block."""
        is_equal = self._tokens == line.tokens
        for i in np.flatnonzero(is_equal.sum(axis=1) >= line.constants):
            other = self.lines[i]
            positions = int.from_bytes(np.packbits(is_equal[i]).tobytes())
            yield Match(
                positions, frozenset(other.rows), other.first_id < line.first_id
            )


@dataclass(frozen=True)
class RecurrenceRule:
    """The document count at which a template recurs, and the line length above which one earlier match suffices."""

    min_documents: int
    long_tokens: int

    def merge(self, matches: Iterable[Match]) -> list[Match]:
        """Merge matches with the same positions, accumulating rows only until ``min_documents`` is reached."""
        merged: dict[int, Match] = {}
        for match in matches:
            existing = merged.get(match.positions, match)
            rows = (
                existing.rows
                if len(existing.rows) >= self.min_documents
                else existing.rows | match.rows
            )
            merged[match.positions] = Match(
                match.positions, rows, existing.is_earlier or match.is_earlier
            )
        return list(merged.values())

    def judge(
        self, matches: Iterable[Match], n_tokens: int, min_constants: int
    ) -> tuple[bool, bool]:
        """Return the ``(recurs, is_preceded)`` flags for a line.

        ``recurs`` means the line has a recurring template, and ``is_preceded`` that an earlier document shares a
        recurring or long template with it. ``is_preceded`` alone decides the outcome, so the search stops once it
        is true, even if ``recurs`` has not been fully evaluated.
        """
        matches = iter(matches)
        is_long = n_tokens > self.long_tokens
        initial = list(islice(matches, self.min_documents + FIRST_TRY))
        recurs, is_preceded = self._verdict(initial, is_long, min_constants)
        remaining = [] if is_preceded else self.merge(matches)
        return (
            self._verdict(initial + remaining, is_long, min_constants)
            if remaining
            else (recurs, is_preceded)
        )

    def _verdict(
        self, matches: list[Match], is_long: bool, min_constants: int
    ) -> tuple[bool, bool]:
        recurs = self._recurs(-1, frozenset(), matches, min_constants)
        earlier = [match for match in matches if match.is_earlier]
        if is_long:
            return recurs, bool(earlier)
        return recurs, recurs and any(
            self._recurs(m.positions, m.rows, matches, min_constants) for m in earlier
        )

    def _recurs(
        self,
        positions: int,
        rows: frozenset[int],
        matches: list[Match],
        min_constants: int,
    ) -> bool:
        """Check whether the template that ``rows`` share at ``positions`` recurs, as is or with more wildcards."""
        partial_matches = []
        for match in matches:
            common_positions = positions & match.positions
            if common_positions == positions:
                rows |= match.rows
                if len(rows) >= self.min_documents:
                    return True
            elif common_positions.bit_count() >= min_constants:
                partial_matches.append(match)
        if len(rows) >= self.min_documents:
            return True
        return len(
            rows.union(*(match.rows for match in partial_matches))
        ) >= self.min_documents and any(
            self._recurs(
                positions & match.positions,
                rows | match.rows,
                partial_matches[i + 1 :],
                min_constants,
            )
            for i, match in enumerate(partial_matches)
            if not match.rows <= rows
        )
