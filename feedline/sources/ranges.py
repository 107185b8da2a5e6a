"""Ranges of contacts that a search can be narrowed to, and slices of equal load made of them.

A range holds the contacts modified within some time and, where a single
instant has too many of them, with ids within some bounds.  The service tells
how many contacts match a search, so a range can be halved until every part is
small, whatever the contacts' times are: after a bulk edit most contacts may
share one instant.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from feedline.layout import MODIFIED_PROPERTY

#: A slice is put together from parts of at most this share of it.
PARTS_PER_SLICE = 4
#: Ids are told apart by this many letters.
ID_LETTERS = 32
_FIRST, _LETTERS = 0x20, 0x60


def _number(text: str, length: int) -> int:
    """An id as a number that keeps the byte order of ids of plain characters."""
    value = 0
    for i in range(length):
        value = value * _LETTERS + (min(max(ord(text[i]) - _FIRST + 1, 1), _LETTERS - 1) if i < len(text) else 0)
    return value


def _text(value: int, length: int) -> str:
    digits = []
    for _ in range(length):
        value, digit = divmod(value, _LETTERS)
        digits.append(digit)
    out = ""
    for digit in reversed(digits):
        if digit == 0:
            break
        out += chr(digit + _FIRST - 1)
    return out


@dataclass(frozen=True)
class Range:
    """Contacts modified in ``[lo_ms, hi_ms)`` with ids in ``(after_id, to_id]``; a bound that is None is open."""

    lo_ms: int | None
    hi_ms: int | None
    after_id: str | None = None
    to_id: str | None = None

    def filters(self) -> list[dict]:
        bounds = [(MODIFIED_PROPERTY, "GTE", self.lo_ms), (MODIFIED_PROPERTY, "LT", self.hi_ms),
                  ("id", "GT", self.after_id), ("id", "LTE", self.to_id)]
        return [{"propertyName": name, "operator": operator, "value": str(value)}
                for name, operator, value in bounds if value is not None]

    @property
    def one_instant(self) -> bool:
        return self.lo_ms is not None and self.hi_ms == self.lo_ms + 1

    def halves(self) -> tuple[Range, Range] | None:
        """Both halves, by time or within one instant by id; None if there is nothing between the bounds."""
        if not self.one_instant:
            middle = (self.lo_ms + self.hi_ms) // 2
            return replace(self, hi_ms=middle), replace(self, lo_ms=middle)
        low, high = self.after_id or "", self.to_id
        length = max(len(low), len(high or "")) + 2
        top = _LETTERS ** length if high is None else _number(high, length)
        exact = _text((_number(low, length) + top) // 2, length)
        middle = next((exact[:n] for n in range(1, ID_LETTERS + 1)
                       if low < exact[:n] and (high is None or exact[:n] < high)), None)
        if middle is None:
            return None
        return replace(self, to_id=middle), replace(self, after_id=middle)

    def joined(self, following: Range) -> Range | None:
        """This range and the one right after it as one, if that is a single search."""
        if (self.lo_ms, self.hi_ms, self.to_id) == (following.lo_ms, following.hi_ms, following.after_id) and self.to_id:
            return replace(self, to_id=following.to_id)
        whole = not (self.after_id or self.to_id or following.after_id or following.to_id)
        return Range(self.lo_ms, following.hi_ms) if whole and self.hi_ms == following.lo_ms else None


def join_ranges(ranges: list[Range]) -> list[Range]:
    """The same contacts in as few searches as possible; the ranges follow one another."""
    out = ranges[:1]
    for part in ranges[1:]:
        joined = out[-1].joined(part)
        out[-1:] = [joined] if joined else [out[-1], part]
    return out


def equal_slices(count: Callable[[Range], int], whole: Range, slices: int, least: int = 100) -> list[list[Range]]:
    """Cut ``whole``, whose times are known, into about ``slices`` lists of ranges that hold about equally many contacts.

    A part that is too large is halved with one request for the count of its
    first half.  Adjoining parts then fill the slices one after the other, with
    ``least`` contacts or more each.  No slice holds more than twice the even
    share unless contacts that can't be told apart by time and id make it so.
    """
    total = count(whole)
    share = max(total / slices, least)
    parts, open_ = [], [(whole, total)]
    while open_:
        part, n = open_.pop()
        halves = part.halves() if PARTS_PER_SLICE * n > share and n > 1 else None
        if halves is None:
            parts.append((part, n))
            continue
        first = count(halves[0])
        open_ += [(halves[1], max(0, n - first)), (halves[0], first)]

    out: list[list[Range]] = [[]]
    held = 0
    for part, n in parts:
        if held and held + n > share:
            out.append([])
            held = 0
        held += n
        out[-1].append(part)
    return [join_ranges(own) for own in out]
