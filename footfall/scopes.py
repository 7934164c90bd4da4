"""Counting scopes: a label, a window length, a slide and a counting method."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Scope:
    """A trailing window of ``length_s`` seconds, refreshed every ``slide_s`` seconds.

    Windows are ``[end - length, end)`` with ``end`` a multiple of the slide in
    epoch seconds (UTC), shifted by ``offset_s`` (for example to tick from a
    service's start-up rather than from the epoch). ``exact`` scopes count
    distinct visitors exactly; the others estimate with a mergeable
    HyperLogLog sketch.
    """

    label: str
    length_s: int
    slide_s: int
    exact: bool = True
    offset_s: int = 0

    def __post_init__(self) -> None:
        if self.slide_s <= 0 or self.length_s <= 0 or self.length_s % self.slide_s:
            raise ValueError(f"{self.label}: the slide must be positive and divide the length")
        object.__setattr__(self, "offset_s", self.offset_s % self.slide_s)

    @property
    def panes_per_window(self) -> int:
        return self.length_s // self.slide_s


# The six scopes of the counts table, in id order (ids 1-6): label, length
# in seconds, slide in seconds, exact or estimated.
SCOPES: tuple[Scope, ...] = (
    Scope("last 5 seconds", 5, 1, True),
    Scope("last 1 minute", 60, 5, True),
    Scope("last 5 minutes", 300, 60, True),
    Scope("last 30 minutes", 1800, 60, True),
    Scope("last 1 hour", 3600, 300, False),
    Scope("last 1 day", 86400, 3600, False),
)

SCOPES_BY_LABEL = {s.label: s for s in SCOPES}


def scope(label: str) -> Scope:
    return SCOPES_BY_LABEL[label]
