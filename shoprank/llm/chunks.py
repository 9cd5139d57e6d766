"""Work on texts through the distinct pieces they are made of."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

Value = TypeVar("Value")


class ChunkTable:
    """Values of distinct chunks, each computed once while it stays in the table.

    A Python worker keeps its table from one task to the next. Past ``limit`` chunks the table starts
    anew, so its memory is bounded whatever the texts hold.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence[Value]], limit: int = 400_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def values(self, chunks: list[str]) -> list[Value]:
        """The chunks' values, in the order of the chunks."""
        if new := {*chunks}.difference(self.known):
            if len(self.known) + len(new) > self.limit:
                self.known, new = {}, {*chunks}
            new = list(new)
            self.known.update(zip(new, self.compute(new), strict=True))
        return [self.known[c] for c in chunks]
