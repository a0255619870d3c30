"""A sorted vocabulary as a minimal acyclic transducer.

States are shared by all terms that end alike, so the machine is much smaller than the list of terms.  Every edge
carries the number of terms that come before those behind it; their sum along a term's path is its place in the list.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deskmetrics.llm.arrow_text import text_bytes


@dataclass
class Transducer:
    """``edges`` (ascending) are ``state * 256 + byte``; each leads to a state of ``targets`` and skips ``skipped`` terms."""

    start: int
    edges: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    final: np.ndarray

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> "Transducer":
        """Build the machine from distinct terms in ascending order."""
        known: dict[tuple, int] = {}  # a finished state: whether a term ends there, and its edges
        count: list[int] = []  # terms that each finished state accepts
        path: list[list] = [[False]]  # the states along the last term, still open
        last = b""

        def finish(depth: int) -> None:
            while len(path) > depth + 1:
                state = tuple(path.pop())
                number = known.setdefault(state, len(known))
                if number == len(count):
                    count.append(state[0] + sum(count[target] for _, target in state[1:]))
                path[-1].append((last[len(path) - 1], number))

        for term in terms:
            same = 0
            while same < min(len(term), len(last)) and term[same] == last[same]:
                same += 1
            finish(same)
            path += [[False] for _ in term[same:]]
            path[-1][0] = True
            last = term
        finish(0)
        start = known.setdefault(tuple(path[0]), len(known))
        edges, targets, skipped = [], [], []
        for state, number in known.items():
            before = int(state[0])
            for byte, target in state[1:]:
                edges.append(number * 256 + byte)
                targets.append(target)
                skipped.append(before)
                before += count[target]
        order = np.argsort(np.array(edges, np.int64))
        return cls(start, *(np.array(x, np.int64)[order] for x in (edges, targets, skipped)), np.array([s[0] for s in known], bool))

    def places(self, terms: pa.Array) -> np.ndarray:
        """The place of each term in the vocabulary (unknown: -1), all terms a byte further at a time."""
        data, offsets = text_bytes(terms)
        size = np.diff(offsets)
        state, place = np.full(len(size), self.start), np.zeros(len(size), np.int64)
        alive, depth = np.arange(len(size)), 0
        while True:
            ended = size[alive] == depth
            place[alive[ended & ~self.final[state[alive]]]] = -1
            alive = alive[~ended]
            if not len(alive):
                return place
            wanted = state[alive] * 256 + data[offsets[alive] + depth]
            at = np.minimum(np.searchsorted(self.edges, wanted), max(0, len(self.edges) - 1))
            found = self.edges[at] == wanted if len(self.edges) else np.zeros(len(alive), bool)
            place[alive[~found]] = -1
            alive, at, depth = alive[found], at[found], depth + 1
            state[alive] = self.targets[at]
            place[alive] += self.skipped[at]

    def pack(self) -> dict[str, bytes | int]:
        return {"start": self.start, **{name: getattr(self, name).tobytes() for name in ("edges", "targets", "skipped", "final")}}

    @classmethod
    def unpack(cls, row: dict) -> "Transducer":
        return cls(row["start"], *(np.frombuffer(row[name], np.int64) for name in ("edges", "targets", "skipped")),
                   np.frombuffer(row["final"], bool))
