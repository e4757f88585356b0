"""A minimal acyclic transducer: a set of sorted terms that maps each one to its ordinal.

Terms share their common beginnings and endings, so a vocabulary takes a few bytes per term.
Each arc adds the number of terms that sort before every term behind it; the sum
over a path is the term's place in lexicographic order.
"""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

import numpy as np

from demandlens.llm.words import Words

FOLD = np.arange(256, dtype=np.int64)
FOLD[65:91] += 32


class Transducer:
    """Arcs sorted by state and byte: ``keys`` (state * 256 + byte), ``targets`` and ``skips``; ``final`` marks states that end terms."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, final: np.ndarray):
        self.keys, self.targets, self.skips, self.final = keys, targets, skips, final

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """Build from distinct, non-empty terms in ascending byte order.

        Only the states along the last term are open. A state is closed when no later term can
        reach it, and equal closed states become one.
        """
        states: dict[tuple, int] = {}
        path, last = [[False, []]], b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], states.setdefault((final, tuple(arcs)), len(states))))

        for term in terms:
            shared = len(commonprefix([last, term]))
            close(shared)
            path += [[False, []] for _ in term[shared:]]
            path[-1][0] = True
            last = term
        close(0)
        root = states.setdefault((path[0][0], tuple(path[0][1])), len(states))
        counts, keys, targets, skips = [], [], [], []
        for number, (final, arcs) in enumerate(states):  # targets come before the states that lead to them
            before = int(final)
            for byte, target in arcs:
                keys.append((root - number) * 256 + byte)  # the start is state 0
                targets.append(root - target)
                skips.append(before)
                before += counts[target]
            counts.append(before)
        order = np.argsort(np.array(keys, np.int64))
        final = np.array([final for final, _ in states], bool)[::-1]
        return cls(*(np.array(a, kind)[order] for a, kind in ((keys, np.int64), (targets, np.int32), (skips, np.int64))), final)

    def parts(self) -> list[bytes]:
        return [a.tobytes() for a in (self.keys, self.targets, self.skips, self.final)]

    @classmethod
    def from_parts(cls, parts: list[bytes]) -> Transducer:
        return cls(*(np.frombuffer(p, kind) for p, kind in zip(parts, (np.int64, np.int32, np.int64, bool))))

    def ordinals(self, words: Words, which: np.ndarray, begins: bool = False) -> np.ndarray:
        """Ordinal of each word in ``which``, with A-Z as a-z; -1 if it is no term. All words advance together.

        With ``begins``, a word has the ordinal of the shortest term that it begins with.
        """
        found = np.full(len(which), -1, np.int64)
        if not len(self.keys):
            return found
        here, at, end = np.arange(len(which)), words.start[which], words.end[which]
        state, total = np.zeros(len(which), np.int64), np.zeros(len(which), np.int64)
        while len(here):
            key = state * 256 + FOLD[words.data[at]]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            alive = np.flatnonzero(self.keys[arc] == key)
            arc, here, at, end = arc[alive], here[alive], at[alive] + 1, end[alive]
            state, total = self.targets[arc].astype(np.int64), total[alive] + self.skips[arc]
            done = at == end
            term = (done | begins) & self.final[state]
            found[here[term]] = total[term]
            done |= term
            here, at, end, state, total = here[~done], at[~done], end[~done], state[~done], total[~done]
        return found
