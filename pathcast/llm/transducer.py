"""A minimal acyclic transducer that maps each term of a sorted list to its place in the list."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Transducer:
    """Terms as paths of bytes through shared states; the steps of a path add up to the term's ordinal.

    ``steps`` holds ``state * 256 + byte`` of every step in rising order,
    ``targets`` the state that it leads to and ``skipped`` the number of terms
    that come before all terms taking this step from the same state.
    """

    def __init__(self, steps: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray, start: int):
        self.steps, self.targets, self.skipped, self.final, self.start = steps, targets, skipped, final, start

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> "Transducer":
        """From distinct terms in byte order.

        A state is finished once the terms leave its prefix. Finished states with
        the same steps and the same finality are one state, so the result is minimal.
        """
        known: dict[tuple, int] = {}
        path: list[list] = [[False, []]]  # per open state: is it final, and its steps (byte, target)
        before = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, steps = path.pop()
                state = known.setdefault((final, tuple(steps)), len(known))
                path[-1][1].append((before[len(path) - 1], state))

        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(before, term)) if a != b), min(len(before), len(term)))
            close(shared)
            path += [[False, []] for _ in term[shared:]]
            path[-1][0] = True
            before = term
        close(0)
        start = known.setdefault((path[0][0], tuple(path[0][1])), len(known))
        # states are numbered from the ends of terms, so a step always leads to a counted one
        below = np.zeros(len(known), np.int64)
        rows = []
        for (final, steps), state in known.items():
            count = int(final)
            for byte, target in steps:
                rows.append((state * 256 + byte, target, count))
                count += int(below[target])
            below[state] = count
        table = np.array(rows, np.int64).reshape(-1, 3)
        return cls(*table[np.argsort(table[:, 0])].T, np.array([final for final, _ in known], bool), start)

    def __len__(self) -> int:
        return len(self.final)

    def ordinals(self, terms: list[bytes]) -> np.ndarray:
        """The place of each term among the listed ones, -1 if it is not listed.

        All terms take their next byte together.
        """
        result = np.full(len(terms), -1, np.int64)
        lengths = np.fromiter(map(len, terms), np.int64, len(terms))
        if not len(terms) or not len(self.steps):
            result[(lengths == 0) & bool(self.final[self.start])] = 0
            return result
        codes = np.frombuffer(b"".join(terms), np.uint8)
        starts = np.cumsum(lengths) - lengths
        at, state = np.arange(len(terms)), np.full(len(terms), self.start)
        total, depth = np.zeros(len(terms), np.int64), 0
        while len(at):
            ended = lengths[at] == depth
            accepted = ended & self.final[state]
            result[at[accepted]] = total[accepted]
            at, state, total = at[~ended], state[~ended], total[~ended]
            step = state * 256 + codes[starts[at] + depth]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            found = self.steps[place] == step
            at, place, total = at[found], place[found], total[found]
            state, total, depth = self.targets[place], total + self.skipped[place], depth + 1
        return result

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.steps), len(self.final), self.start], np.int64)
        return b"".join(part.tobytes() for part in (sizes, self.steps, self.targets, self.skipped, self.final))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Transducer":
        steps, states, start = np.frombuffer(data, np.int64, 3)
        table = np.frombuffer(data, np.int64, 3 * steps, 24).reshape(3, -1)
        return cls(*table, np.frombuffer(data, bool, states, 24 * (steps + 1)), int(start))
