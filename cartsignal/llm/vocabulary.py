"""Vocabularies as minimal acyclic transducers: automata that map each word to its place in the sorted list.

Words that share a beginning share states, and so do words that share an ending. Each arc carries the number of words
that sort before those behind it; the sum along a word's path is its ordinal. Whole columns of words go through the
automaton together, one byte of all of them at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cartsignal.llm.text import mix
from cartsignal.llm.tokens import ragged

_FINAL = np.uint64(0xA0761D6478BD642F)
_ARC = np.uint64(0xE7037ED1A0B428DB)


def _join(columns: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate(columns) if columns else np.zeros(0, dtype=dtype)


@dataclass
class Transducer:
    """``arcs`` holds state and byte of each arc, sorted; ``targets`` and ``outputs`` belong to the arcs."""

    root: int
    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Transducer:
        """The transducer of distinct words in the order of their bytes, given end to end."""
        lengths = np.diff(offsets)
        word = np.arange(len(lengths))
        node = np.zeros(len(lengths), dtype=np.int64)
        levels = [(np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.uint8))]  # parent and byte of each node
        finals = [np.zeros(1, dtype=bool)]
        while True:  # the tree of common beginnings, level by level
            depth = len(levels) - 1
            ends = lengths[word] == depth
            finals[-1][node[ends]] = True
            word, node = word[~ends], node[~ends]
            if not len(word):
                break
            byte = data[offsets[word] + depth]
            new = np.append(True, (node[1:] != node[:-1]) | (byte[1:] != byte[:-1]))
            levels.append((node[new], byte[new]))
            node = np.cumsum(new) - 1
            finals.append(np.zeros(node[-1] + 1, dtype=bool))

        # equal subtrees become one state, from the last level up
        marks: list[np.ndarray] = [None] * len(levels)
        sizes: list[np.ndarray] = [None] * len(levels)
        for i in range(len(levels) - 1, -1, -1):
            marks[i], sizes[i] = finals[i] * _FINAL, finals[i].astype(np.int64)
            if i + 1 < len(levels):
                parent, byte = levels[i + 1]
                first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
                arc = mix(marks[i + 1] * _ARC + byte + np.uint64(1))
                marks[i][parent[first]] += np.add.reduceat(arc, first)
                sizes[i][parent[first]] += np.add.reduceat(sizes[i + 1], first)
            marks[i] = mix(marks[i])
        _, chosen, state = np.unique(np.concatenate(marks), return_index=True, return_inverse=True)
        begins = np.cumsum([0, *map(len, marks)])
        kept = np.zeros(begins[-1], dtype=bool)
        kept[chosen] = True
        arcs, targets, outputs = [], [], []
        for i, (parent, byte) in enumerate(levels[1:]):
            before = np.cumsum(sizes[i + 1]) - sizes[i + 1]
            first = np.append(True, parent[1:] != parent[:-1])
            before = before - before[first][np.cumsum(first) - 1] + finals[i][parent]
            used = kept[begins[i] + parent]
            arcs.append((state[begins[i] + parent[used]].astype(np.uint64) << np.uint64(8)) | byte[used])
            targets.append(state[begins[i + 1] : begins[i + 2]][used].astype(np.int32))
            outputs.append(before[used].astype(np.int32))
        arcs = _join(arcs, np.uint64)
        order = np.argsort(arcs)
        final = np.concatenate(finals)[chosen]
        return cls(int(state[0]), arcs[order], _join(targets, np.int32)[order], _join(outputs, np.int32)[order], final)

    def ordinals(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The ordinal of each word, or -1 if the vocabulary lacks it."""
        out = np.full(len(offsets) - 1, -1, dtype=np.int64)
        at, end = offsets[:-1], offsets[1:]
        word, state = np.arange(len(out)), np.full(len(out), self.root, dtype=np.int64)
        total = np.zeros(len(out), dtype=np.int64)
        while len(word):
            done = at == end
            accepted = done & self.final[state]
            out[word[accepted]] = total[accepted]
            word, state, total, at, end = (x[~done] for x in (word, state, total, at, end))
            if not len(self.arcs):
                break
            key = (state.astype(np.uint64) << np.uint64(8)) | data[at]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            known = self.arcs[arc] == key
            arc = arc[known]
            word, at, end = word[known], at[known] + 1, end[known]
            state, total = self.targets[arc].astype(np.int64), total[known] + self.outputs[arc]
        return out

    def words(self, ordinals: np.ndarray) -> list[bytes]:
        """The words with these ordinals."""
        place = ((self.arcs >> np.uint64(8)) << np.uint64(32)) | self.outputs.astype(np.uint64)
        word, state, rest = np.arange(len(ordinals)), np.full(len(ordinals), self.root), ordinals.astype(np.int64)
        steps = []
        while len(word):
            on = ~(self.final[state] & (rest == 0))
            word, state, rest = word[on], state[on], rest[on]
            arc = np.searchsorted(place, (state.astype(np.uint64) << np.uint64(32)) | rest.astype(np.uint64), side="right") - 1
            steps.append((word, self.arcs[arc].astype(np.uint8)))
            state, rest = self.targets[arc].astype(np.int64), rest - self.outputs[arc]
        owner, byte = _join([x for x, _ in steps], np.int64), _join([x for _, x in steps], np.uint8)
        spelled = byte[np.argsort(owner, kind="stable")].tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(ordinals)))
        return [spelled[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=False)]

    #: Columns of a table that holds transducers.
    COLUMNS = "root int, arcs binary, targets binary, outputs binary, final binary"

    def to_row(self) -> dict:
        return {"root": self.root} | {k: getattr(self, k).tobytes() for k in ("arcs", "targets", "outputs", "final")}

    @classmethod
    def from_row(cls, row: dict) -> Transducer:
        kinds = {"arcs": np.uint64, "targets": np.int32, "outputs": np.int32, "final": bool}
        return cls(row["root"], *(np.frombuffer(row[k], dtype=kind) for k, kind in kinds.items()))


def spans_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some spans end to end, and where each begins."""
    lengths = ends - starts
    return data[ragged(starts, lengths)], np.concatenate([[0], np.cumsum(lengths)])
