"""A minimal acyclic transducer: words to token ids in a file that tasks memory-map.

Words with equal endings share the states for them. Every arc carries how many
words sort before those behind it, so a walk along a word's bytes adds up to
the word's number, and the number finds its token ids in a separate list.
"""

from __future__ import annotations

import mmap
import struct
from array import array

FINAL = 0  # label of the arc that ends a word; no word contains byte 0
HEADER = struct.Struct("<4I")


class _State:
    __slots__ = ("arcs",)

    def __init__(self):
        self.arcs: list[tuple[int, _State | None]] = []


def _minimal_states(words: list[bytes]) -> _State:
    """Build the automaton from sorted distinct words, merging equal states as soon as they are complete."""
    known: dict[tuple, _State] = {}
    root = _State()
    path = [root]
    previous = b""

    def complete(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            signature = tuple((label, id(target)) for label, target in state.arcs)
            label, _ = path[-1].arcs[-1]
            path[-1].arcs[-1] = (label, known.setdefault(signature, state))

    for word in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        complete(shared)
        for byte in word[shared:]:
            state = _State()
            path[-1].arcs.append((byte, state))
            path.append(state)
        path[-1].arcs.insert(0, (FINAL, None))
        previous = word
    complete(0)
    return root


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """File content for a lexicon of words without byte 0 and their token ids."""
    words = sorted(entries)
    root = _minimal_states(words)
    order, numbers = [root], {id(root): 0}
    for state in order:
        for _, target in state.arcs:
            if target is not None and id(target) not in numbers:
                numbers[id(target)] = len(order)
                order.append(target)
    below: dict[int, int] = {}

    def count(state: _State) -> int:
        waiting = [state]
        while waiting:
            top = waiting[-1]
            missing = [t for _, t in top.arcs if t is not None and id(t) not in below]
            if missing:
                waiting.extend(missing)
            else:
                below[id(top)] = sum(1 if t is None else below[id(t)] for _, t in top.arcs)
                waiting.pop()
        return below[id(state)]

    count(root)
    labels, targets, skips, starts = bytearray(), array("I"), array("I"), array("I")
    for state in order:
        starts.append(len(labels))
        skipped = 0
        for label, target in state.arcs:
            labels.append(label)
            targets.append(0 if target is None else numbers[id(target)])
            skips.append(skipped)
            skipped += 1 if target is None else below[id(target)]
    starts.append(len(labels))
    offsets, ids = array("I", [0]), array("I")
    for word in words:
        ids.extend(entries[word])
        offsets.append(len(ids))
    head = HEADER.pack(len(order), len(labels), len(words), len(ids))
    padding = bytes(-len(labels) % 4)
    return b"".join([head, *(a.tobytes() for a in (starts, targets, skips, offsets, ids)), bytes(labels), padding])


class Lexicon:
    """Read-only view of a compiled lexicon file, shared by all tasks on a machine."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._bytes = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, arcs, words, ids = HEADER.unpack_from(self._bytes)
        view = memoryview(self._bytes)
        at = HEADER.size
        parts = []
        for length in (states + 1, arcs, arcs, words + 1, ids):
            parts.append(view[at : at + 4 * length].cast("I"))
            at += 4 * length
        self._starts, self._targets, self._skips, self._offsets, self._ids = parts
        self._labels_at = at

    def find(self, word: bytes) -> list[int] | None:
        """Token ids of a word, or None when the lexicon lacks it."""
        if FINAL in word:
            return None
        state = number = 0
        for byte in word + b"\0":
            base = self._labels_at
            arc = self._bytes.find(byte.to_bytes(), base + self._starts[state], base + self._starts[state + 1]) - base
            if arc < 0:
                return None
            number += self._skips[arc]
            state = self._targets[arc]
        return self._ids[self._offsets[number] : self._offsets[number + 1]].tolist()
