"""A double-array trie (Aoe, 1989) with prefix search vectorized over start positions."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

NO_ID = -1


class DoubleArrayTrie(NamedTuple):
    """A trie that maps byte strings to integers.

    State `s` transitions on byte `b` to `t = base[s] + b` if `check[t] == s`. A key ending at `t` maps to `value[t]`.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        labels = defaultdict(set)
        for key in entries:
            for length, byte in enumerate(key):
                labels[key[:length]].add(byte)
        bases = _assign_base_offsets(labels)
        states = {
            prefix + bytes([byte]): bases[prefix] + byte
            for prefix in labels
            for byte in labels[prefix]
        }
        states[b""] = 0
        size = max(bases.values(), default=0) + 256
        trie = cls(
            np.zeros(size, np.int32),
            np.full(size, NO_ID, np.int32),
            np.full(size, NO_ID, np.int32),
        )
        slots = list(states.values())
        trie.base[slots] = [bases.get(prefix, 0) for prefix in states]
        trie.check[slots] = [
            states[prefix[:-1]] if prefix else NO_ID for prefix in states
        ]
        trie.value[slots] = [entries.get(prefix, NO_ID) for prefix in states]
        return trie

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Run a common-prefix search from each start position.

        Entry `[n - 1, i]` is the value of the `n`-byte key at `starts[i]`, or `NO_ID` if there is no such key
        within `max_lengths[i]` bytes.
        """
        matches = []
        active = np.arange(len(starts))
        states = np.zeros(len(starts), np.int32)
        while len(active) or not matches:
            next_states = self.base[states] + data[starts[active] + len(matches)]
            has_transition = self.check[next_states] == states
            active = active[has_transition]
            states = next_states[has_transition]
            matches.append(np.full(len(starts), NO_ID, np.int32))
            matches[-1][active] = self.value[states]
            can_extend = max_lengths[active] > len(matches)
            active = active[can_extend]
            states = states[can_extend]
        return np.stack(matches)


def _assign_base_offsets(labels: Mapping[bytes, set[int]]) -> dict[bytes, int]:
    """Assign each state a base offset that maps its children to free slots.

    States are placed in descending order of fan-out, so that those with fewer children fill the gaps.
    """
    bases = {}
    used = bytearray(256 * (len(labels) + 2))
    prefixes_by_fanout = sorted(labels, key=lambda prefix: -len(labels[prefix]))
    for _, prefixes in groupby(prefixes_by_fanout, lambda prefix: len(labels[prefix])):
        slot = 255
        for prefix in prefixes:
            min_label = min(labels[prefix])
            slot = used.find(0, slot + 1)
            while any(used[slot - min_label + byte] for byte in labels[prefix]):
                slot = used.find(0, slot + 1)
            bases[prefix] = slot - min_label
            for byte in labels[prefix]:
                used[slot - min_label + byte] = 1
    return bases
