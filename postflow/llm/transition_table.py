"""A transducer compiled into a transition hash table for vectorized processing of text batches."""

import marshal
from collections.abc import Sequence

import numpy as np

from postflow.llm.batches import lengths_to_offsets
from postflow.llm.token_machine import START_STATE, TokenMachine

SLOT_BITS = 21

_CODE_BITS = 21
_COUNT_BITS = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# This marshal version serializes equal values to identical bytes.
_MARSHAL_VERSION = 2
PACKED_START_STATE = marshal.dumps(START_STATE, _MARSHAL_VERSION)


class TransitionTable:
    """Cache of a ``machine``'s transitions between serialized states, with their token counts.

    Any corpus visits only a small fraction of the possible states, so transitions are compiled
    lazily on first use. The table is cleared when full to bound memory usage.
    """

    def __init__(self, machine: TokenMachine, slot_bits: int = SLOT_BITS):
        self.machine = machine
        self._slot_bits = slot_bits
        self._lanes = 2**slot_bits // 8
        self._clear()

    def run(self, state: bytes, text: str) -> tuple[bytes, int]:
        """Consume ``text`` from ``state`` and return the final state and emitted token count."""
        emitted = 0
        for char in text:
            if self._is_full():
                self._clear()
            entry = self._entry(self._number(state) << _CODE_BITS | ord(char))
            state = self._states[entry >> _COUNT_BITS]
            emitted = emitted + entry % 2**_COUNT_BITS
        return state, emitted

    def run_all(self, texts: Sequence[str]) -> list[tuple[bytes, int]]:
        """Return the result of ``run`` from the start state for each text, in input order."""
        sorted_indices = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        results = {}
        for start in range(0, len(texts), self._lanes):
            batch_indices = sorted_indices[start : start + self._lanes]
            results.update(
                zip(batch_indices, self._in_lockstep([texts[i] for i in batch_indices]))
            )
        return [results[i] for i in range(len(texts))]

    def _in_lockstep(self, texts: list[str]) -> list[tuple[bytes, int]]:
        lengths = np.array([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(lengths)[:-1]
        state_ids = np.full(len(texts), self._number(PACKED_START_STATE), np.uint64)
        counts = np.zeros(len(texts), np.uint64)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            if self._is_full():
                current_states = [
                    self._states[state_id] for state_id in state_ids.tolist()
                ]
                self._clear()
                state_ids[:] = [self._number(state) for state in current_states]
            keys = state_ids[:num_active] << _CODE_BITS | code_points[step:].take(
                offsets[:num_active]
            )
            slots = (keys * np.uint64(_HASH_MULTIPLIER) >> 64 - self._slot_bits).view(
                np.int64
            )
            stored_keys, entries = self._slots.take(slots, axis=0).T
            misses = np.flatnonzero(stored_keys != keys)
            entries[misses] = [self._entry(key) for key in keys[misses].tolist()]
            state_ids[:num_active] = entries >> _COUNT_BITS
            counts[:num_active] += entries & 2**_COUNT_BITS - 1
        return list(
            zip(
                [self._states[state_id] for state_id in state_ids.tolist()],
                counts.tolist(),
            )
        )

    def _entry(self, key: int) -> int:
        """Return the packed (next state ID, count) for a packed (state ID, code point) key."""
        cells = self._cells
        index = 2 * (key * _HASH_MULTIPLIER % 2**64 >> 64 - self._slot_bits)
        while cells[index] and cells[index] != key:
            index = (index + 2) % len(cells)
        if not cells[index]:
            state = marshal.loads(self._states[key >> _CODE_BITS])
            state, count = self.machine.step(state, chr(key % 2**_CODE_BITS))
            state_id = self._number(marshal.dumps(state, _MARSHAL_VERSION))
            cells[index], cells[index + 1] = key, state_id << _COUNT_BITS | count
            self._size += 1
        return cells[index + 1]

    def _number(self, state: bytes) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _is_full(self) -> bool:
        return self._size > len(self._slots) // 2

    def _clear(self) -> None:
        """Reset the table. State ID 0 is reserved so that a key of 0 marks an empty slot."""
        self._slots = np.zeros((2**self._slot_bits, 2), np.uint64)
        self._cells = memoryview(self._slots.reshape(-1))
        self._size = 0
        self._states: list[bytes] = [b""]
        self._numbers: dict[bytes, int] = {}
