"""Token lookup in a fixed vocabulary. Arrow's ``index_in`` rehashes it for each batch; this index is built once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeshape.llm.batches import flatten_bytes, scramble

_PACKED_BYTES = 16
_MASKS = (255 * np.tri(_PACKED_BYTES + 1, _PACKED_BYTES, -1, np.uint8)).view(np.uint64)
_TOKENS_PER_CHUNK = 16_384


def _packed(tokens: pa.Array) -> np.ndarray:
    """Pack each token's bytes and length into two integers. Lossless only for tokens shorter than ``_PACKED_BYTES``."""
    data, offsets = flatten_bytes(tokens)
    padded = np.append(data, np.zeros(_PACKED_BYTES, np.uint8))
    windows = np.ndarray(len(data) + 1, f"V{_PACKED_BYTES}", padded, strides=(1,))
    packed = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    lengths = np.minimum(np.diff(offsets), _PACKED_BYTES)
    packed &= _MASKS.take(lengths, axis=0)
    packed.view(np.uint8)[:, -1] = lengths
    return packed


def _is_long_token(tokens: pa.Array) -> np.ndarray:
    return pc.binary_length(tokens).to_numpy() >= _PACKED_BYTES


class TokenIndex:
    """An exact-match hash index of distinct tokens. Collisions are resolved by chaining, in vocabulary order."""

    def __init__(self, tokens: pa.Array) -> None:
        self._packed = _packed(tokens)
        self._bits = len(tokens).bit_length() + 1
        is_long = _is_long_token(tokens)
        self._long_tokens = tokens.filter(is_long)
        self._long_places = np.append(np.flatnonzero(is_long), -1)
        hashes = self._hashes(self._packed)
        short_idx = np.flatnonzero(~is_long)
        hashes, positions = np.divmod(
            np.sort(hashes[short_idx] << self._bits | short_idx), 1 << self._bits
        )
        is_chain_head = np.diff(hashes, prepend=-1) > 0
        self._first = np.full(1 << self._bits, -1, np.int32)
        self._next = np.full(len(tokens), -1, np.int32)
        self._first[hashes[is_chain_head]] = positions[is_chain_head]
        self._next[positions[:-1]] = np.where(is_chain_head, -1, positions)[1:]

    def _hashes(self, packed: np.ndarray) -> np.ndarray:
        return (
            scramble(scramble(packed[:, 0]) + packed[:, 1]) >> 64 - self._bits
        ).view(np.int64)

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's position in the vocabulary, or -1 if it is not found."""
        positions = np.empty(len(tokens), np.int64)
        for start in range(0, len(tokens), _TOKENS_PER_CHUNK):
            packed = _packed(tokens[start : start + _TOKENS_PER_CHUNK])
            candidates = positions[start : start + _TOKENS_PER_CHUNK]
            candidates[:] = self._first[self._hashes(packed)]
            unresolved = np.flatnonzero(candidates >= 0)
            while len(unresolved):
                difference = self._packed.take(
                    candidates[unresolved], axis=0
                ) ^ packed.take(unresolved, axis=0)
                unresolved = unresolved[(difference[:, 0] | difference[:, 1]) > 0]
                candidates[unresolved] = self._next[candidates[unresolved]]
                unresolved = unresolved[candidates[unresolved] >= 0]
        long_idx = np.flatnonzero(_is_long_token(tokens))
        long_matches = (
            pc.index_in(tokens.take(long_idx), value_set=self._long_tokens)
            .fill_null(-1)
            .to_numpy()
        )
        positions[long_idx] = self._long_places[long_matches]
        return positions
