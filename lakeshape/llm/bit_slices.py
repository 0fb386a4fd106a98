"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil 2001).

A column of non-negative integers is stored as one row bitmap per bit position. The first array axis indexes
these bit slices, least significant first, and the last axis indexes each bitmap's 64-bit words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def to_bitmaps(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    packed = np.packbits(mask, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def _to_flags(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _count(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, keepdims=True, dtype=np.int64)


def _add_into(total: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Ripple-carry add into ``total``, which must be zeroed and have one more slice than the wider operand."""
    carry = total[-1]
    scratch = np.empty_like(total[-1])
    for bit, out in enumerate(total[:-1]):
        x, y = (
            operand[bit] if bit < len(operand) else np.uint64(0)
            for operand in (left, right)
        )
        np.bitwise_xor(x, y, out=scratch)
        np.bitwise_xor(scratch, carry, out=out)
        carry &= scratch
        carry |= np.bitwise_and(x, y, out=scratch)


def _sum_terms(terms: np.ndarray) -> np.ndarray:
    """Sum along the second axis using a tree reduction."""
    while (count := terms.shape[1]) > 1:
        half = count // 2
        sums = np.zeros((len(terms) + 1, count - half, *terms.shape[2:]), np.uint64)
        _add_into(sums[:, :half], terms[:, :half], terms[:, half : 2 * half])
        sums[:-1, half:] = terms[:, 2 * half :]
        terms = sums
    return terms[:, 0]


def select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indexes of the ``k`` eligible rows with the highest sums for each query.

    Slices are scanned from the most significant bit down, marking rows as selected, eliminated or tied at the
    cutoff. Rows still tied after the last slice have equal sums, and ties are broken by lowest row index.
    """
    top, tied = np.zeros_like(eligible), eligible
    for bit_slice in sums[::-1]:
        candidates = tied & bit_slice
        exceeds_k = _count(top | candidates) > k
        top = np.where(exceeds_k, top, top | candidates)
        tied = np.where(exceeds_k, candidates, tied & ~bit_slice)
    tie_mask = _to_flags(tied)
    return np.nonzero(
        _to_flags(top)
        | tie_mask & (tie_mask.cumsum(axis=-1, dtype=np.int32) <= k - _count(top))
    )


@dataclass(frozen=True)
class BitSlicedVectors:
    """Integer vectors stored as bit slices of each component's offset from its per-dimension minimum."""

    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> BitSlicedVectors:
        """Build bit slices from a matrix with one vector per row."""
        minimums = vectors.min(axis=0)
        offsets = np.ascontiguousarray((vectors - minimums).T)
        bit_positions = range(max(1, int(offsets.max()).bit_length()))
        return cls(
            minimums,
            np.stack([to_bitmaps(offsets >> bit & 1 == 1) for bit in bit_positions]),
        )

    def weighted_sums(self, queries: np.ndarray) -> np.ndarray:
        """Compute bit-sliced inner products, up to a per-query constant, using shift-and-add.

        Negative weights are handled by applying their absolute value to the complemented slices.
        """
        num_dims = len(self.lows)
        operands = np.concatenate(
            [self.slices, ~self.slices, np.zeros_like(self.slices[:, :1])], axis=1
        )
        operand_ids = np.arange(num_dims) + num_dims * (queries < 0)
        magnitudes = np.abs(queries)
        total = np.zeros((0, len(queries), self.slices.shape[-1]), np.uint64)
        for bit in reversed(range(int(magnitudes.max()).bit_length())):
            is_set = magnitudes >> bit & 1 == 1
            term_ids = np.sort(np.where(is_set, operand_ids, 2 * num_dims))[
                :, : max(1, is_set.sum(axis=1).max())
            ]
            addend = _sum_terms(operands.take(term_ids.T, axis=1))
            shifted = np.concatenate([np.zeros_like(addend[:1]), total])
            total = np.zeros(
                (max(len(shifted), len(addend)) + 1, *addend.shape[1:]), np.uint64
            )
            _add_into(total, shifted, addend)
            total = total if total[-1].any() else total[:-1]
        return total

    def inner_products(
        self, queries: np.ndarray, sums: np.ndarray, query: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        """Decode exact inner products for the given (query, row) index pairs from the ``weighted_sums`` output.

        Intermediate terms may overflow, but the result is correct as long as the inner product fits in 64 bits.
        """
        bits = (sums[:64, query, row // 64].view(np.int64) >> row % 64) & 1
        correction = queries @ self.lows + np.minimum(queries, 0).sum(axis=1) * (
            (1 << len(self.slices)) - 1
        )
        return (bits << np.arange(len(bits))[:, None]).sum(axis=0) + correction[query]
