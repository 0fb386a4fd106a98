"""Stream VByte codec (Lemire, Kurz and Rupp 2018): encodes unsigned 32-bit integers in 1 to 4 bytes each.

The control bytes come first. Each holds four 2-bit codes (an integer's byte length minus one), starting at its
least significant bits. The integers' significant bytes follow, little-endian. Because the lengths are stored
separately from the data, one table lookup per control byte gives the output positions of all its data bytes.
"""

from __future__ import annotations

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

# Lookup table from control byte to a mask of which of its four integers' 16 bytes are stored.
_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def _stored_byte_indexes(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED.take(control, axis=0).ravel()[: 4 * count])


def encode(values: np.ndarray) -> bytes:
    """Encode integers as control bytes followed by data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(len(values) + -len(values) % 4, np.uint8)
    for threshold in (0xFF, 0xFFFF, 0xFFFFFF):
        codes[: len(values)] += values > threshold
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes()
        + values.view(np.uint8)
        .take(_stored_byte_indexes(control, len(values)))
        .tobytes()
    )


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode the output of ``encode`` back into the original ``count`` integers."""
    buffer = np.frombuffer(encoded, np.uint8)
    data_offset = (count + 3) // 4
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_stored_byte_indexes(buffer[:data_offset], count)] = buffer[
        data_offset:
    ]
    return values
