"""Stream VByte codec: 1 to 4 bytes per unsigned 32-bit integer (Lemire, Kurz and Rupp, 2018).

Lengths are stored separately from the data. Each control byte packs the lengths of four integers,
two bits each, least significant first, so a 256-entry lookup table locates all their data bytes.
"""

from __future__ import annotations

import numpy as np

_LENGTH_TABLE = 1 + ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3)
# Maps each control byte to a mask of the stored bytes in its four little-endian integers.
_BYTE_MASK_TABLE = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers and return the control bytes and the data bytes."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).take(_data_byte_indices(control, len(values)))
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of `encode`."""
    values = np.zeros(count, "<u4")
    byte_indices = _data_byte_indices(np.frombuffer(control, np.uint8), count)
    values.view(np.uint8)[byte_indices] = np.frombuffer(data, np.uint8)
    return values


def _data_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASK_TABLE.take(control, axis=0).ravel()[: 4 * count])
