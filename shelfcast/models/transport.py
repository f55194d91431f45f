"""Serialize arrays to compressed binary for shuffles and collects. Values compare equal after a round trip."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Uncompressed size in bytes, and whether float64 values are encoded as int32.
_HEADER_FORMAT = "<q?"


def compress_array(values: np.ndarray) -> bytes:
    """Flatten and compress an array, first downcasting float64 to int32 when lossless (e.g. for counts)."""
    is_downcast = False
    if values.dtype == np.float64:
        with np.errstate(invalid="ignore"):
            int_values = values.astype(np.int32)
        if is_downcast := np.array_equal(int_values, values):
            # Byte shuffle: separating high bytes from low bytes creates long runs that are cheap to compress.
            values = np.ascontiguousarray(
                int_values.ravel().view(np.uint8).reshape(-1, 4).T
            )
    return struct.pack(_HEADER_FORMAT, values.nbytes, is_downcast) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def decompress_array(value: pa.BinaryScalar, dtype: DTypeLike) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array of the given dtype."""
    buffer = value.as_buffer()
    size, is_downcast = struct.unpack_from(_HEADER_FORMAT, buffer)
    decompressed = pa.decompress(
        buffer[struct.calcsize(_HEADER_FORMAT) :], size, "zstd"
    )
    if not is_downcast:
        return np.frombuffer(decompressed, dtype)
    return (
        np.column_stack(np.frombuffer(decompressed, np.uint8).reshape(4, -1))
        .ravel()
        .view(np.int32)
        .astype(dtype)
    )
