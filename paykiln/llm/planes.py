"""Bit-plane and byte-plane compression of unsigned integers.

A plane holds the same bit or byte of every value. High-order planes are nearly constant and
low-order planes are noisy, so they compress best separately.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8

# Planes contain few long repeats, so higher levels are slower for negligible gain.
_COMPRESSION_LEVEL = 1


def compress_planes(values: np.ndarray, plane_bits: int = BYTE_PLANES) -> list[bytes]:
    """Compress each plane into a zstandard frame, from the lowest to the highest nonzero plane."""
    compressor = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, write_checksum=True)
    frames = []
    for shift in range(0, int(values.max(initial=1)).bit_length(), plane_bits):
        plane = (values >> shift).astype(np.uint8)
        packed = np.packbits(plane & 1) if plane_bits == BIT_PLANES else plane
        frames.append(compressor.compress(packed.tobytes()))
    return frames


def expand_planes(frames: Sequence[bytes], plane_bits: int = BYTE_PLANES) -> np.ndarray:
    """Decompress planes into a uint32 array, zero-padded to a multiple of eight for bit planes."""
    values = np.uint32(0)
    for i, frame in enumerate(frames):
        packed = np.frombuffer(zstandard.decompress(frame), np.uint8)
        plane = np.unpackbits(packed) if plane_bits == BIT_PLANES else packed
        values = values | (plane.astype(np.uint32) << (i * plane_bits))
    return values
