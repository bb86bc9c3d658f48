"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Each block has the
following little-endian layout:

    minimum       4 bytes, subtracted from every value to give its residual
    width         1 byte, the bit width of the residual at the chosen percentile
    exceptions    1 byte, the number of residuals that do not fit in that width
    patch size    1 byte, the bytes needed for the high bits of the largest exception
    slots         128 times `width` bits, the low bits of every residual
    positions     1 byte per exception, its index in the block
    patches       `patch size` bytes per exception, its remaining high bits
"""

import math
from collections.abc import Iterator

import numpy as np

from lotflow.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128
_HEADER_BYTES = 7


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size. The last block is padded with the last value."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate([values, padding]).astype("<u4").reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1, keepdims=True)
    residuals = blocks - minimums
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    widths = _bit_length(np.partition(residuals, rank, axis=1)[:, rank])
    high_bits = residuals >> widths[:, None].astype("<u4")
    patch_sizes = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    shapes = np.column_stack([widths, np.count_nonzero(high_bits, axis=1), patch_sizes])
    sizes = _HEADER_BYTES + widths * BLOCK_SIZE // 8 + shapes[:, 1] * (1 + patch_sizes)

    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    for rows, width, _, patch_size in _group_by_shape(shapes):
        group_high_bits = high_bits[rows]
        exception_indices = np.nonzero(group_high_bits)
        parts = (
            minimums[rows].view(np.uint8),
            shapes[rows].astype(np.uint8),
            _pack_bits(residuals[rows], width),
            exception_indices[1].astype(np.uint8),
            group_high_bits[exception_indices]
            .view(np.uint8)
            .reshape(-1, 4)[:, :patch_size],
        )
        encoded = np.hstack([part.reshape(len(rows), -1) for part in parts])
        data[offsets[rows, None] + np.arange(encoded.shape[1])] = encoded
    return data, sizes


def unpack(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte `offsets` in `data`."""
    headers = data[offsets[:, None] + np.arange(_HEADER_BYTES)]
    blocks = np.empty((len(offsets), BLOCK_SIZE), "<u4")
    for rows, width, n_exceptions, patch_size in _group_by_shape(
        headers[:, 4:].astype(np.int64)
    ):
        section_ends = np.cumsum(
            [width * BLOCK_SIZE // 8, n_exceptions, n_exceptions * patch_size]
        )
        payloads = data[
            offsets[rows, None] + (_HEADER_BYTES + np.arange(section_ends[-1]))
        ]
        slots, positions, patches = np.hsplit(payloads, section_ends[:-1])
        high_bits = np.zeros((len(rows), n_exceptions, 4), np.uint8)
        high_bits[:, :, :patch_size] = patches.reshape(
            len(rows), n_exceptions, patch_size
        )
        blocks[rows] = _unpack_bits(slots, width)
        blocks[rows[:, None], positions] |= high_bits.view("<u4")[:, :, 0] << np.uint32(
            width
        )
    return (blocks + np.ascontiguousarray(headers[:, :4]).view("<u4")).reshape(-1)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _group_by_shape(shapes: np.ndarray) -> Iterator[tuple[np.ndarray, int, int, int]]:
    """Yield batches of up to 512 block indices with a shared layout, for vectorized processing."""
    shape_keys = shapes @ [1 << 16, 1 << 8, 1]
    for shape_key in np.unique(shape_keys):
        rows = np.flatnonzero(shape_keys == shape_key)
        for start in range(0, len(rows), 512):
            yield rows[start : start + 512], *shapes[rows[0]].tolist()


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(blocks.view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little")


def _unpack_bits(slots: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(slots) * BLOCK_SIZE, 32), np.uint8)
    bits[:, :width] = np.unpackbits(slots, bitorder="little").reshape(len(bits), width)
    return np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
