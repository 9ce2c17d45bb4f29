"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, as deltas from the block minimum. Deltas are bit-packed at a
width that fits most of them; wider ones are patched from an exception list. The block layout is as
follows, with all numbers little-endian::

    minimum      4 bytes
    width        1 byte     number of bits packed per delta
    exceptions   1 byte     number of deltas that exceed the width
    excess       1 byte     number of bytes storing each exception's high bits
    planes       16 bytes per bit of width, holding that bit of all 128 deltas
    positions    1 byte per exception
    high bits    for each excess byte, that byte of every exception

A partial final block is padded with its last value.
"""

from __future__ import annotations

import math

import numpy as np

from starsift.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from starsift.plans.tasks import register_pickle_by_value

BLOCK_SIZE = 128
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("excess", "u1")]
)


def pack_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the concatenated blocks and the byte offset of each block.

    Each block uses the smallest bit width that fits ``percentile`` per cent of its deltas.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    header = np.zeros(len(blocks), _HEADER)
    header["minimum"] = blocks.min(axis=1)
    deltas = blocks - header["minimum"][:, None]
    percentile_idx = max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1
    header["width"] = _bit_length(
        np.partition(deltas, percentile_idx, axis=1)[:, percentile_idx]
    )
    high_bits = deltas >> header["width"][:, None]
    header["exceptions"] = np.count_nonzero(high_bits, axis=1)
    header["excess"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    width, exception_counts, excess = _header_sizes(header)
    offsets = lengths_to_offsets(
        _HEADER.itemsize + _PLANE_BYTES * width + exception_counts * (1 + excess)
    )
    payload = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _record_view(payload, _HEADER)[starts] = header
    for bit in range(width.max(initial=0)):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes = np.packbits(delta_bytes & 1 << bit % 8, bitorder="little").view(
            f"V{_PLANE_BYTES}"
        )
        _record_view(payload, planes.dtype)[
            _bit_plane_offsets(starts[width > bit], bit)
        ] = planes[width > bit]

    exception_idx = np.flatnonzero(high_bits)
    block_idx, position_offsets = _exception_offsets(starts, width, exception_counts)
    payload[position_offsets] = exception_idx % BLOCK_SIZE
    for byte in range(excess.max(initial=0)):
        has_byte = excess[block_idx] > byte
        high_bytes = high_bits.ravel()[exception_idx[has_byte]] >> 8 * byte
        payload[
            position_offsets[has_byte]
            + (1 + byte) * exception_counts[block_idx[has_byte]]
        ] = high_bytes.astype(np.uint8)
    return payload, starts


def unpack_blocks(payload: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts``, which may be any subset of the payload's blocks."""
    header = _record_view(payload, _HEADER)[starts]
    width, exception_counts, excess = _header_sizes(header)
    delta_bytes = np.zeros((4, len(starts) * BLOCK_SIZE), np.uint8)
    for bit in range(width.max(initial=0)):
        planes = np.zeros(len(starts), f"V{_PLANE_BYTES}")
        planes[width > bit] = _record_view(payload, planes.dtype)[
            _bit_plane_offsets(starts[width > bit], bit)
        ]
        delta_bytes[bit // 8] |= (
            np.unpackbits(planes.view(np.uint8), bitorder="little") << bit % 8
        )
    deltas = np.stack(list(delta_bytes), axis=1).view("<u4").reshape(-1, BLOCK_SIZE)

    block_idx, position_offsets = _exception_offsets(starts, width, exception_counts)
    high_bits = np.zeros(len(block_idx), np.int64)
    for byte in range(excess.max(initial=0)):
        has_byte = excess[block_idx] > byte
        high_bytes = payload[
            position_offsets[has_byte]
            + (1 + byte) * exception_counts[block_idx[has_byte]]
        ]
        high_bits[has_byte] |= high_bytes.astype(np.int64) << 8 * byte
    deltas[block_idx, payload[position_offsets]] |= (
        high_bits << width[block_idx]
    ).astype(np.uint32)
    return (deltas + header["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _header_sizes(header: np.ndarray) -> list[np.ndarray]:
    return [header[name].astype(np.int64) for name in ("width", "exceptions", "excess")]


def _record_view(payload: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a strided view of the payload with one record starting at every byte offset."""
    return np.ndarray(
        max(len(payload) - dtype.itemsize + 1, 0), dtype, payload, strides=(1,)
    )


def _bit_plane_offsets(starts: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
    return starts + _HEADER.itemsize + _PLANE_BYTES * bit


def _exception_offsets(
    starts: np.ndarray, width: np.ndarray, exception_counts: np.ndarray
):
    """Return each exception's block index and the payload offset of its position byte."""
    return lengths_to_segment_ids(exception_counts), concat_ranges(
        _bit_plane_offsets(starts, width), exception_counts
    )


register_pickle_by_value(__name__)
