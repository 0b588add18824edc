"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 256. Each block stores its minimum and bit-packs the deltas from it, using the bit
width that fits a chosen percentile of them. The high bits of wider deltas are stored in an exception list. All
numbers are little-endian:

    header      'PFOR', value count (u32), bytes per exception (u8)
    index       per block, plus an end sentinel: minimum, first plane, first exception (u32 each)
    planes      per block and bit of its width, least significant first: that bit of all 256 values (32 bytes)
    exceptions  every exception's position in its block (u8), then every exception's high bits

The index stores the offset of every block, so a range can be decoded without reading the other blocks.
"""

import struct

import numpy as np

BLOCK_SIZE = 256

_MAGIC = b"PFOR"
_HEADER_FORMAT = "<4sIB"
_PLANE_BYTES = BLOCK_SIZE // 8


def pack(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode values, choosing each block's bit width to fit at least `percentile` percent of its deltas."""
    values = np.asarray(values, np.uint32)
    blocks = np.concatenate(
        (values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
    ).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    deltas = deltas.astype(np.min_scalar_type(deltas.max(initial=0)))
    rank = max(int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1, 0)
    widths = np.frexp(np.sort(blocks, axis=1)[:, rank] - minima)[1]

    bits = np.arange(widths.max(initial=0))
    planes = np.empty((len(blocks), len(bits), _PLANE_BYTES), np.uint8)
    for bit in bits.tolist():
        planes[:, bit] = np.packbits(
            deltas & (1 << bit) != 0, axis=1, bitorder="little"
        )

    high_bits = deltas >> widths[:, None].astype(deltas.dtype)
    exception_positions = np.flatnonzero(high_bits != 0)
    exception_dtype = np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")

    index = np.zeros((len(blocks) + 1, 3), "<u4")
    index[:-1, 0] = minima
    index[1:, 1] = np.cumsum(widths)
    index[:, 2] = np.searchsorted(
        exception_positions, np.arange(len(index)) * BLOCK_SIZE
    )
    sections = (
        index,
        planes[bits < widths[:, None]],
        exception_positions.astype(np.uint8),
        high_bits.ravel()[exception_positions].astype(exception_dtype),
    )
    return struct.pack(
        _HEADER_FORMAT, _MAGIC, len(values), exception_dtype.itemsize
    ) + b"".join(map(np.ndarray.tobytes, sections))


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in the range [`start`, `stop`), clamping `stop` to the value count."""
    magic, count, bytes_per_exception = struct.unpack_from(_HEADER_FORMAT, data)
    if magic != _MAGIC:
        raise ValueError("These bytes are no patched frame-of-reference blocks.")
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.empty(0, np.uint32)
    index_offset = struct.calcsize(_HEADER_FORMAT)
    entry_count = -(-count // BLOCK_SIZE) + 1
    index = np.frombuffer(data, "<u4", 3 * entry_count, index_offset).reshape(-1, 3)
    _, plane_count, exception_count = index[-1].tolist()
    planes_offset = index_offset + index.nbytes
    positions_offset = planes_offset + plane_count * _PLANE_BYTES
    stored_planes = np.frombuffer(
        data, np.uint8, plane_count * _PLANE_BYTES, planes_offset
    ).reshape(-1, _PLANE_BYTES)
    exception_positions = np.frombuffer(
        data, np.uint8, exception_count, positions_offset
    )
    high_bits = np.frombuffer(
        data,
        f"<u{bytes_per_exception}",
        exception_count,
        positions_offset + exception_count,
    )

    first_block = start // BLOCK_SIZE
    minima, plane_starts, exception_starts = index[
        first_block : -(-stop // BLOCK_SIZE) + 1
    ].T
    widths = np.diff(plane_starts)
    bits = np.arange(widths.max())
    planes = np.zeros((len(widths), len(bits), _PLANE_BYTES), np.uint8)
    planes[bits < widths[:, None]] = stored_planes[plane_starts[0] : plane_starts[-1]]
    deltas = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
    for bit in bits.tolist():
        deltas |= np.unpackbits(planes[:, bit], axis=1, bitorder="little") * np.uint32(
            1 << bit
        )

    exception_slice = slice(exception_starts[0], exception_starts[-1])
    block_indices = np.repeat(np.arange(len(widths)), np.diff(exception_starts))
    deltas[block_indices, exception_positions[exception_slice]] |= (
        high_bits[exception_slice] << widths[block_indices]
    )
    return (deltas + minima[:-1, None]).ravel()[
        start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
    ]
