"""Token ids as patched frame-of-reference blocks.

A segment holds a run of ids in blocks of 256.  Each block keeps its least id, the distances
of all ids to it in as many bits as nine tenths of them need, and the few longer ones as
exceptions.  Bits are stored plane by plane.  Layout, little-endian:

* ``PFB1``, number of ids (u32), number of blocks (u32)
* start of each block in the body (u32 each)
* body, per block: least id (u32), width (u8), exceptions (u8), ``width`` planes of 32 bytes,
  exception places (u8 each), exception distances (u32 each)
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 256
COVERED = 0.9
MAGIC = b"PFB1"
HEADER = struct.Struct("<4sII")
BLOCK_HEADER = struct.Struct("<IBB")


def pack(ids: np.ndarray) -> bytes:
    """One segment from unsigned 32-bit ids, of which there may be none."""
    ids = np.asarray(ids, dtype=np.uint32)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return HEADER.pack(MAGIC, 0, 0)
    padded = np.full(blocks * BLOCK, ids[-1], dtype=np.uint32)
    padded[: len(ids)] = ids
    values = padded.reshape(blocks, BLOCK)
    least = values.min(axis=1)
    apart = values - least[:, None]
    at = int(COVERED * (BLOCK - 1))
    width = np.searchsorted(2 ** np.arange(32, dtype=np.uint64), np.partition(apart, at, axis=1)[:, at], side="right")
    most = int(width.max())
    planes = np.empty((blocks, most, BLOCK // 8), dtype=np.uint8)
    for p in range(most):
        planes[:, p] = np.packbits((apart >> np.uint32(p)).astype(np.uint8) & 1, axis=1, bitorder="little")
    rows, places = np.nonzero(apart >= (np.uint64(1) << width.astype(np.uint64))[:, None])
    edges = np.searchsorted(rows, np.arange(blocks + 1)).tolist()
    far, spots = apart[rows, places], places.astype(np.uint8)
    body = []
    for i, (low, bits) in enumerate(zip(least.tolist(), width.tolist(), strict=True)):
        a, b = edges[i], edges[i + 1]
        body.append(BLOCK_HEADER.pack(low, bits, b - a) + planes[i, :bits].tobytes() + (spots[a:b].tobytes() + far[a:b].tobytes() if b > a else b""))
    starts = np.cumsum([0, *map(len, body[:-1])]).astype("<u4")
    return b"".join([HEADER.pack(MAGIC, len(ids), blocks), starts.tobytes(), *body])


def unpack(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive; all by default), reading only the blocks that hold them."""
    magic, count, blocks = HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    last = count if last is None else min(last, count)
    if first >= last:
        return np.empty(0, dtype=np.uint32)
    a, b = first // BLOCK, -(-last // BLOCK)
    base = HEADER.size + 4 * blocks
    starts = (np.frombuffer(segment, "<u4", b - a, HEADER.size + 4 * a).astype(np.int64) + base).tolist()
    heads = [BLOCK_HEADER.unpack_from(segment, s) for s in starts]
    width = np.array([h[1] for h in heads])
    apart = np.zeros((b - a, BLOCK), dtype=np.uint32)
    for bits in np.unique(width).tolist():
        rows = np.flatnonzero(width == bits)
        size = bits * BLOCK // 8
        packed = b"".join([segment[starts[r] + BLOCK_HEADER.size : starts[r] + BLOCK_HEADER.size + size] for r in rows.tolist()])
        planes = np.frombuffer(packed, np.uint8).reshape(len(rows), bits, BLOCK // 8)
        part = np.zeros((len(rows), BLOCK), dtype=np.uint32)
        for p in range(bits):
            part |= np.unpackbits(planes[:, p], axis=1, bitorder="little").astype(np.uint32) << np.uint32(p)
        apart[rows] = part
    for r, (start, (_, bits, n)) in enumerate(zip(starts, heads, strict=True)):
        if n:
            at = start + BLOCK_HEADER.size + bits * BLOCK // 8
            apart[r, np.frombuffer(segment, np.uint8, n, at)] = np.frombuffer(segment, "<u4", n, at + n)
    ids = apart + np.array([h[0] for h in heads], dtype=np.uint32)[:, None]
    return ids.ravel()[first - a * BLOCK : last - a * BLOCK]
