"""The CRC-32 of many byte spans at once.

CRC-32 is linear: a span's checksum is the XOR of what each byte adds, which
depends only on the byte and its distance from the span's end, and of a constant
for the span's length. Both are tables, so that one look-up per byte and one
``bitwise_xor.reduceat`` give the checksums of all spans. Spans longer than the
tables are cut into blocks from their end. The blocks' results fold in pairs:
the earlier of two passes over as many zero bytes as the later one is long.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from audienceflow.llm.word_spans import groups_of_spans

#: Bytes of a block, a power of two.
BLOCK = 64
_DOUBLINGS = BLOCK.bit_length() - 1
_ONES = np.uint32(0xFFFFFFFF)


def _one_byte() -> np.ndarray:
    """What a byte leaves in an empty register."""
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = (register >> 1) ^ np.where(register & 1, np.uint32(0xEDB88320), np.uint32(0))
    return register


_BYTE = _one_byte()


def _zero_byte(register: np.ndarray) -> np.ndarray:
    return (register >> 8) ^ _BYTE[register & 255]


@cache
def _zeros(doublings: int) -> np.ndarray:
    """For each of a register's four bytes, what 2**doublings zero bytes turn it into."""
    if doublings:
        return _pass_zeros(_zeros(doublings - 1), doublings - 1)
    return _zero_byte(np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32))


def _pass_zeros(register: np.ndarray, doublings: int) -> np.ndarray:
    """Registers after 2**doublings more zero bytes."""
    table = _zeros(doublings)
    return table[0][register & 255] ^ table[1][(register >> 8) & 255] ^ table[2][(register >> 16) & 255] ^ table[3][register >> 24]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds by distance from the end (times 256, plus the byte), and the constant of each length."""
    adds, lengths = [_BYTE], [np.array([_ONES])]
    for _ in range(BLOCK - 1):
        adds.append(_zero_byte(adds[-1]))
    for _ in range(BLOCK):
        lengths.append(_zero_byte(lengths[-1]))
    return np.concatenate(adds), np.concatenate(lengths) ^ _ONES


_ADDS, _LENGTHS = _tables()


def _length_constants(sizes: np.ndarray) -> np.ndarray:
    constants = _LENGTHS[np.minimum(sizes, BLOCK)]
    long = np.flatnonzero(sizes > BLOCK)
    if len(long):
        register, left = np.full(len(long), _ONES), sizes[long]
        for doublings in range(int(left.max()).bit_length()):
            odd = (left >> doublings) & 1 == 1
            register[odd] = _pass_zeros(register[odd], doublings)
        constants[long] = register ^ _ONES
    return constants


def _block_sums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The XOR of what the bytes of every block add; no block is empty or longer than BLOCK."""
    sums = np.zeros(len(starts), np.uint32)
    for first, stop in groups_of_spans(sizes):
        own = sizes[first:stop]
        ends = np.cumsum(own)
        place = np.arange(ends[-1])
        values = data[place + np.repeat(starts[first:stop] - (ends - own), own)]
        distance = np.repeat(ends, own) - 1 - place
        sums[first:stop] = np.bitwise_xor.reduceat(_ADDS[distance * 256 + values], ends - own)
    return sums


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of data[start:end] for all spans, which may overlap. None is empty."""
    sizes = ends - starts
    blocks = -(-sizes // BLOCK)
    # Blocks count down to 0, the one at the span's end; only the first can be short.
    later = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(int(blocks.sum()))
    stops = np.repeat(ends, blocks) - BLOCK * later
    begins = np.maximum(np.repeat(starts, blocks), stops - BLOCK)
    sums = _block_sums(data, begins, stops - begins)
    doublings = _DOUBLINGS
    while len(sums) > len(starts):
        odd = later & 1 == 1
        sums[np.flatnonzero(odd) + 1] ^= _pass_zeros(sums[odd], doublings)
        sums, later, doublings = sums[~odd], later[~odd] >> 1, doublings + 1
    return sums ^ _length_constants(sizes)
