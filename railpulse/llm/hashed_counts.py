"""Word hashes, and a Bloom filter that holds approximate counts in bounded memory."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 256
PROBES = 4

#: Counts are kept as the number of these levels that they reach: powers of the square root of 2.
LEVELS = np.unique(np.round(2 ** (np.arange(100) / 2)).astype(np.int64))

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    mixed = (first * _ODD[0]) ^ second
    return (mixed ^ (mixed >> np.uint64(29))) * _ODD[1]


class CountFilter:
    """A Bloom filter in which a key is entered once for each level that its count reaches.

    Reading a count probes one level after the other until one is missing. A count is never
    read too low; it is read too high where all probes of a further level hit by chance.
    All bits of a key lie in one of 256 blocks, which can therefore be built on their own. A
    filter of counts at hand has a single block.
    """

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def _bits(keys: np.ndarray, level: np.ndarray | int, block_bits: int) -> list[np.ndarray]:
        mixed = paired(keys, np.uint64(0) + np.asarray(level, np.uint64))
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        return [((mixed + np.uint64(i) * step) & np.uint64(block_bits - 1)).astype(np.int64) for i in range(PROBES)]

    @staticmethod
    def _size(entries: int) -> int:
        """Bits for so many entries, 16 for each at least."""
        return max(1 << 16, 1 << int(16 * entries).bit_length())

    @classmethod
    def _entered(cls, keys: np.ndarray, reached: np.ndarray, block_bits: int) -> np.ndarray:
        """The bytes of a block with each key entered for the levels that it reaches."""
        keys = np.repeat(keys, reached)
        level = np.arange(len(keys)) - np.repeat(np.cumsum(reached) - reached, reached)
        found = np.zeros(block_bits, bool)
        for at in cls._bits(keys, level, block_bits):
            found[at] = True
        return np.packbits(found)

    @classmethod
    def of(cls, keys: np.ndarray, n: np.ndarray) -> CountFilter:
        """A filter of different ``keys`` and their counts that grows with their number."""
        reached = np.searchsorted(LEVELS, n, side="right")
        return cls(cls._entered(keys, reached, cls._size(int(reached.sum())))[None])

    @classmethod
    def build(cls, counts: DataFrame, entries: int, most_bits: int = 1 << 28) -> CountFilter:
        """Enter ``counts`` (``key``, ``n``) with 16 bits for each of ``entries`` levels, ``most_bits`` at most.

        The filter passes through Spark's driver; its size is bounded by ``most_bits``.
        """
        bits = min(most_bits, cls._size(entries))
        block_bits = bits // BLOCKS

        def block(rows: pd.DataFrame) -> pd.DataFrame:
            reached = np.searchsorted(LEVELS, rows["n"].to_numpy(), side="right")
            found = cls._entered(rows["key"].to_numpy().view(np.uint64), reached, block_bits)
            return pd.DataFrame({"block": rows["block"].iloc[:1], "bits": [found.tobytes()]})

        by_block = counts.select("key", "n", F.shiftrightunsigned("key", 56).cast("int").alias("block")).groupBy("block")
        blocks = np.zeros((BLOCKS, block_bits // 8), np.uint8)
        for row in by_block.applyInPandas(block, "block int, bits binary").toLocalIterator():
            blocks[row["block"]] = np.frombuffer(row["bits"], np.uint8)
        return cls(blocks)

    def levels(self, keys: np.ndarray, most: int = len(LEVELS)) -> np.ndarray:
        """How many levels each key reaches, 0 if it was never entered."""
        block_bits = self.blocks.shape[1] * 8
        reached, open_keys = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level in range(min(most, len(LEVELS))):
            asked = keys[open_keys]
            block = (asked >> np.uint64(56)).astype(np.int64) % len(self.blocks)
            hit = np.ones(len(asked), bool)
            for at in self._bits(asked, level, block_bits):
                hit &= (self.blocks[block, at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
            open_keys = open_keys[hit]
            if not len(open_keys):
                break
            reached[open_keys] = level + 1
        return reached
