"""Bit-sliced Bloom filters that test membership in multiple sets with a single lookup."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_N_PROBES = 3
# Maximum filter size. Beyond this, larger sets only increase the false positive rate.
MAX_BYTES = 32 << 20


@dataclass(frozen=True)
class BitSlicedBloomFilter:
    """One Bloom filter per set. Each row of ``slots`` is a bitmask with bit ``i`` for set ``i``."""

    slots: np.ndarray
    n_sets: int

    @classmethod
    def build(
        cls, members: DataFrame, n_sets: int, target_slots: int
    ) -> BitSlicedBloomFilter:
        """Build from ``hash`` and ``set_no`` rows, collecting only the filter to the driver."""
        width = max(-(-n_sets // 8), 1)
        n_slots = 1 << min(
            max(target_slots, 8).bit_length(), (MAX_BYTES // width).bit_length() - 1
        )
        low = F.col("hash").bitwiseAND(0xFFFFFFFF)
        high = F.shiftrightunsigned("hash", 32)
        slots = F.array([(low + probe * high) % n_slots for probe in range(_N_PROBES)])
        nonzero_words = (
            members.select(F.explode(slots).alias("slot"), "set_no")
            .select((F.col("slot") * (8 * width) + F.col("set_no")).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
            .toArrow()
        )
        words = np.zeros(n_slots * width // 8, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8).reshape(n_slots, width), n_sets)

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of bytes per hash: the bitmask of the sets that may contain it."""
        slot = hashes.astype(np.uint32)
        step = (hashes >> 32).astype(np.uint32)
        matches = self.slots.take(slot & (len(self.slots) - 1), axis=0)
        for _ in range(_N_PROBES - 1):
            slot += step
            matches &= self.slots.take(slot & (len(self.slots) - 1), axis=0)
        return matches

    def false_positive_rates(self) -> np.ndarray:
        """Estimate each set's false positive rate from its fill ratio."""
        fill_ratios = [
            (self.slots[:, i // 8] >> i % 8 & 1).mean() for i in range(self.n_sets)
        ]
        return np.array(fill_ratios) ** _N_PROBES
