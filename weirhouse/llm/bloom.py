"""A Bloom filter of bounded size over a column of 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 64
MAX_BITS = 1 << 27
# With this many keys, the largest filter has a false positive rate of about 1 in 7.
USEFUL_KEYS = MAX_BITS // 4
# Each probe derives its bit index from a different part of the hash.
PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with no false negatives. Exceeding its capacity only raises the false positive rate."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, expected_count: int) -> BloomFilter:
        """Build the filter from a single-column DataFrame of about ``expected_count`` hashes."""
        num_bits = min(MAX_BITS, BITS_PER_KEY << expected_count.bit_length())
        probes = (
            F.shiftrightunsigned(hashes_df[0], shift).bitwiseAND(num_bits - 1)
            for shift in PROBE_SHIFTS
        )
        nonzero_cells = (
            hashes_df.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.expr("bit div 64").alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("value"))
            .toArrow()
        )
        cells = np.zeros(num_bits // 64, "<i8")
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["value"].to_numpy()
        return cls(cells.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        candidate_indices = np.flatnonzero(self._probe(hashes, PROBE_SHIFTS[0]))
        for shift in PROBE_SHIFTS[1:]:
            candidate_indices = candidate_indices[
                self._probe(hashes[candidate_indices], shift)
            ]
        return candidate_indices

    def may_hold(self, hash_col: Column) -> Column:
        """Test each hash in a non-null column for possible membership. No other column leaves the JVM."""

        @F.arrow_udf("boolean")
        def might_contain(values: pa.Array) -> pa.Array:
            mask = np.zeros(len(values), bool)
            mask[self.passing(values.to_numpy())] = True
            return pa.array(mask)

        return might_contain(hash_col)

    def _probe(self, hashes: np.ndarray, shift: int) -> np.ndarray:
        bit_indices = (hashes.view(np.int64) >> shift) & (8 * len(self.cells) - 1)
        return (
            (self.cells[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7)) & 1
        ).view(bool)
