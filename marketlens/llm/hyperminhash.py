"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The top bits of a hash select one of `BUCKETS`, and each bucket stores its minimum hash as a 16-bit
floating-point register: 6 bits count the leading zeros, and 10 hold the bits after the leading 1.
Empty buckets are filled from non-empty ones (Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing", 2017), so that LSH banding also works for small sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import RaggedArray, enumerate_rows, mix64

BUCKET_BITS = 7
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2

# Number of hash bits to keep, so that a float64 represents them exactly.
VALUE_BITS = 52

# Sample points per power of two when integrating the collision probability.
STEPS_PER_OCTAVE = 2

SKETCH_TYPE = "struct<size: long, registers: binary, filled: binary>"


@dataclass(frozen=True)
class Sketches:
    """A batch of sketches, one row per set: exact size, registers and a mask of buckets filled before densification."""

    sizes: np.ndarray
    registers: np.ndarray
    filled: np.ndarray

    @classmethod
    def of(cls, sets: RaggedArray) -> Sketches:
        """Build sketches from sets of uniform 64-bit hashes. Each set must be sorted in ascending order."""
        row, _ = enumerate_rows(sets.sizes)
        flat_indices = row * BUCKETS + (sets.values >> (64 - BUCKET_BITS)).astype(
            np.int64
        )
        min_positions = np.flatnonzero(np.diff(flat_indices, prepend=-1))
        sparse_registers = np.zeros((len(sets.sizes), BUCKETS), "<u2")
        sparse_registers.flat[flat_indices[min_positions]] = _encode_registers(
            sets.values[min_positions] << BUCKET_BITS
        )
        return cls(sets.sizes, _densify(sparse_registers), sparse_registers > 0)

    @classmethod
    def from_arrow(cls, sketches: pa.StructArray) -> Sketches:
        registers, filled = (
            RaggedArray.of_bytes(sketches.field(name)).values
            for name in ("registers", "filled")
        )
        return cls(
            sketches.field("size").to_numpy(),
            registers.view("<u2").reshape(-1, BUCKETS),
            np.unpackbits(filled).view(bool).reshape(-1, BUCKETS),
        )

    def to_arrow(self) -> pa.StructArray:
        """Serialize to an Arrow array with the `SKETCH_TYPE` schema."""
        matrices = (self.registers, np.packbits(self.filled, axis=1))
        binaries = [
            pa.array(list(map(bytes, matrix)), pa.binary()) for matrix in matrices
        ]
        return pa.StructArray.from_arrays(
            [pa.array(self.sizes), *binaries], ["size", "registers", "filled"]
        )

    def jaccard(self, other: Sketches) -> np.ndarray:
        """Estimate row-wise Jaccard similarity as (matching registers - expected collisions) / non-empty buckets."""
        n_matches = (
            self.filled & other.filled & (self.registers == other.registers)
        ).sum(axis=1)
        n_filled = np.maximum((self.filled | other.filled).sum(axis=1), 1)
        return (n_matches - expected_collisions(self.sizes, other.sizes)) / n_filled


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets, caused by hash rounding.

    A bucket's minimum x has density r * exp(-r * x) with r = size / BUCKETS, and a register represents
    an interval of x whose width is 2 ** -MANTISSA_BITS times its power of two.
    """
    octave = np.repeat(0.5 ** np.arange(1, VALUE_BITS + 1), STEPS_PER_OCTAVE)
    minimum = octave * (
        1 + np.tile(np.arange(STEPS_PER_OCTAVE) + 0.5, VALUE_BITS) / STEPS_PER_OCTAVE
    )
    rate = sizes / BUCKETS
    other_rate = other_sizes / BUCKETS
    integrand = np.exp(-np.outer(rate + other_rate, minimum)) * octave**2
    return (
        BUCKETS
        * rate
        * other_rate
        * integrand.sum(axis=1)
        / STEPS_PER_OCTAVE
        / 2**MANTISSA_BITS
    )


def _encode_registers(hashes: np.ndarray) -> np.ndarray:
    """Encode hashes as nonzero register values; 0 is reserved for empty buckets."""
    fraction, exponent = np.frexp(
        ((hashes >> (64 - VALUE_BITS)) | 1).astype(np.float64)
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (VALUE_BITS - exponent + 1) << MANTISSA_BITS | mantissa


def _densify(sparse_registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket with a hash of the first non-empty register in that bucket's probe sequence."""
    probe_order = np.argsort(
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS),
        axis=0,
    )
    registers = sparse_registers.copy()
    row, bucket = np.nonzero(
        (sparse_registers == 0) & sparse_registers.any(axis=1, keepdims=True)
    )
    for probe_buckets in probe_order:
        if not len(row):
            break
        probed_values = sparse_registers[row, probe_buckets[bucket]]
        found = probed_values > 0
        hash_input = (
            bucket[found] * BUCKETS + probe_buckets[bucket[found]]
        ) << 16 | probed_values[found]
        registers[row[found], bucket[found]] = mix64(hash_input.astype(np.uint64)) >> 48
        row, bucket = row[~found], bucket[~found]
    return registers
