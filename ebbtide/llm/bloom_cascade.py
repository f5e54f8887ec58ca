"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the members, the second holds the first filter's false positives, the third holds the members
that are false positives of the second, and so on until a filter has none. The first filter to reject a key determines
the result. Lookups are exact only for keys in the universe that the cascade was built from.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ebbtide.llm.tokens import mix64
from ebbtide.runtime import Workspace, ship_package

MAX_CASCADE_BYTES = 256 << 20
_SECTION_BITS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_bits: int
    n_hashes: int
    bits: np.ndarray | None = None

    @classmethod
    def sized_for(cls, seed: int, n_keys: int, error_rate: float) -> BloomFilter:
        n_hashes = math.ceil(-math.log2(error_rate))
        return cls(seed, 64 * math.ceil(n_keys * n_hashes / math.log(2) / 64), n_hashes)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Return one row of bit positions per key. Each level has its own seed, so keys don't collide at all levels."""
        hashes = np.fromiter(
            (xxh3_64_intdigest(key, self.seed) for key in keys), np.uint64, len(keys)
        )
        mixed_hashes = mix64(
            hashes[:, None] + mix64(np.arange(self.n_hashes, dtype=np.uint64))
        )
        return (mixed_hashes % np.uint64(self.n_bits)).astype(np.int64)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        positions = self.positions(keys)
        return (self.bits[positions >> 3] >> (positions & 7) & 1).all(axis=1)

    def filled_with(self, keys: DataFrame) -> BloomFilter:
        """Return a filter populated with ``keys``.

        Executors build the bit array section by section, and the driver collects only the finished sections.
        """

        @F.arrow_udf("array<long>")
        def bit_positions(key: pa.Array) -> pa.Array:
            positions = self.positions(_as_bytes(key))
            return pa.ListArray.from_arrays(
                np.arange(len(positions) + 1) * self.n_hashes, positions.ravel()
            )

        def pack_section(words: pa.Table) -> pa.Table:
            section = np.zeros(_SECTION_BITS // 64, "<i8")
            section[words["word"].to_numpy() % len(section)] = words["bits"].to_numpy()
            return pa.table(
                {"section": words["section"][:1], "bits": [section.tobytes()]}
            )

        bits = keys.select(F.explode(bit_positions("key")).alias("bit"))
        words = bits.groupBy(F.expr("bit div 64 AS word")).agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        )
        sections = words.withColumn(
            "section", F.expr(f"word div {_SECTION_BITS // 64}")
        ).groupBy("section")
        bitmap = np.zeros(
            (math.ceil(self.n_bits / _SECTION_BITS), _SECTION_BITS // 8), np.uint8
        )
        for section_id, section in sections.applyInArrow(
            pack_section, "section long, bits binary"
        ).collect():
            bitmap[section_id] = np.frombuffer(section, np.uint8)
        return BloomFilter(
            self.seed,
            self.n_bits,
            self.n_hashes,
            bitmap.ravel()[: self.n_bits // 8].copy(),
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        error_rate: float = 2**-7,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> BloomCascade:
        """Build a cascade from two DataFrames with a string ``key`` column. Nulls are ignored; duplicates are allowed.

        The first level is sized to limit false positives to about the number of members, so the cascade grows
        linearly with the member set and only logarithmically with the universe. Its size is checked against
        ``max_bytes`` before each level is built. Keys are filtered first, so the full universe is never shuffled.
        """
        spark = members.sparkSession
        ship_package(spark)
        members, universe = (df.select("key").dropna() for df in (members, universe))
        levels: list[BloomFilter] = []
        with Workspace(spark, "cascade") as workspace:
            included, excluded = workspace.stage(members.distinct()), universe
            while n_keys := included.count():
                fp_rate = (
                    error_rate
                    if levels
                    else min(error_rate, n_keys / (universe.count() + 1))
                )
                level = BloomFilter.sized_for(len(levels), n_keys, fp_rate)
                if (
                    sum(bloom_filter.n_bits for bloom_filter in (*levels, level))
                    > 8 * max_bytes
                ):
                    raise ValueError(
                        f"The cascade needs more than {max_bytes} bytes; raise max_bytes"
                    )
                levels.append(level.filled_with(included))
                false_positives = excluded.filter(
                    _make_membership_udf(spark, levels[-1].may_contain)("key")
                ).distinct()
                if excluded is universe:
                    false_positives = false_positives.join(included, "key", "anti")
                included, excluded = workspace.stage(false_positives), included
        return cls(tuple(levels))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of levels before any rejects it."""
        levels_passed = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for level in self.levels:
            pending = pending[level.may_contain(keys[pending])]
            levels_passed[pending] += 1
        return levels_passed % 2 == 1

    def flags(self, spark: SparkSession, keys: Column) -> Column:
        """Map an array column of keys to an array of membership flags. The arrays and their keys must be non-null."""
        cascade_bc = spark.sparkContext.broadcast(self)

        @F.arrow_udf("array<boolean>")
        def membership_flags(arrays: pa.Array) -> pa.Array:
            bounds = arrays.offsets.to_numpy()
            return pa.ListArray.from_arrays(
                bounds - bounds[0],
                _test_distinct_keys(cascade_bc.value.contains, arrays.flatten()),
            )

        return membership_flags(keys)


def _make_membership_udf(
    spark: SparkSession, predicate: Callable[[np.ndarray], np.ndarray]
) -> Callable[[str], Column]:
    predicate_bc = spark.sparkContext.broadcast(predicate)

    @F.arrow_udf("boolean")
    def check_membership(keys: pa.Array) -> pa.Array:
        return _test_distinct_keys(predicate_bc.value, keys)

    return check_membership


def _test_distinct_keys(
    predicate: Callable[[np.ndarray], np.ndarray], keys: pa.Array
) -> pa.Array:
    encoded = keys.dictionary_encode()
    return pa.array(predicate(_as_bytes(encoded.dictionary))).take(encoded.indices)


def _as_bytes(keys: pa.Array) -> np.ndarray:
    return keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
