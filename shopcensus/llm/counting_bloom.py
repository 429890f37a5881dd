"""A counting Bloom filter that rules out most of a table's fingerprints as duplicates.

The filter is blocked: a fingerprint increments one counter in each quarter of a 64-counter block.
Counters saturate at two, so a block is stored as two bitmaps that mark the counters incremented at
least `once` and at least `twice`. Each task sketches its own rows, and the sketches are merged per
shard. A fingerprint with any counter below two is guaranteed to be unique.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from shopcensus.sources.scratch import materialize

_QUARTERS, _CHOICE_BITS = 4, 4
_COUNTERS_PER_QUARTER = 2**_CHOICE_BITS
_BLOCK_SHIFT = _QUARTERS * _CHOICE_BITS
# At this load factor, about 1 in 200 unique fingerprints is flagged as a possible duplicate.
_ROWS_PER_BLOCK = 4
_SHARD_BLOCKS = 2**21
_BLOCK_DTYPE = np.dtype([("number", "<u8"), ("once", "<u8"), ("twice", "<u8")])


def build_sketch(fingerprints: np.ndarray, blocks: int) -> np.ndarray:
    """Build a sparse sketch of 64-bit fingerprints: the non-empty blocks, sorted by block number."""
    unsigned = fingerprints.view(np.uint64)
    block_ids, block_indices = np.unique(
        (unsigned >> _BLOCK_SHIFT) % blocks, return_inverse=True
    )
    sketch = np.zeros(len(block_ids), _BLOCK_DTYPE)
    sketch["number"] = block_ids
    for quarter in range(_QUARTERS):
        counter_offsets = (unsigned >> quarter * _CHOICE_BITS) % _COUNTERS_PER_QUARTER
        counter_indices = (
            block_indices * _COUNTERS_PER_QUARTER + counter_offsets.astype(np.intp)
        )
        counts = np.bincount(
            counter_indices, minlength=len(block_ids) * _COUNTERS_PER_QUARTER
        )
        for field, min_count in (("once", 1), ("twice", 2)):
            bits = np.packbits(counts >= min_count, bitorder="little").view("<u2")
            sketch[field] |= bits.astype(np.uint64) << quarter * _COUNTERS_PER_QUARTER
    return sketch


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Build a sketch for each batch and split it by `shard`."""
    for batch in filter(len, batches):
        sketch = build_sketch(batch["fingerprint"].to_numpy(), blocks)
        shard_ids, shard_starts = np.unique(
            sketch["number"] // _SHARD_BLOCKS, return_index=True
        )
        serialized_sketches = [
            chunk.tobytes() for chunk in np.split(sketch, shard_starts[1:])
        ]
        yield pa.record_batch(
            {"shard": shard_ids.astype(np.int64), "sketch": serialized_sketches}
        )


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's sketches and emit each `block` that may contain a duplicate fingerprint."""
    seen_once, seen_twice = np.zeros((2, _SHARD_BLOCKS), np.uint64)
    for batch in batches:
        first_block = batch["shard"][0].as_py() * _SHARD_BLOCKS
        for serialized_sketch in batch["sketch"]:
            sketch = np.frombuffer(serialized_sketch.as_py(), _BLOCK_DTYPE)
            offsets = sketch["number"] - first_block
            seen_twice[offsets] |= sketch["twice"] | (
                seen_once[offsets] & sketch["once"]
            )
            seen_once[offsets] |= sketch["once"]
    offsets = np.flatnonzero(seen_twice.view("<u2").reshape(-1, _QUARTERS).all(axis=1))
    yield pa.record_batch(
        {"block": offsets + first_block, "twice": seen_twice[offsets].view(np.int64)}
    )


def _counter_bitmask(fingerprint: Column) -> Column:
    def quarter_bitmask(quarter: int) -> Column:
        counter_offset = shiftright(fingerprint, quarter * _CHOICE_BITS).bitwiseAND(
            _COUNTERS_PER_QUARTER - 1
        )
        bit_position = counter_offset.cast("int") + quarter * _COUNTERS_PER_QUARTER
        return call_function("shiftleft", lit(1).cast("long"), bit_position)

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(quarter_bitmask, range(_QUARTERS))
    )


@dataclass(frozen=True, eq=False)
class RepeatScreen:
    """Duplicate prefilter: the saturated counters of `blocks` blocks, merged into at most `slots` rows."""

    folded: DataFrame
    blocks: int
    slots: int

    @classmethod
    def of(cls, rows: DataFrame, max_slots: int = 2**21) -> "RepeatScreen":
        """Build a filter over the `fingerprint` column, sized to the row count. Scans `rows` twice.

        `max_slots` caps the broadcast size, at 16 bytes per slot. Merging blocks into one slot never
        causes false negatives, but false positives increase once there are several duplicated
        fingerprints per slot.
        """
        blocks = rows.count() // _ROWS_PER_BLOCK + 1
        sketch_partition = partial(_sketch_batches, blocks=blocks)
        sketches_df = rows.select("fingerprint").mapInArrow(
            sketch_partition, "shard long, sketch binary"
        )
        merged_df = sketches_df.groupBy("shard").applyInArrow(
            _merge_sketches, "block long, twice long"
        )
        grouped_by_slot = merged_df.groupBy((col("block") % max_slots).alias("slot"))
        slots_df = materialize(
            grouped_by_slot.agg(bit_or("twice").alias("twice")), "screen"
        )
        return cls(slots_df, blocks, max_slots)

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add a `may_repeat` column, which is false only if the row's `fingerprint` is unique."""
        fingerprint = col("fingerprint")
        slot = shiftrightunsigned(fingerprint, _BLOCK_SHIFT) % self.blocks % self.slots
        unsaturated_bits = _counter_bitmask(fingerprint).bitwiseAND(
            bitwise_not("twice")
        )
        joined_df = rows.join(broadcast(self.folded), slot == col("slot"), "left")
        return joined_df.withColumn("may_repeat", unsaturated_bits.eqNullSafe(0)).drop(
            "slot", "twice"
        )
