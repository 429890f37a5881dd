"""Pack documents into training sequences, shortest-pack-first (Krell et al., 2021).

Packing is planned from the histogram of piece lengths alone. It has at most one entry per possible
length, so planning cost is independent of corpus size. The plan gives the number of sequences for
each pattern of lengths, and each piece is assigned a slot by its rank among pieces of equal length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from shopcensus.llm.batches import expand_ranges
from shopcensus.llm.frames import literal_dataframe
from shopcensus.llm.tokens import Encoder, prepare_for_encoding, read_vocabulary
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import lookup_join
from shopcensus.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
_ID_BYTES = 4
_PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_SLOT_FIELDS = """slot_length: long, first_rank: long, end_rank: long, per_sequence: long,
    first_sequence: long, first_offset: long"""


class Pattern(NamedTuple):
    """A layout shared by `sequences` sequences: `used` tokens in `runs` of (length, count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, sequences: int) -> "Pattern":
        """Return a pattern for `sequences` sequences with one more piece of `length` appended."""
        *earlier_runs, (last_length, num_pieces) = self.runs
        runs = (
            (*earlier_runs, (last_length, num_pieces + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, sequences)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest sequences that still have room for them.

    Each length splits at most one pattern and opens at most two, which bounds the plan's size.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {capacity}"
            )
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, assigned))
            if assigned < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - assigned)
                )
            remaining -= assigned
        # Only a new sequence has room, so fill it with as many pieces of this length as fit.
        max_pieces = capacity // length
        for num_pieces, num_sequences in (
            (max_pieces, remaining // max_pieces),
            (remaining % max_pieces, 1),
        ):
            if num_pieces and num_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(
                        num_pieces * length, ((length, num_pieces),), num_sequences
                    ),
                )
    return sorted(patterns, reverse=True)


def _pattern_slots(patterns: list[Pattern]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks that fills each run of each pattern."""
    next_rank_by_length: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + num_pieces * pattern.sequences
            yield {
                "slot_length": length,
                "first_rank": first_rank,
                "end_rank": next_rank_by_length[length],
                "per_sequence": num_pieces,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            offset += length * num_pieces
        first_sequence += pattern.sequences


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and split it into pieces of at most `capacity` tokens.

    Each piece has a `doc_id`, its `start` in the document, its `length`, the document's
    `doc_tokens`, its `ids` as little-endian 32-bit integers, and their checksum `ids_crc32`. A null
    or empty text yields only the end id. Every row is a document, even with a null or duplicate id.
    Other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary, end_id)
            ids, doc_offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            doc_idx, piece_idx = expand_ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
            )
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
            )
            byte_offsets = (piece_offsets * _ID_BYTES).astype(np.int32)
            data = ids.astype("<u4")
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
            packed = pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers)
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_idx),
                    piece_idx * capacity,
                    np.diff(piece_offsets),
                    doc_lengths[doc_idx],
                    packed,
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return (
        prepare_for_encoding(docs)
        .mapInArrow(tokenize_batches, schema)
        .withColumn("ids_crc32", crc32("ids"))
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, dropping its token ids.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length get their slots in
    order of document and start, so the result does not depend on partitioning. Ranks are computed
    in slices to handle skew, as most pieces may share one length. Empty input returns no rows.
    """
    pieces = materialize(pieces.select(*_PIECE_COLUMNS), "pieces")
    patterns = plan_patterns(dict(pieces.groupBy("length").count().collect()), capacity)
    slots = literal_dataframe(
        pieces.sparkSession, list(_pattern_slots(patterns)), _SLOT_FIELDS
    )
    order_cols = [column for column in _PIECE_COLUMNS if column != "length"]
    ranked = SkewAwareGroups.all_crowded(["length"]).running_sum(
        pieces, order_cols, lit(1)
    )
    join_condition = expr(
        "length = slot_length AND running > first_rank AND running <= end_rank"
    )
    return (
        ranked.join(broadcast(slots), join_condition)
        .withColumn("number", expr("running - 1 - first_rank"))
        .select(
            *_PIECE_COLUMNS,
            expr("first_sequence + number DIV per_sequence").alias("sequence_id"),
            expr("first_offset + number % per_sequence * length").alias("offset"),
        )
    )


def build_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Pack the pieces into one row per `sequence_id`, ready for training.

    `ids` holds `capacity` little-endian 32-bit integers: `n_tokens` token ids followed by padding.
    `pieces` lists each piece's offset, length, document and start, for building attention masks.
    """
    pieces = materialize(pieces, "piece-ids")
    piece_tokens = pieces.select(*_PIECE_COLUMNS, "ids").distinct()
    assigned = lookup_join(
        assign_pieces_to_sequences(pieces, capacity), piece_tokens, _PIECE_COLUMNS
    )
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = aggregate(
        "parts", lit(b""), lambda acc, part: concat(acc, part["ids"])
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return (
        assigned.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(concatenated_ids, capacity * _ID_BYTES, padding).alias("ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
