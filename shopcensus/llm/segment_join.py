"""Pass-Join (Li et al., 2011) for lines that differ by at most one edit per `chars_per_edit`.

Treat a line as a cyclic sequence of segments. A segment is a witness if it is unchanged and, for
every n, the n segments before it contain at most n edits. By the cycle lemma, t edits leave all but
t segments as witnesses. It is therefore enough to index any t + 1 segments of a line and probe with
every substring of the other lines. The index is partitioned into cells by line length and position,
and an index hit is kept only if the four preceding segments are consistent with a witness. None of
these filters causes false negatives.

Most lines are split into exactly t + 1 segments. A line that shares a passage with many others is
split into twice as many if it is long enough. Only its rarest segments are indexed, so the common
passage produces no candidate pairs.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from shopcensus.llm.frames import (
    literal_dataframe,
    allow_subset_key_joins,
    make_struct,
    with_fields,
)
from shopcensus.llm.memory import release_plans
from shopcensus.llm.packed_text import (
    LEAD_WORDS,
    WORD_CHARS,
    lane_mask,
    shifted_words,
    splice_words,
    count_unmatched_codes,
)
from shopcensus.operators.joins import broadcast_if_small, lookup_join, union_all
from shopcensus.sources.scratch import materialize

# The constants below tune the execution plan and do not affect results.
_CHUNK_CHARS = 50
_TASK_SEGMENTS = 500_000
# This many segments fill a 128 MB hash table. Larger cells are joined in key buckets (shares).
_HASHED_SEGMENTS, _MOST_SHARES = 1_150_000, 8
# A batch (sweep) joins at most `_MOST_SHARES` buckets. Shuffled substrings use key slices instead.
_MOST_SWEEPS, _MOST_SLICES = 8, 16
_PASS_SEGMENTS, _MOST_PASSES = 30_000_000, 16
# Every line must probe a second index, at a cost of this many common-passage pairs per line.
_PAIRS_PER_PROBED_LINE = 8

_LINE_COLUMNS = ("line", "doc_id", "length", "group")
_LOOKBACK_COLUMNS = tuple(f"back_{number + 1}" for number in range(LEAD_WORDS))
_INDEX_COLUMNS = (*_LINE_COLUMNS, "seeks", "at", *_LOOKBACK_COLUMNS)
# Spark generates null checks for nullable columns, and the JVM compiles long methods poorly.
_NON_NULL_COLUMNS = (
    "line",
    "length",
    "first",
    "last",
    "width",
    "low",
    "span",
    "block",
    "task",
)
_CONTEXT_WORD_COLUMNS = (
    *(f"lead_word_{number}" for number in range(LEAD_WORDS)),
    "word",
    "next_word",
)
# Offset, in codes, of the third and fourth context windows within a word before the substring.
_DISTANT_START = 4


class _LengthBand(NamedTuple):
    """Line lengths `low` to `high`, whose matches have lengths `shortest` to `longest`.

    `width` is the minimum segment width of those matches. Each cell covers `span` positions and
    holds at most `segments` segments. The cells of all earlier bands fill `tasks_before` tasks.
    """

    low: int
    high: int
    shortest: int
    longest: int
    width: int
    span: int
    segments: float
    tasks_before: float = 0.0

    @property
    def cells(self) -> int:
        return self.high // self.span + 1


def _plan_length_bands(
    counts: Sequence[Row], chars_per_edit: int
) -> Iterator[_LengthBand]:
    """Yield length bands covering all lines, given line counts by `length` and `seeks`."""
    high = chars_per_edit - 1
    for low in sorted(row.length for row in counts):
        if low <= high:
            continue
        high = low + low // chars_per_edit
        shortest = low - low // (chars_per_edit + 1)
        longest = high + high // chars_per_edit
        span = _CHUNK_CHARS * max(1, round(high / chars_per_edit / _CHUNK_CHARS))
        width, segments = chars_per_edit, 0.0
        for length, is_probe, n_lines in counts:
            if shortest <= length <= (high if is_probe else longest):
                max_edits = length // chars_per_edit
                shifts = (
                    max_edits + (high - (max(low, length) if is_probe else low)) / 2
                )
                width = min(width, length // (max_edits + 1))
                segments += n_lines * min(
                    max_edits + 1, (span + shifts) / chars_per_edit + 2
                )
        yield _LengthBand(low, high, shortest, longest, width, span, segments)


def _group_bands_into_passes(bands: Sequence[_LengthBand]) -> list[list[_LengthBand]]:
    """Group the bands into passes that are joined sequentially to bound shuffle file size."""
    pass_size = max(
        _PASS_SEGMENTS, sum(band.cells * band.segments for band in bands) / _MOST_PASSES
    )
    passes, offset = {}, 0
    for band in bands:
        passes.setdefault(
            (offset + band.cells * band.segments / 2) // pass_size, []
        ).append(band)
        offset += band.cells * band.segments
    return list(passes.values())


def _shares(bands: Sequence[_LengthBand], density: float) -> int:
    """Count the hash tables needed by the largest task: one cell plus any smaller ones before it."""
    cell_sizes = [band.segments for band in bands]
    max_task_size = max(cell_sizes) + _TASK_SEGMENTS * (
        min(cell_sizes) < _TASK_SEGMENTS
    )
    return math.ceil(max_task_size * density / _HASHED_SEGMENTS)


def _non_null_div(dividend: Column, divisor: Column | int) -> Column:
    """Return a non-nullable integer quotient, so downstream expressions need no null checks."""
    return zeroifnull(call_function("div", dividend, lit(divisor)).cast("int"))


def _slice_words(lines: DataFrame, first: Column, last: Column) -> DataFrame:
    """Slice `words` to the range needed by substrings from `first` to `last`, including context."""
    skipped = _non_null_div(first, WORD_CHARS)
    sliced = F.slice(
        "words",
        skipped + 1,
        _non_null_div(last, WORD_CHARS) - skipped + len(_CONTEXT_WORD_COLUMNS),
    )
    return lines.withColumns({"skipped": skipped, "words": sliced})


def _context_words(number: Column) -> dict[str, Column]:
    """Select from `words` the word where a substring starts, its preceding words and the next."""
    return {
        name: coalesce(get("words", number + offset), lit(0))
        for offset, name in enumerate(_CONTEXT_WORD_COLUMNS)
    }


def _cell_layout(key_chars: Column) -> dict[str, Column]:
    """Return the per-cell columns: the cell hash, the key mask and the number of codes compared."""
    return {
        "cell": F.hash("low", "block"),
        "key_lanes": lane_mask(0, least(key_chars, lit(WORD_CHARS))),
        "chars": least("width", lit(WORD_CHARS - 1)),
    }


def _substring_columns() -> dict[str, Column]:
    """Return the join `key` and lookback columns for the substring starting at `lane` of its word.

    `back_<n>` is the n-th word-sized group of codes before the substring.
    """
    *preceding, current = (
        splice_words(*map(col, (*pair, "lane")))
        for pair in pairwise(_CONTEXT_WORD_COLUMNS)
    )
    key = F.hash("cell", current.bitwiseAND(col("key_lanes")))
    return {"key": key, **dict(zip(_LOOKBACK_COLUMNS, reversed(preceding)))}


def _periodic_range_columns(min_start: Column, n_periods: int) -> dict[str, Column]:
    """Return the range in which a chunk's substrings and their context lie in a periodic region.

    The range runs from `repeats_start` (at least `min_start`) to `repeats_stop` (exclusive). From
    `repeats_again` on, each substring equals the one `n_periods` periods before it.
    """
    start, period, stop = (
        zeroifnull(col("repetition")[name]) for name in ("start", "period", "stop")
    )
    start = greatest(start + LEAD_WORDS * WORD_CHARS, min_start)
    return {
        "repeats_start": start,
        "repeats_again": start + period * n_periods,
        "repeats_stop": stop - WORD_CHARS + 1,
    }


def _drop_periodic_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate periodic substrings, setting `at` to null on the remaining representatives.

    Otherwise, two lines that repeat the same phrase would match on every pair of occurrences.
    """
    is_outside = expr("at >= repeats_stop OR at < repeats_start")
    deduplicated = rows.filter(is_outside | expr("at < repeats_again"))
    return deduplicated.withColumn("at", when(is_outside, col("at")))


def _min_window_edits(n: int) -> Column:
    """Return a lower bound on the edits in a window over the n-th segment before an index hit.

    The window may shift by up to n positions. The first window ends at the substring. The second
    ends two codes into the preceding segment.
    """
    chars = col("chars")

    def get_window(prefix: str, start: Column | int) -> Column:
        return splice_words(
            col(f"{prefix}back_{n}"), col(f"{prefix}back_{n - 1}"), start
        )

    if n == 1:
        mask = lane_mask(WORD_CHARS - chars, WORD_CHARS)
        return count_unmatched_codes(
            col("other_back_1"), shifted_words(col("back_1"), 1), mask
        )
    if n == 2:
        start = WORD_CHARS + 2 - chars
        mask = lane_mask(greatest(WORD_CHARS - 2 - chars, lit(2)), WORD_CHARS - 2)
        return count_unmatched_codes(
            get_window("other_", start), shifted_words(get_window("", start), 2), mask
        )
    first_lane = n * (WORD_CHARS - chars) - _DISTANT_START
    mask = lane_mask(least(first_lane, lit(WORD_CHARS)), WORD_CHARS)
    shifted = (get_window("", _DISTANT_START + shift) for shift in range(-n, n + 1))
    return count_unmatched_codes(get_window("other_", _DISTANT_START), shifted, mask)


def _filter_possible_witnesses(
    hits: DataFrame, is_eligible: Column, chars_per_edit: int
) -> DataFrame:
    """Keep the index hits that satisfy `is_eligible` and could come from a witness segment.

    Nearly all hits fail on the first window, so only that window is checked in the join. Each
    later window is evaluated in its own generated method, on the few remaining rows.
    """
    shift = zeroifnull(col("at") - col("other_at"))
    length_diff = col("length") - col("other_length")
    max_edits = _non_null_div(least("length", "other_length"), chars_per_edit)
    is_valid_shift = F.abs(shift) + F.abs(length_diff - shift) <= max_edits
    return (
        hits.filter((_min_window_edits(1) <= 1) & is_valid_shift & is_eligible)
        .transform(
            with_fields, make_struct(near=_min_window_edits(1) + _min_window_edits(2))
        )
        .filter("near <= 2")
        .transform(with_fields, make_struct(third=_min_window_edits(3)))
        .transform(with_fields, make_struct(fourth=_min_window_edits(4)))
        .filter("third + fourth <= 4")
    )


def _with_match_bounds(banded_lines: DataFrame, chars_per_edit: int) -> DataFrame:
    """Add each line's allowed `edits` and bounds on an in-band match's length difference and shift.

    Shifting a segment costs one edit per position, plus the edits needed to make up the remaining
    length difference.
    """
    max_edits = _non_null_div(col("length"), chars_per_edit)
    min_diff = greatest(col("low") - col("length"), when(col("seeks"), 0))
    max_diff = col("high") - col("length")
    return banded_lines.withColumns(
        {
            "edits": max_edits,
            "least_surplus": min_diff,
            "most_surplus": max_diff,
            "least_shift": greatest(
                shiftright(min_diff - max_edits + 1, 1), -max_edits
            ),
            "most_shift": least(shiftright(max_diff + max_edits, 1), max_edits),
        }
    )


class _SegmentIndex(ABC):
    """Strategy for splitting `lines` into segments and choosing which segments to index."""

    def __init__(self, lines: DataFrame, chars_per_edit: int):
        self.lines = lines
        self.chars_per_edit = chars_per_edit
        # Distance between segment starts after the first `chars_per_edit` segments.
        self.spacing = chars_per_edit

    @abstractmethod
    def start(self, segment: Column) -> Column:
        """Return the start offset of a segment within its line."""

    @abstractmethod
    def key_chars(self) -> Column:
        """Return a key width that fits every segment that can shift into a `block`."""

    @abstractmethod
    def runs(self, banded_lines: DataFrame) -> DataFrame:
        """Return each position `block` with the `first` and `last` segment that can shift there."""


class _MinimalSegmentIndex(_SegmentIndex):
    """Index that splits each line into exactly one more segment than its allowed edits.

    Segments are `chars_per_edit` wide, except for the first few, which are narrower to fit the
    extra one. The first witness has at most as many edits as segments before it, and at most four
    more edits than segments after it. This limits the blocks each segment must be assigned to.
    """

    def start(self, segment: Column) -> Column:
        return greatest(segment * col("width"), (segment - 1) * self.chars_per_edit)

    def key_chars(self) -> Column:
        is_wide = col("block") * col("span") >= self.chars_per_edit**2
        return when(is_wide, self.chars_per_edit).otherwise(col("width"))

    def runs(self, banded_lines: DataFrame) -> DataFrame:
        def segment_at(position: Column, drift: int) -> Column:
            """Return the fractional segment at `position` if each earlier segment adds `drift`."""
            wide_segment = (position + self.chars_per_edit) / (
                self.chars_per_edit + drift
            )
            return least(position / (col("width") + drift), wide_segment)

        block_start = col("block") * col("span")
        trailing_edits = col("edits") + LEAD_WORDS
        block_end = block_start + col("span") - 1
        first = greatest(
            segment_at(block_start, 1),
            segment_at(block_start - col("most_shift"), 0),
            segment_at(block_start - col("most_surplus") - trailing_edits, -1),
        )
        last = least(
            segment_at(block_end, -1),
            segment_at(block_end - col("least_shift"), 0),
            segment_at(block_end - col("least_surplus") + trailing_edits, 1),
            "edits",
        )
        blocks = sequence(
            lit(0), _non_null_div(col("high") - col("width"), col("span"))
        )
        bounds = make_struct(
            first=ceil(first).cast("int"), last=floor(last).cast("int")
        )
        segment_ranges = with_fields(
            banded_lines.withColumn("block", explode(blocks)), bounds
        )
        return segment_ranges.filter("first <= last")


class _RareSegmentIndex(_SegmentIndex):
    """Index that splits each line into half-width segments and keeps only the rarest."""

    def __init__(self, lines: DataFrame, chars_per_edit: int):
        super().__init__(lines, chars_per_edit)
        self.spacing = chars_per_edit // 2
        segment_numbers = sequence(
            lit(0), _non_null_div(col("length"), self.spacing) - 1
        )
        offset = self.start(col("segment"))
        context = _context_words(_non_null_div(offset, WORD_CHARS))
        codes = splice_words(context["word"], context["next_word"], offset % WORD_CHARS)
        segments = lines.withColumn("segment", explode(segment_numbers)).select(
            "line",
            "length",
            "segment",
            codes.bitwiseAND(lane_mask(0, self.spacing)).alias("piece"),
        )
        rank = row_number().over(Window.partitionBy("line").orderBy("count", "segment"))
        ranked = lookup_join(
            segments, segments.groupBy("piece").count(), ["piece"]
        ).withColumn("rank", rank)
        rarest = ranked.filter(
            col("rank") <= _non_null_div(col("length"), chars_per_edit) + 1
        )
        selected = rarest.groupBy("line").agg(collect_list("segment").alias("chosen"))
        self.lines = materialize(lines.join(selected, "line"), "rare-segments")

    def start(self, segment: Column) -> Column:
        return segment * self.spacing

    def key_chars(self) -> Column:
        return lit(self.spacing)

    def runs(self, banded_lines: DataFrame) -> DataFrame:
        shifts = col("least_shift"), col("most_shift")
        bounds = (
            greatest(self.start(col("first")) + shift, lit(0)) for shift in shifts
        )
        blocks = sequence(*(_non_null_div(bound, col("span")) for bound in bounds))
        segment_ranges = banded_lines.withColumn("first", explode("chosen")).withColumn(
            "last", col("first")
        )
        return segment_ranges.withColumn("block", explode(blocks))


def _orient_pair() -> Column:
    """Return each ordering of a pair in which `line` is a probe that may follow `other_line`.

    The join already produces both orderings for probe lines of equal length.
    """
    original = make_struct(line=col("line"), other_line=col("other_line"))
    swapped = make_struct(line=col("other_line"), other_line=col("line"))
    emit_original = expr("(other_doc_id > doc_id) IS NOT TRUE")
    emit_swapped = expr(
        "other_seeks AND length > other_length AND (doc_id > other_doc_id) IS NOT TRUE"
    )
    return array_compact(
        array(when(emit_original, original), when(emit_swapped, swapped))
    )


def _probe_index(
    probe_lines: DataFrame, index: _SegmentIndex, bands: Sequence[_LengthBand]
) -> Iterator[DataFrame]:
    """Pair each probe `line` in the bands with every indexed `other_line` that may match it.

    Text chunks are shuffled to their cells and exploded into substrings there. A hash table cannot
    spill, so each cell is joined in enough key buckets to keep its worst-case size within limits. A
    batch of a few buckets reads one shuffle. If that takes more than a few batches, the substrings
    themselves are shuffled by key into a sort-merge join, which can spill and whose skewed keys
    adaptive query execution splits. Substrings take many times the space of their text, so they are
    processed one key slice at a time. Each batch or slice is yielded to be materialized separately.
    """
    band_rows, n_tasks = [], 0.0
    for band in bands:
        band_rows.append(band._replace(tasks_before=n_tasks)._asdict())
        n_tasks += band.cells * min(band.segments / _TASK_SEGMENTS, 1)
    sql_types = {int: "int", float: "double"}
    schema = ", ".join(
        f"{name} {sql_types[py_type]}"
        for name, py_type in _LengthBand.__annotations__.items()
    )
    band_table = broadcast(
        literal_dataframe(probe_lines.sparkSession, band_rows, schema)
    )
    n_buckets = _shares(bands, index.chars_per_edit / index.spacing)
    use_hash_join = n_buckets <= _MOST_SHARES * _MOST_SWEEPS

    def partition_and_explode(
        chunks: DataFrame, periodic_columns: dict[str, Column]
    ) -> DataFrame:
        """Assign chunks to tasks and emit one row per `number` from `first` to `last`."""
        tasks_per_cell = least(col("segments") / _TASK_SEGMENTS, lit(1))
        chunks = chunks.select(
            *(
                *_LINE_COLUMNS,
                "first",
                "last",
                "skipped",
                "words",
                "width",
                "low",
                "span",
                "block",
            ),
            *("repetition", "seeks"),
            (col("tasks_before") + col("block") * tasks_per_cell)
            .cast("int")
            .alias("task"),
        ).withColumns({name: zeroifnull(name) for name in _NON_NULL_COLUMNS})
        if use_hash_join:
            chunks = chunks.repartitionById(int(n_tasks) + 2, "task")
        numbers = explode(sequence("first", "last"))
        chunk_columns = _cell_layout(index.key_chars()) | periodic_columns
        return chunks.withColumns(chunk_columns).withColumn("number", numbers)

    first = col("first")
    last = col("last")
    number = col("number")
    block_start = col("block") * col("span")
    max_start = col("length") - col("width")
    probe_chunks = (
        probe_lines.filter(col("length").between(bands[0].low, bands[-1].high))
        .join(band_table, expr("length BETWEEN low AND high"))
        .withColumn(
            "block", explode(sequence(lit(0), _non_null_div(max_start, col("span"))))
        )
        .withColumn("first", _non_null_div(block_start, WORD_CHARS))
        .withColumn(
            "last",
            _non_null_div(least(block_start + col("span") - 1, max_start), WORD_CHARS),
        )
    )
    probes = (
        _slice_words(probe_chunks, first * WORD_CHARS, last * WORD_CHARS)
        .transform(
            partition_and_explode, _periodic_range_columns(first * WORD_CHARS, 1)
        )
        .withColumns(_context_words(number - first))
        .withColumn("lane", explode(lit(list(range(WORD_CHARS)))))
        .withColumn("at", number * WORD_CHARS + col("lane"))
        .transform(_drop_periodic_duplicates)
        .withColumns(_substring_columns())
    )

    indexed_lines = index.lines.filter(
        col("length").between(bands[0].shortest, bands[-1].longest)
    )
    is_in_range = expr("length BETWEEN shortest AND if(seeks, high, longest)")
    segment_ranges = index.runs(
        _with_match_bounds(
            indexed_lines.join(band_table, is_in_range), index.chars_per_edit
        )
    )
    uniform_start = index.start(greatest(first, lit(index.chars_per_edit)))
    segments = (
        _slice_words(segment_ranges, index.start(first), index.start(last))
        .transform(
            partition_and_explode, _periodic_range_columns(uniform_start, index.spacing)
        )
        .withColumn("at", index.start(number))
        .withColumn("word_no", _non_null_div(col("at"), WORD_CHARS) - col("skipped"))
        .withColumns(_context_words(col("word_no")))
        .withColumn("lane", zeroifnull(col("at") % WORD_CHARS))
        .transform(_drop_periodic_duplicates)
        .withColumns(_substring_columns())
        .select(
            "task",
            "key",
            *(col(name).alias(f"other_{name}") for name in _INDEX_COLUMNS),
        )
    )
    # If both lines are probes, only the longer one searches. `_orient_pair` restores the order.
    is_target = expr(
        "if(other_seeks, length >= other_length, (other_doc_id > doc_id) IS NOT TRUE)"
    )
    are_distinct = expr("line != other_line AND (group = other_group) IS NOT TRUE")
    pair_columns = [
        *_LINE_COLUMNS,
        *(f"other_{name}" for name in (*_LINE_COLUMNS, "seeks")),
    ]

    def join_bucket(bucket: int, join_hint: str) -> DataFrame:
        in_bucket = (
            pmod("key", lit(n_buckets)) == bucket if n_buckets > 1 else lit(True)
        )
        joined = probes.filter(in_bucket).join(
            segments.filter(in_bucket).hint(join_hint), ["task", "key"]
        )
        return _filter_possible_witnesses(
            joined, is_target & are_distinct, index.chars_per_edit
        ).select(pair_columns)

    if use_hash_join:
        batch_size, join_hint = _MOST_SHARES, "shuffle_hash"
    else:
        n_buckets, batch_size, join_hint = min(n_buckets, _MOST_SLICES), 1, "merge"
    for start in range(0, n_buckets, batch_size):
        buckets = range(start, min(start + batch_size, n_buckets))
        pairs = (
            union_all(join_bucket(bucket, join_hint) for bucket in buckets)
            .groupBy(pair_columns)
            .count()
        )
        yield pairs.select(inline(_orient_pair()), col("count").alias("evidence"))


def _stored(batches: Iterable[DataFrame]) -> DataFrame:
    """Materialize the batches of a pass sequentially and sum `evidence` per pair."""
    results = []
    for batch in batches:
        release_plans(batch.sparkSession)
        results.append(materialize(batch, "met"))
    if len(results) == 1:
        return results[0]
    pairs = union_all(results).groupBy("line", "other_line")
    return materialize(pairs.agg(F.sum("evidence").alias("evidence")), "met")


def find_candidate_matches(
    lines: DataFrame, passage_stats: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Pair each probe `line` (where `seeks` is true) with every `other_line` that may match it.

    The candidates include a few false positives. `lines` is read many times and must also have a
    `doc_id`, a `length` that allows at least one edit, and the columns from `pack_text`.
    `passage_stats` is the result of `passage_holders` for those lines. Lines in later documents or
    in the same group are excluded. A pair's `evidence` is its number of possible witnesses.
    """
    counts = lines.groupBy("length", "seeks").count().collect()
    bands = list(_plan_length_bands(counts, chars_per_edit))
    searches = []
    skew_threshold = math.sqrt(
        sum(row["count"] for row in counts) * _PAIRS_PER_PROBED_LINE
    )
    is_skewed = (col("has_room") & (col("holders") >= skew_threshold)).alias(
        "is_crowded"
    )
    line_flags = passage_stats.select("line", "group", is_skewed).filter(
        "is_crowded OR group IS NOT NULL"
    )
    line_flags = materialize(line_flags, "marks")
    lines = lines.join(broadcast_if_small(line_flags), "line", "left")
    probe_lines = lines.filter("seeks")
    if not line_flags.filter("is_crowded").isEmpty():
        rare_index = _RareSegmentIndex(lines.filter("is_crowded"), chars_per_edit)
        lengths = [
            length
            for (length,) in rare_index.lines.select("length").distinct().collect()
        ]
        matching_bands = (
            band
            for band in bands
            if any(band.shortest <= n <= band.longest for n in lengths)
        )
        searches.append(
            (
                rare_index,
                [band._replace(width=rare_index.spacing) for band in matching_bands],
            )
        )
        lines = lines.filter("is_crowded IS NOT TRUE")
    searches.append((_MinimalSegmentIndex(lines, chars_per_edit), bands))
    candidates = [lines.selectExpr("line", "line other_line", "0L evidence").limit(0)]
    with allow_subset_key_joins(lines.sparkSession):
        for index, index_bands in searches:
            candidates += [
                _stored(_probe_index(probe_lines, index, pass_bands))
                for pass_bands in _group_bands_into_passes(index_bands)
            ]
    return union_all(candidates)
