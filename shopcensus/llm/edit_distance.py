"""Banded bit-parallel edit distance (Myers, 1999) of any width, as a column expression.

Adjacent cells of the DP matrix differ by at most one, so a word of deltas fits in two bit vectors:
`rises` for +1 and `falls` for -1. The first band is a single word that slides down the diagonal
(Hyyrö, 2003), one step per character. If the distance exceeds that band, the band doubles until it
is wide enough. The matrix is then split into strips one word high, and each strip is computed only
in the square tiles that intersect the band, one tile column at a time.

Local names follow the papers: `vp`/`vn` and `hp`/`hn` are the positive/negative vertical and
horizontal delta vectors, and `d0` marks the cells whose diagonal delta is zero.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    concat,
    conv,
    floor,
    get,
    getbit,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract_all,
    repeat,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    split,
    startswith,
    substr,
    transform,
    try_element_at,
    when,
)

from shopcensus.functions.logic import let
from shopcensus.llm.frames import make_struct

# A word plus its carry bit must fit in a signed 64-bit integer.
_WORD_BITS = 62
_ALL = 2**_WORD_BITS - 1
_LAST = 2 ** (_WORD_BITS - 1)
_PREFIX_CHARS = 512
# Chunk width is this fraction of the characters per allowed edit, so that chunks are long enough
# to be rare but still outnumber the edits.
_PIECE_SHARE, _SCANNED_CHARS = 0.75, 1500
# Target number of segments to search for chunks, and minimum number of chunks per segment.
_STRETCHES, _STRETCH_PIECES = 12, 12
# One string per bit position, holding that bit of every number below `_WORD_BITS`.
_POSITION_BIT_PATTERNS = [
    "".join(str(index >> bit & 1) for index in range(_WORD_BITS)) for bit in range(6)
]


def low_bits_mask(num_bits: Column) -> Column:
    """Return a mask with the lowest `num_bits` bits set, clamped to between 0 and 62 bits."""
    shift = greatest(lit(0), least(num_bits, lit(_WORD_BITS))).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), shift) - 1


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _bitwise_nor(*masks: Column) -> Column:
    return bitwise_not(_bitwise_or(*masks))


def _pair_struct(longer: Column, shorter: Column) -> Column:
    return make_struct(longer=longer, shorter=shorter)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two strings, using binary search."""
    max_length = least(length(left), length(right))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        step = F.pow(lit(2), exponent).cast("int")
        is_match = left.substr(prefix_length + 1, step) == right.substr(
            prefix_length + 1, step
        )
        return when(is_match, prefix_length + step).otherwise(prefix_length)

    exponents = sequence(floor(log2(max_length + 1)), lit(0).cast("long"))
    return least(aggregate(exponents, lit(0), extend_prefix), max_length)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Remove the common prefix from both strings and reverse them."""
    texts = pair["longer"], pair["shorter"]

    def reverse_suffixes(prefix_length: Column) -> Column:
        return _pair_struct(
            *(reverse(substr(text, prefix_length + 1)) for text in texts)
        )

    return let(common_prefix_length(*texts), reverse_suffixes)


def _initial_edge(num_negative: Column) -> Column:
    """Return a tile edge whose first `num_negative` deltas are -1 and whose others are +1."""
    negative_mask = low_bits_mask(num_negative)
    return make_struct(rises=_ALL - negative_mask, falls=negative_mask)


def _advance_column(state: Column, equal: Column) -> Column:
    """Advance a tile by one column, given `equal`, the mask of rows that match its character.

    `gains` and `losses` are shift registers that start as the tile's upper edge. Each column shifts
    out the low bit and shifts in a new high bit, so they end up as the lower edge.
    """
    vp, vn = state["rises"], state["falls"]
    hp_in = state["gains"].bitwiseAND(1)
    hn_in = state["losses"].bitwiseAND(1)
    match_with_carry = equal.bitwiseOR(hn_in)

    def update_deltas(xh: Column) -> Column:
        hp = vn.bitwiseOR(_bitwise_nor(xh, vp))
        hn = vp.bitwiseAND(xh)
        hp_shifted = shiftleft(hp, 1).bitwiseOR(hp_in)
        next_vp = _bitwise_or(
            shiftleft(hn, 1), hn_in, _bitwise_nor(equal, vn, hp_shifted)
        )
        return make_struct(
            rises=next_vp.bitwiseAND(_ALL),
            falls=hp_shifted.bitwiseAND(equal.bitwiseOR(vn)),
            gains=shiftright(state["gains"], 1).bitwiseOR(hp.bitwiseAND(_LAST)),
            losses=shiftright(state["losses"], 1).bitwiseOR(hn.bitwiseAND(_LAST)),
        )

    return let(
        (match_with_carry.bitwiseAND(vp) + vp)
        .bitwiseXOR(vp)
        .bitwiseOR(match_with_carry),
        update_deltas,
    )


def _row_bits(rows: Column) -> Column:
    """Map each character in one word of rows to the bitmask of the rows that contain it.

    Each distinct character gets an index, and each bit plane holds one bit of every row's index.
    """

    def build_mask_map(alphabet: Column) -> Column:
        def match_index(planes: Column, index: Column) -> Column:
            flip_masks = (
                getbit(index, lit(bit)) - 1
                for bit in range(len(_POSITION_BIT_PATTERNS))
            )
            matches = (
                planes[bit].bitwiseXOR(flip_mask)
                for bit, flip_mask in enumerate(flip_masks)
            )
            return reduce(
                lambda left, right: left.bitwiseAND(right), matches, lit(_ALL)
            )

        def build_bit_planes(texts: Column) -> Column:
            bit_strings = (
                call_function("translate", texts[0], texts[1], lit(p))
                for p in _POSITION_BIT_PATTERNS
            )
            return array(*(conv(digits, 2, 10).cast("long") for digits in bit_strings))

        texts = array(array_join(reverse(rows), ""), array_join(alphabet, ""))
        planes = let(texts, build_bit_planes)
        masks = let(
            planes,
            lambda bit_planes: transform(
                alphabet, lambda _, i: match_index(bit_planes, i)
            ),
        )
        return map_from_arrays(alphabet, masks)

    return let(array_distinct(rows), build_mask_map)


def _char_match_mask(masks_by_char: Column, char: Column) -> Column:
    return coalesce(try_element_at(masks_by_char, char), lit(0))


def _column_match_masks(rows: Column, columns: Column) -> Column:
    """Return, for each column, the bitmask of the rows with the same character."""

    def look_up_masks(masks_by_char: Column) -> Column:
        return transform(columns, lambda char: _char_match_mask(masks_by_char, char))

    return let(_row_bits(rows), look_up_masks)


def _extract_chunks(text: Column, pattern: Column | str) -> Column:
    return regexp_extract_all(text, concat(lit("(?s)"), lit(pattern)), 1)


def _is_word_unchanged(word: Column, rows: Column, columns: Column) -> Column:
    """Check whether advancing over `columns` is guaranteed to leave `word` unchanged.

    This holds if its cells decrease to a minimum and then increase, and the minimum's diagonal has
    no edits: values never decrease along a diagonal, and adjacent cells differ by at most one.
    """
    min_index = bit_count(word["falls"])
    is_unimodal = (word["falls"] == low_bits_mask(min_index)) & (
        word["rises"] == _ALL - word["falls"]
    )
    return is_unimodal & startswith(substr(rows, min_index + 1), columns)


def _single_word_distance(trimmed: Column, limit: Column) -> Column:
    """Return the distance using a single-word band, or null if it exceeds `limit`.

    `limit` must be at least the length difference and less than the word size.

    The word holds a column's cells starting `margin` above the main diagonal. Rows beyond either
    end of the longer string can hold any character, as no optimal path passes through them. A strip
    that cannot change the word is skipped, which leaves the next strip's `upper` row masks null.
    """
    length_diff = length(trimmed["longer"]) - length(trimmed["shorter"])
    margin = shiftright(limit - length_diff, 1)
    padded = concat(
        repeat(lit(" "), margin), trimmed["longer"], lit(" " * 2 * _WORD_BITS)
    )
    chunked = make_struct(
        rows=_extract_chunks(padded, f"(.{{{_WORD_BITS}}})"),
        columns=_extract_chunks(trimmed["shorter"], f"(.{{1,{_WORD_BITS}}})"),
        last_diagonal=margin + length_diff,
    )
    null_masks = lit(None).cast("map<string, long>")

    def scan_strips(strips: Column) -> Column:
        def build_row_masks(index: Column | int) -> Column:
            return let(split(strips["rows"][index], ""), _row_bits)

        def advance_word(word: Column, equal: Column) -> Column:
            vp, vn = word["rises"], word["falls"]

            def update_deltas(d0: Column) -> Column:
                hp = vn.bitwiseOR(_bitwise_nor(d0, vp))
                d0_shifted = shiftright(d0, 1)
                return make_struct(
                    rises=_bitwise_or(
                        vp.bitwiseAND(d0), _bitwise_nor(d0_shifted, hp)
                    ).bitwiseAND(_ALL),
                    falls=d0_shifted.bitwiseAND(hp),
                    distance=word["distance"] + 1 - getbit(d0, strips["last_diagonal"]),
                )

            carry_bits = (equal.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return let(_bitwise_or(carry_bits, equal, vn), update_deltas)

        def advance_strip(acc: Column, columns: Column) -> Column:
            def compute_strip(mask_maps: Column) -> Column:
                upper, lower = mask_maps[0], mask_maps[1]

                def get_match_mask(char: Column, offset: Column) -> Column:
                    low = call_function(
                        "shiftright", _char_match_mask(upper, char), offset
                    )
                    high = call_function(
                        "shiftleft", _char_match_mask(lower, char), _WORD_BITS - offset
                    )
                    return low.bitwiseOR(high).bitwiseAND(_ALL)

                match_masks = transform(split(columns, ""), get_match_mask)
                word = aggregate(match_masks, acc["word"], advance_word)
                return make_struct(word=word, upper=lower, strips=acc["strips"] + 1)

            word, strip_index = acc["word"], acc["strips"]
            rows = concat(strips["rows"][strip_index], strips["rows"][strip_index + 1])
            skipped_state = make_struct(
                word=word, upper=null_masks, strips=strip_index + 1
            )
            mask_maps = array(
                coalesce(acc["upper"], build_row_masks(strip_index)),
                build_row_masks(strip_index + 1),
            )
            return (
                when(word["distance"] > limit, acc)
                .when(_is_word_unchanged(word, rows, columns), skipped_state)
                .otherwise(let(mask_maps, compute_strip))
            )

        initial_word = make_struct(
            rises=_ALL - low_bits_mask(margin),
            falls=low_bits_mask(margin),
            distance=length_diff,
        )
        return aggregate(
            strips["columns"],
            make_struct(word=initial_word, upper=null_masks, strips=lit(0)),
            advance_strip,
            lambda acc: when(acc["word"]["distance"] <= limit, acc["word"]["distance"]),
        )

    return let(chunked, scan_strips)


def _compute_lower_edges(upper_edges: Column, match_masks: Column) -> Column:
    """Compute a strip's tiles from left to right. Deltas outside the band are treated as +1."""

    def advance_tile(acc: Column, upper: Column) -> Column:
        left = acc["left"]
        start = make_struct(
            rises=left["rises"],
            falls=left["falls"],
            gains=upper["rises"],
            losses=upper["falls"],
        )

        def record_edges(end: Column) -> Column:
            padding = greatest(offset + _WORD_BITS - F.size(match_masks), lit(0))
            hp, hn = (
                call_function("shiftright", end[name], padding)
                for name in ("gains", "losses")
            )
            lower = make_struct(
                rises=hp + (_ALL - low_bits_mask(_WORD_BITS - padding)), falls=hn
            )
            right = make_struct(rises=end["rises"], falls=end["falls"])
            return make_struct(left=right, edges=array_append(acc["edges"], lower))

        offset = F.size(acc["edges"]) * _WORD_BITS
        columns = F.slice(match_masks, offset + 1, _WORD_BITS)
        return let(aggregate(columns, start, _advance_column), record_edges)

    initial_state = make_struct(
        left=_initial_edge(lit(0)), edges=F.slice(upper_edges, 1, 0)
    )
    return aggregate(upper_edges, initial_state, advance_tile, lambda acc: acc["edges"])


def _distance_delta(edges: Column, num_cells: Column) -> Column:
    """Sum the deltas over the first `num_cells` cells of consecutive edges."""

    def sum_edge_deltas(edge: Column, index: Column) -> Column:
        mask = low_bits_mask(num_cells - index * _WORD_BITS)
        num_positive, num_negative = (
            bit_count(edge[name].bitwiseAND(mask)) for name in ("rises", "falls")
        )
        return num_positive - num_negative

    return aggregate(transform(edges, sum_edge_deltas), lit(0), lambda acc, x: acc + x)


def _slice_chars(chars: Column, start: Column, size: Column) -> Column:
    """Slice a character array, with nulls out of bounds. `slice` would copy the whole array first."""
    return transform(sequence(start, start + size - 1), lambda i: get(chars, i))


def _multi_word_distance(char_arrays: Column, limit: Column) -> Column:
    """Return the distance, or null above `limit`, which must be at least the length difference."""
    rows = char_arrays["shorter"]
    columns = char_arrays["longer"]
    length_diff = F.size(columns) - F.size(rows)
    # Number of extra diagonals in the band on each side of those between the two corners.
    margin = shiftright(limit - length_diff, 1)
    num_tiles = 1 + ceil(limit / _WORD_BITS).cast("int")

    def advance_strip(acc: Column, top_row: Column) -> Column:
        def shift_band(edges: Column) -> Column:
            corner = acc["corner"] + _WORD_BITS
            return make_struct(
                edges=array_append(F.slice(edges, 2, num_tiles), _initial_edge(lit(0))),
                corner=corner + _distance_delta(edges, lit(_WORD_BITS)),
                distance=corner
                + _distance_delta(edges, _WORD_BITS + margin + length_diff),
            )

        band_chars = _slice_chars(columns, top_row - margin, limit + _WORD_BITS)
        match_masks = let(
            _slice_chars(rows, top_row, lit(_WORD_BITS)),
            lambda chars: _column_match_masks(chars, band_chars),
        )
        edges = let(
            match_masks, lambda masks: _compute_lower_edges(acc["edges"], masks)
        )
        # Stop early: the distance never decreases along the final cell's diagonal.
        return when(acc["distance"] > limit, acc).otherwise(let(edges, shift_band))

    edges = transform(
        sequence(lit(0), num_tiles - 1),
        lambda tile: _initial_edge(margin - tile * _WORD_BITS),
    )
    return aggregate(
        sequence(lit(0), F.size(rows) - 1, lit(_WORD_BITS)),
        make_struct(edges=edges, corner=margin, distance=length_diff),
        advance_strip,
        lambda acc: when(acc["distance"] <= limit, acc["distance"]),
    )


def _to_padded_char_arrays(trimmed: Column) -> Column:
    """Convert both strings to arrays, with a common suffix that fills the last strip at no cost."""
    padding = repeat(lit(" "), _WORD_BITS - length(trimmed["shorter"]) % _WORD_BITS)
    texts = (concat(trimmed[name], padding) for name in ("longer", "shorter"))
    return _pair_struct(*(F.slice(split(text, ""), 1, length(text)) for text in texts))


def _prefix_distance(trimmed: Column, limit: Column) -> Column:
    """Return the distance of prefixes ending on the final cell's diagonal, or null above `limit`.

    Spark's built-in `levenshtein` is compiled, so it rejects a pair faster on short prefixes.
    """
    longer = trimmed["longer"]
    shorter = trimmed["shorter"]
    length_diff = length(longer) - length(shorter)

    def compare_prefixes(num_chars: Column) -> Column:
        prefixes = F.left(longer, length_diff + num_chars), F.left(shorter, num_chars)
        distance = call_function("levenshtein", *prefixes, limit)
        return let(distance, lambda edits: when(edits >= 0, edits))

    # Unrelated texts exceed the limit within a few times `limit` characters.
    short_prefix_distance = compare_prefixes(least(3 * limit, lit(_PREFIX_CHARS // 3)))
    long_prefix_distance = when(
        short_prefix_distance.isNotNull(), compare_prefixes(lit(_PREFIX_CHARS))
    )
    return when(limit < _PREFIX_CHARS, long_prefix_distance).otherwise(length_diff)


def _count_absent_chunks(
    segment: Column, search_window: Column, piece: Column
) -> Column:
    """Count the disjoint matches of the regex `piece` in `segment` that `search_window` lacks.

    A short window is scanned once per chunk; for a long one, its substrings are hashed instead.
    """

    def count_missing(inputs: Column) -> Column:
        chunks, window = inputs["pieces"], inputs["other"]
        missing_by_scan = F.filter(chunks, lambda chunk: ~window.contains(chunk))
        substrings = _extract_chunks(window, concat(lit("(?="), piece, lit(").")))
        missing_by_hash = let(
            array_except(chunks, substrings),
            lambda missing: F.filter(
                chunks, lambda chunk: array_contains(missing, chunk)
            ),
        )
        return F.size(
            when(length(window) <= _SCANNED_CHARS, missing_by_scan).otherwise(
                missing_by_hash
            )
        )

    return let(
        make_struct(pieces=_extract_chunks(segment, piece), other=search_window),
        count_missing,
    )


def _missing_chunks_bound(left: Column, right: Column, limit: Column) -> Column:
    """Count the disjoint chunks of `left` that are missing from `right`, capped at `limit + 1`.

    Each missing chunk requires an edit, and unrelated strings miss more than the limit allows. Each
    segment of chunks is searched for only as far from its position as `limit` edits can shift it.
    """
    num_chars = length(left)
    target_width = floor(num_chars * _PIECE_SHARE / greatest(limit, lit(1)))

    def build_layout(width: Column) -> Column:
        chunks_per_segment = greatest(
            ceil(num_chars / (width * _STRETCHES)), lit(_STRETCH_PIECES)
        )
        return make_struct(
            piece=concat(lit("(.{"), width.cast("string"), lit("})")),
            span=(chunks_per_segment * width).cast("int"),
            lead=shiftright(num_chars - length(right) + limit, 1),
        )

    def count_missing(layout: Column) -> Column:
        def add_segment(acc: Column, start: Column) -> Column:
            segment = substr(left, start + 1, layout["span"])
            window_start = greatest(start - layout["lead"], lit(0))
            search_window = substr(right, window_start + 1, layout["span"] + limit)
            num_missing = when(acc > limit, 0).otherwise(
                _count_absent_chunks(segment, search_window, layout["piece"])
            )
            return acc + num_missing

        return aggregate(
            sequence(lit(0), num_chars, layout["span"]), lit(0), add_segment
        )

    layout = let(greatest(least(target_width, lit(_WORD_BITS)), lit(1)), build_layout)
    return least(let(layout, count_missing), limit + 1)


def _band_doubling_distance(
    trimmed: Column, lower_bound: Column, limit: Column
) -> Column:
    """Compute the distance with a band that starts above `lower_bound` and doubles up to `limit`."""
    initial_width = 2 * greatest(lower_bound, lit(_WORD_BITS))

    def compute_tiled(char_arrays: Column) -> Column:
        def try_band(distance: Column, doublings: Column) -> Column:
            width = least(limit, F.pow(lit(2), doublings) * initial_width).cast("int")
            return coalesce(
                distance,
                let(
                    width,
                    lambda band_limit: _multi_word_distance(char_arrays, band_limit),
                ),
            )

        max_doublings = ceil(
            log2(greatest(limit + 1, initial_width) / initial_width)
        ).cast("int")
        return aggregate(
            sequence(lit(0), max_doublings), lit(None).cast("int"), try_band
        )

    single_word = let(
        least(limit, lit(_WORD_BITS - 1)),
        lambda band_limit: _single_word_distance(trimmed, band_limit),
    )
    multi_word = let(_to_padded_char_arrays(trimmed), compute_tiled)
    return coalesce(
        when(lower_bound < _WORD_BITS, single_word),
        when(limit >= _WORD_BITS, multi_word),
    )


def _measure_trimmed(
    left: Column, right: Column, limit: Column, distance_fn: Callable
) -> Column:
    """Strip the common prefix and suffix from two strings and apply `distance_fn` to the rest.

    Returns null if the length difference alone exceeds `limit`.
    """
    length_diff = length(left) - length(right)
    pair = when(length_diff >= 0, _pair_struct(left, right)).otherwise(
        _pair_struct(right, left)
    )
    trimmed = let(let(pair, _strip_prefix_and_reverse), _strip_prefix_and_reverse)
    return when(F.abs(length_diff) <= limit, let(trimmed, distance_fn))


def distance_lower_bound(left: Column, right: Column, limit: Column) -> Column:
    """Return a cheap lower bound on `banded_distance`, or null if the bound exceeds `limit`."""
    limit = limit.cast("int")
    return _measure_trimmed(
        left, right, limit, lambda trimmed: _prefix_distance(trimmed, limit)
    )


def banded_distance(left: Column, right: Column, limit: Column | int) -> Column:
    """Return the Levenshtein distance in code points; null if above `limit` or a string is null.

    Runtime is proportional to the string length times the band width, in words, that the actual
    distance requires.
    """

    def compute_with_limit(max_distance: Column) -> Column:
        def compute_distance(trimmed: Column) -> Column:
            length_diff = length(trimmed["longer"]) - length(trimmed["shorter"])
            effective_limit = least(max_distance, length(trimmed["longer"]))
            lower_bound = greatest(
                _missing_chunks_bound(
                    trimmed["longer"], trimmed["shorter"], effective_limit
                ),
                length_diff,
            )
            return let(
                lower_bound,
                lambda bound: when(
                    bound <= max_distance,
                    _band_doubling_distance(trimmed, bound, max_distance),
                ),
            )

        return _measure_trimmed(left, right, max_distance, compute_distance)

    return let(lit(limit).cast("int"), compute_with_limit)
