"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import bind_once
from fieldsieve.llm.columns import binary_search_max

# Process texts in blocks so that a pair over the edit limit can exit early, after its first block.
BLOCK_CHARACTERS = 32
MAX_EDITS = BLOCK_CHARACTERS // 2


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at `max_edits` + 1."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The number of edits must be between 0 and {MAX_EDITS}")

    def strip_and_reverse(pair: Column) -> Column:
        """Strip the common prefix and reverse both texts, which preserves their edit distance."""
        min_length = F.least(F.length(pair[0]), F.length(pair[1]))
        return bind_once(
            binary_search_max(
                min_length, lambda n: pair[0].startswith(F.left(pair[1], n))
            ),
            lambda prefix_len: F.transform(
                pair, lambda s: F.reverse(F.substr(s, prefix_len + 1))
            ),
        )

    stripped = bind_once(
        bind_once(F.array(left, right), strip_and_reverse), strip_and_reverse
    )
    return bind_once(
        stripped, lambda pair: _bit_parallel_distance(pair[0], pair[1], max_edits)
    )


def _bit_parallel_distance(text: Column, pattern: Column, max_edits: int) -> Column:
    """Compute the central 2 * `max_edits` + 1 diagonals of the DP matrix, one column at a time.

    Bit vectors use the standard notation: `vp`/`vn` and `hp`/`hn` mark positive/negative vertical
    and horizontal deltas, `d0` marks zero diagonal deltas, and `eq` marks matching characters.

    The state stores `vp` and `vn` as `rises` and `falls`, where bit b compares the cell on diagonal
    b with the one above it. `score` is the cell on the diagonal that ends in the bottom-right
    corner; it never decreases.
    """
    width = 2 * max_edits + 1
    band_mask = F.lit(2**width - 1).cast("long")
    upper_mask = F.lit(2**max_edits - 1).cast("long")

    def make_state(vp: Column, vn: Column, score: Column, score_mask: Column) -> Column:
        fields = {"rises": vp, "falls": vn, "score": score, "goal": score_mask}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def advance(state: Column, eq: Column) -> Column:
        carry = (eq.bitwiseAND(state.rises) + state.rises).bitwiseXOR(state.rises)
        d0 = carry.bitwiseOR(eq).bitwiseOR(state.falls).bitwiseAND(band_mask)
        return bind_once(d0, lambda d0: shift_band(state, d0))

    def shift_band(state: Column, d0: Column) -> Column:
        hp = state.falls.bitwiseOR(F.bitwise_not(d0.bitwiseOR(state.rises)))
        hn = d0.bitwiseAND(state.rises)
        shifted_d0 = F.shiftright(d0, 1)
        vp = hn.bitwiseOR(F.bitwise_not(shifted_d0.bitwiseOR(hp))).bitwiseAND(band_mask)
        score = state.score + (d0.bitwiseAND(state.goal) == 0).cast("int")
        return make_state(vp, shifted_d0.bitwiseAND(hp), score, state.goal)

    def short_circuit(state: Column, next_state: Column) -> Column:
        return F.when(state.score > max_edits, state).otherwise(next_state)

    def scan_chars(initial_state: Column, chars: Column, window: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            matches = (chars[i] == F.get(window, i + bit) for bit in range(width))
            eq = sum(
                F.when(is_match, 2**bit).otherwise(0)
                for bit, is_match in enumerate(matches)
            )
            return short_circuit(
                state, bind_once(eq.cast("long"), lambda bits: advance(state, bits))
            )

        return F.aggregate(_indices(chars), initial_state, step)

    def scan_blocks(
        initial_state: Column, text_blocks: Column, pattern_blocks: Column
    ) -> Column:
        def step(state: Column, i: Column) -> Column:
            window = F.concat_ws(
                "", F.get(pattern_blocks, i), F.get(pattern_blocks, i + 1)
            )
            pair = F.array(F.split(text_blocks[i], ""), F.split(window, ""))
            return short_circuit(
                state, bind_once(pair, lambda p: scan_chars(state, p[0], p[1]))
            )

        return F.aggregate(_indices(text_blocks), initial_state, step)

    length_diff = F.length(pattern) - F.length(text)
    score_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), max_edits + length_diff
    )
    initial_state = make_state(
        band_mask - upper_mask, upper_mask, F.abs(length_diff), score_mask
    )
    blocks = F.array(
        _split_into_blocks(text),
        _split_into_blocks(F.concat(F.lit(" " * max_edits), pattern)),
    )
    final_state = bind_once(
        blocks, lambda pair: scan_blocks(initial_state, pair[0], pair[1])
    )
    return F.least(final_state.score, F.lit(max_edits + 1))


def _split_into_blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), 0)


def _indices(items: Column) -> Column:
    return F.transform(items, lambda _, index: index)
