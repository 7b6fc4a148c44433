"""Vectorized tokenization and token hashing, without allocating a Python object per token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fieldsieve.llm.batches import concat_text_bytes, sliding_uint64

SPACE, LETTER, MARK = 0, 1, 2
BYTE_KINDS = bytes(
    SPACE if byte <= 0x20 else LETTER if byte >= 0x80 or chr(byte).isalnum() else MARK
    for byte in range(256)
)
# UTF-8 lead bytes for U+0080-00BF and U+2000-2FFF (punctuation and symbols), and for U+3000,
# above which scripts are mostly written without spaces.
LATIN_MARKS = 0xC2
GENERAL_MARKS = 0xE2
FIRST_UNSPACED = 0xE3

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LONG_TOKEN_BYTES = 32


@dataclass(frozen=True)
class Tokens:
    """Concatenated token `hashes` of several texts; text i spans `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def span(self, index: int) -> slice:
        return slice(self.bounds[index], self.bounds[index + 1])

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.span(index)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * GOLDEN_RATIO
    return (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of 2 ** `bits` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def tokenize(texts: pa.Array, keep_marks: bool) -> Tokens:
    """Split texts into case-sensitive alphanumeric tokens, plus punctuation runs if `keep_marks`.

    Each Chinese, Japanese or Korean character is a separate token.
    """
    data, bounds = concat_text_bytes(texts)
    kinds = np.frombuffer(bytearray(data.translate(BYTE_KINDS) + bytes(4)), np.uint8)
    is_boundary = np.zeros(len(kinds), bool)
    _classify_wide_characters(np.frombuffer(data, np.uint8), kinds, is_boundary)
    is_boundary[1:] |= kinds[1:] != kinds[:-1]
    is_boundary[bounds] = True

    run_bounds = np.flatnonzero(is_boundary[: len(data) + 1])
    run_kinds = kinds[run_bounds[:-1]]
    token_runs = np.flatnonzero(
        run_kinds != SPACE if keep_marks else run_kinds == LETTER
    )
    starts = run_bounds[token_runs]
    hashes = _hash_runs(data, starts, run_bounds[token_runs + 1] - starts)
    return Tokens(hashes, np.searchsorted(starts, bounds))


def tokenize_on_whitespace(
    data: bytes, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on spaces, control characters and `bounds`, returning token hashes, starts and ends."""
    in_word = np.frombuffer(b" " + data + b" ", np.uint8) > 0x20
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return _hash_runs(data, starts, ends - starts), starts, ends


def _classify_wide_characters(
    data: np.ndarray, kinds: np.ndarray, is_boundary: np.ndarray
) -> None:
    for lead_byte, width in ((LATIN_MARKS, 2), (GENERAL_MARKS, 3)):
        kinds[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = MARK
    unspaced_starts = np.flatnonzero(data >= FIRST_UNSPACED)
    is_boundary[unspaced_starts] = True
    is_boundary[unspaced_starts + np.where(data[unspaced_starts] >= 0xF0, 4, 3)] = True


def _hash_runs(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    blocks = sliding_uint64(data)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_TOKEN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for run in pending:
        hashes[run] = xxhash.xxh3_64_intdigest(
            data[starts[run] : starts[run] + lengths[run]]
        )
    return hashes
