"""Split a batch of texts into segments so that each distinct segment is processed only once."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldsafe.llm import ragged

SPACE = 0x20
CACHE_BYTES = 20 << 20


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded texts: each text is a row of `codes` that index into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, segments: pa.Array, bounds: np.ndarray) -> "Segments":
        """Dictionary-encode a flat array of segments, with `bounds` delimiting each text."""
        encoded = segments.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per text, given one number or vector per distinct segment."""
        return ragged.row_sums(values.take(self.codes, axis=0), self.bounds)

    def join(self, values: pa.Array) -> pa.Array:
        """Concatenate `values` per text, given one string or bytes value per distinct segment."""
        return ragged.concat_rows(values.take(self.codes), self.bounds)


def split_at(data: np.ndarray, bounds: np.ndarray, is_start: np.ndarray) -> Segments:
    """Losslessly split flattened UTF-8 texts before each byte flagged in `is_start`."""
    is_start[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(is_start)
    segments = ragged.from_bytes(data, np.append(starts, len(data)), pa.string())
    return Segments.of(segments, np.searchsorted(starts, bounds))


def find_safe_boundaries(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Return a mask of the single separators that lie between two visible characters.

    Tokenizers that split on whitespace never emit a token spanning the start of such a separator.
    Non-ASCII whitespace and the SentencePiece space marker all have the lead byte C2 or E1 to E3,
    so any character with one of those lead bytes is treated as possible whitespace.
    """
    is_boundary = np.zeros(len(data), bool)
    for separator in separators:
        is_boundary[1:-1] |= data[1:-1] == separator
    indices = np.flatnonzero(is_boundary)
    before = data[indices - 1]
    after = data[indices + 1]
    two_before = data.take(indices - 2, mode="clip")
    three_before = data.take(indices - 3, mode="clip")
    is_unsafe = (
        (before <= SPACE) | (after <= SPACE) | (two_before == 0xC2) | (after == 0xC2)
    )
    for lead_byte in (three_before, after):
        is_unsafe |= (lead_byte >= 0xE1) & (lead_byte <= 0xE3)
    is_boundary[indices[is_unsafe]] = False
    return is_boundary


def split_at_safe_boundaries(
    texts: pa.Array, separators: bytes, word_ends: bytes = b""
) -> Segments:
    """Split texts at safe boundaries, keeping each separator at the start of the next segment.

    A character in `word_ends` also starts a new segment when it follows an ASCII letter.
    """
    data, bounds = ragged.flatten_bytes(texts)
    is_start = find_safe_boundaries(data, separators)
    if word_ends:
        is_word_end = (
            data[1:]
            .tobytes()
            .translate(bytes(byte in word_ends for byte in range(256)))
        )
        prev_indices = np.flatnonzero(np.frombuffer(is_word_end, bool))
        lowered = data[prev_indices] | 0x20
        is_start[prev_indices[(lowered >= ord("a")) & (lowered <= ord("z"))] + 1] = True
    is_start[bounds[1:][np.diff(bounds) > 0] - 1] = False
    return split_at(data, bounds, is_start)


def words(texts: pa.Array) -> Segments:
    """Split texts on whitespace."""
    split = pc.utf8_split_whitespace(texts)
    flat = split.flatten()
    is_nonempty = pc.binary_length(flat).to_numpy() > 0
    bounds = ragged.lengths_to_bounds(is_nonempty)[split.offsets.to_numpy()]
    return Segments.of(flat if is_nonempty.all() else flat.filter(is_nonempty), bounds)


def split_words(texts: pa.Array) -> Segments:
    """Split texts into lowercase runs of letters, including their combining marks."""
    tokens = words(texts)
    lowered = pc.utf8_lower(tokens.distinct)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(has_non_alpha), r"[^\pL\pM]+\pM*|^\pM+", " "
    )
    runs = words(pc.replace_with_mask(lowered, has_non_alpha, cleaned))
    counts = np.diff(runs.bounds)[tokens.codes]
    codes = runs.codes[ragged.spans(runs.bounds[tokens.codes], counts)]
    return Segments(
        runs.distinct, codes, ragged.lengths_to_bounds(counts)[tokens.bounds]
    )


class SegmentCache:
    """Memoise a function per segment, in two Arrow arrays limited to `CACHE_BYTES` in total."""

    def __init__(self, compute: Callable[[list[str]], Iterable], kind: pa.DataType):
        self._compute = compute
        self._segments = pa.array([], pa.string())
        self._results = pa.array([], kind)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        """Return the result for each segment, computing all cache misses in a single call."""
        hits = pc.index_in(self._segments, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))

        uncached = distinct.take(misses)
        computed = pa.array(
            list(self._compute(ragged.to_pylist(uncached))), self._results.type
        )
        segments = pa.concat_arrays([self._segments, uncached])
        results = pa.concat_arrays([self._results, computed])
        n_bytes = segments.nbytes + results.nbytes
        # Evict the newest entries first, because frequent segments tend to be cached early.
        n_retained = (
            len(segments) * CACHE_BYTES // (2 * n_bytes)
            if n_bytes > CACHE_BYTES
            else None
        )
        self._segments, self._results = segments[:n_retained], results[:n_retained]
        return results.take(cache_indices)
