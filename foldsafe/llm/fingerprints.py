"""Lempel-Ziv phrase fingerprints, which approximate the compression distance between texts.

A text is parsed with LZ78 into phrases that each extend an earlier phrase by one character. Texts
with shared content produce similar dictionaries, so the Jaccard similarity of their phrase sets
behaves like a compression distance (Raff and Nicholas, KDD 2017). A bottom-k MinHash signature of
each set estimates that similarity in fixed space.

These are row-wise column functions. They need no shuffle, give identical texts identical
fingerprints, leave other columns unchanged, and return an empty result for empty input.
"""

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf

from foldsafe.llm import ragged
from foldsafe.llm.batches import clean_texts
from foldsafe.session import limit_arrow_batch_size

SIGNATURE_SIZE = 256


def extract_lz_phrases(text: str) -> set[str]:
    """Return the phrase dictionary from a greedy Lempel-Ziv parse of the whole text."""
    phrases: set[str] = set()
    phrase = ""
    for char in text:
        phrase += char
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_signature(text: str, size: int) -> str:
    phrases = extract_lz_phrases(text)
    digests = map(xxhash.xxh32_intdigest, map(str.encode, phrases))
    hashes = np.sort(np.fromiter(digests, "<u4", len(phrases)))
    return base64.b64encode(hashes[_is_first_occurrence(hashes)][:size]).decode()


def _is_first_occurrence(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _estimate_jaccard(left: str, right: str, size: int) -> float:
    if left == right:
        return 1.0
    merged = np.sort(
        np.frombuffer(base64.b64decode(left) + base64.b64decode(right), "<u4")
    )
    is_first = _is_first_occurrence(merged)
    rank = np.cumsum(is_first)
    return np.count_nonzero(~is_first & (rank <= size)) / min(rank[-1], size)


def fingerprint_texts(texts: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Fingerprint each text in an array column, parsing duplicates once per Arrow batch."""

    def compute_signatures(text_lists: pa.Array) -> pa.Array:
        encoded = clean_texts(text_lists.flatten()).dictionary_encode()
        signatures = [
            _compute_signature(text, size)
            for text in ragged.to_pylist(encoded.dictionary)
        ]
        bounds = ragged.lengths_to_bounds(
            text_lists.value_lengths().fill_null(0).to_numpy()
        )
        return ragged.from_values(
            pa.array(signatures, pa.string()).take(encoded.indices), bounds
        )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(compute_signatures, "array<string>")(texts)


def fingerprint_text(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest 32-bit hashes of a text's phrases, encoded as Base64.

    A null or empty text has no phrases, so its fingerprint is the empty string.
    """
    return fingerprint_texts(array(text), size)[0]


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given `size`.

    The estimate is the fraction of the union's smallest hashes that appear in both fingerprints.
    Null is treated as empty. An empty fingerprint scores 1 against another empty one, otherwise 0.
    """

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        sides = (
            ragged.to_pylist(side.fill_null("")) for side in (left_batch, right_batch)
        )
        return pa.array(
            [_estimate_jaccard(a, b, size) for a, b in zip(*sides, strict=True)],
            pa.float64(),
        )

    return arrow_udf(compare, "double")(left, right)
