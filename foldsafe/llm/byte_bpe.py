"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
the same two tokens. Each prefix of a text therefore has exactly one valid last token: the one that
is compatible with the last token of the prefix preceding it. The prefix table stores these last
tokens, and so represents the encodings of all prefixes. Appending text extends the table, and an
edit recomputes only nearby entries.
"""

from array import array
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from foldsafe.errors import InputError
from foldsafe.llm import ragged
from foldsafe.llm.batches import (
    clean_texts,
    cache_per_worker,
    make_struct_array,
    make_text_udf,
    with_struct_fields,
)
from foldsafe.llm.segments import (
    SegmentCache,
    find_safe_boundaries,
    split_at_safe_boundaries,
)
from foldsafe.llm.vocabularies import SPLIT_PATTERN, VocabularyFile

SEPARATORS = b" \n"
MAX_CACHE_ENTRIES = 400_000


class _BoundedCache(dict):
    """A memoizing dictionary that computes values on a cache miss and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class PrefixEncoder:
    """BPE encoder that builds and reads prefix tables for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._size = max(ranks.values()) + 1
        self._bytes: list[bytes | None] = [None] * self._size
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._lengths = [len(token or b"") for token in self._bytes]
        self._spellings = pa.array(self._bytes, pa.binary())
        self._matches = regex.compile(SPLIT_PATTERN).findall
        # Aho-Corasick automaton: each state is a token prefix, and state 0 is the empty prefix.
        self._stems = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._stems)}
        self._moves = _BoundedCache(self._move)
        self._endings = _BoundedCache(self._tokens_ending)
        self._halves = _BoundedCache(self._last_merge)
        self._fits = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, self._size))
        )
        self._segment_ids = SegmentCache(
            lambda misses: map(self._packed_ids, misses), pa.binary()
        )

    def extend(self, table: list[int], pretoken: bytes) -> list[int]:
        """Extend the prefix table of one pre-token (a split pattern match) in place."""
        transitions = self._moves
        is_compatible = self._fits
        vocab_size = self._size
        state, end = 0, len(table)
        for byte in pretoken[:end]:
            state = transitions[state << 8 | byte][0]
        for byte in pretoken[end:]:
            end += 1
            state, candidates = transitions[state << 8 | byte]
            for token, length in candidates:
                if length == end or is_compatible[table[-length] * vocab_size + token]:
                    table.append(token)
                    break
        return table

    def table(self, text: str) -> list[int]:
        """Build a text's prefix table: the last token at each byte, computed per pre-token."""
        return [
            token
            for match in self._matches(text)
            for token in self.extend([], match.encode())
        ]

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover the token IDs by backtracking from the end of a prefix table."""
        token_ids = []
        end = len(table)
        lengths = self._lengths
        while end > 0:
            token = table[end - 1]
            token_ids.append(token)
            end -= lengths[token]
        token_ids.reverse()
        return token_ids

    def edited_table(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the prefix table after replacing `text[start:end]` with `replacement`.

        Only the span between the nearest safe boundaries is pre-tokenized again. A pre-token whose
        start offset is unchanged reuses its entries up to the edit.
        """
        data = text.encode()
        start_byte = len(text[:start].encode())
        end_byte = len(text[:end].encode())
        is_boundary = find_safe_boundaries(np.frombuffer(data, np.uint8), SEPARATORS)
        boundaries = [0, *np.flatnonzero(is_boundary).tolist(), len(data)]
        left = boundaries[max(bisect_left(boundaries, start_byte) - 1, 0)]
        right = boundaries[
            min(bisect_left(boundaries, end_byte + 1), len(boundaries) - 1)
        ]

        reusable, offset = {}, left
        for match in self._matches(data[left:right].decode()):
            match_end = offset + len(match.encode())
            reusable[offset], offset = (
                table[offset : min(match_end, start_byte)],
                match_end,
            )
        new_table = table[:left]
        for match in self._matches(
            data[left:start_byte].decode() + replacement + data[end_byte:right].decode()
        ):
            match = match.encode()
            new_table += self.extend(
                reusable.get(len(new_table), [])[: len(match)], match
            )
        return new_table + table[right:]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        segments = split_at_safe_boundaries(texts, SEPARATORS)
        packed_ids = segments.join(self._segment_ids(segments.distinct))
        data, offsets = ragged.flatten_bytes(packed_ids)
        return ragged.from_values(data.view(np.int32), offsets // 4)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes; null if any ID is not in the vocabulary."""
        ids, offsets = ragged.flatten_values(id_lists)
        in_range = (ids >= 0) & (ids < self._size)
        token_indices = pa.array(
            np.where(in_range, ids, 0).astype(np.int32), mask=~in_range
        )
        tokens = self._spellings.take(token_indices)
        has_invalid_id = ragged.row_sums(
            tokens.is_null().to_numpy(zero_copy_only=False), offsets
        )
        row_indices = pa.array(np.arange(len(id_lists)), mask=has_invalid_id)
        return ragged.concat_rows(tokens, offsets).take(row_indices)

    def _packed_ids(self, segment: str) -> bytes:
        return array("i", self.ids(self.table(segment))).tobytes()

    def _move(self, key: int) -> tuple[int, tuple]:
        prefix = self._stems[key >> 8] + bytes([key & 0xFF])
        while prefix not in self._states:
            prefix = prefix[1:]
        return self._endings[self._states[prefix]]

    def _tokens_ending(self, state: int) -> tuple[int, tuple]:
        """Return the state and a (token ID, length) pair per token ending there, longest first."""
        prefix = self._stems[state]
        suffixes = (prefix[start:] for start in range(len(prefix)))
        return state, tuple(
            (self._ranks[s], len(s)) for s in suffixes if s in self._ranks
        )

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """Return the pair of tokens whose merge produces `token`, or None for a single byte."""
        parts = [bytes([byte]) for byte in self._bytes[token]]
        while len(parts) > 2:
            ranks = (
                self._ranks.get(left + right, self._size)
                for left, right in pairwise(parts)
            )
            rank, i = min((rank, i) for i, rank in enumerate(ranks))
            if rank >= token:
                raise InputError(
                    f"Token {token} is not a merge of two tokens of lower rank"
                )
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (
            (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens re-encode to the same pair.

        Undoes their merges, latest first, checking for an earlier merge across the token boundary.
        """
        rank_limit = self._size
        while (
            self._ranks.get(self._bytes[left] + self._bytes[right], rank_limit)
            >= rank_limit
        ):
            left_pair = self._halves[left]
            right_pair = self._halves[right]
            if left_pair and (left > right or not right_pair):
                rank_limit, left = left, left_pair[1]
            elif right_pair:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit, right = right + 1, right_pair[0]
            else:
                return True
        return False


@dataclass(frozen=True)
class ByteBpe:
    """Tokenizer column functions for a `.tiktoken` vocabulary. None of them triggers a shuffle.

    Null texts, prefix tables and ID lists are treated as empty. Rows are processed independently:
    duplicates get identical results, other columns are preserved, and empty input stays empty.
    """

    encoder: Callable[[], PrefixEncoder]

    @classmethod
    def load(cls, spark: SparkSession, vocabulary: VocabularyFile) -> "ByteBpe":
        """Create a tokenizer and broadcast its vocabulary to the executors."""
        return cls(cache_per_worker(spark, lambda: PrefixEncoder(vocabulary.ranks())))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs, matching tiktoken without special tokens."""
        return make_text_udf(lambda texts: self.encoder().encode(texts), "array<int>")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes; null if any ID is not in the vocabulary."""

        def decode(id_lists: pa.Array) -> pa.Array:
            return self.encoder().decode(id_lists)

        return arrow_udf(decode, "binary")(ids)

    def prefix_table(self, text: Column | str) -> Column:
        """Return the last token at each byte, to store with the text for incremental updates."""

        def build_tables(texts: pa.Array) -> pa.Array:
            tables = map(self.encoder().table, ragged.to_pylist(texts))
            return pa.array(tables, pa.list_(pa.int32()))

        return make_text_udf(build_tables, "array<int>")(text)

    def ids_of_table(self, table: Column | str) -> Column:
        """Recover a text's token IDs from its prefix table."""

        def ids(tables: pa.Array) -> pa.Array:
            id_lists = (self.encoder().ids(_table_to_list(table)) for table in tables)
            return pa.array(id_lists, pa.list_(pa.int32()))

        return arrow_udf(ids, "array<int>")(table)

    def edit(
        self, docs: DataFrame, start: Column, end: Column, replacement: Column
    ) -> DataFrame:
        """Replace code points [`start`, `end`) of `text` and incrementally update `prefix_table`.

        Out-of-range positions are clamped to the text, and a null position means its end.
        """

        def edit(
            texts: pa.Array,
            tables: pa.Array,
            starts: pa.Array,
            ends: pa.Array,
            inserts: pa.Array,
        ) -> pa.Array:
            texts, inserts = (
                ragged.to_pylist(clean_texts(x)) for x in (texts, inserts)
            )
            rows = zip(
                texts,
                tables,
                starts.to_pylist(),
                ends.to_pylist(),
                inserts,
                strict=True,
            )
            new_texts, new_tables = [], []
            for text, table, start_pos, end_pos, insert in rows:
                start_pos = (
                    len(text)
                    if start_pos is None
                    else min(max(start_pos, 0), len(text))
                )
                end_pos = len(text) if end_pos is None else max(end_pos, start_pos)
                table = _table_to_list(table) or self.encoder().table(text)
                new_texts.append(text[:start_pos] + insert + text[end_pos:])
                new_table = self.encoder().edited_table(
                    text, table, start_pos, end_pos, insert
                )
                new_tables.append(np.array(new_table, np.int32))
            tables = pa.array(new_tables, pa.list_(pa.int32()))
            return make_struct_array(
                text=pa.array(new_texts, pa.string()), prefix_table=tables
            )

        edit_udf = arrow_udf(edit, "text string, prefix_table array<int>")
        udf_args = start.cast("int"), end.cast("int"), replacement.cast("string")
        return with_struct_fields(docs, edit_udf("text", "prefix_table", *udf_args))

    def append(self, docs: DataFrame, suffix: Column) -> DataFrame:
        """Append `suffix` to `text` and incrementally update `prefix_table`."""
        return self.edit(docs, lit(None), lit(None), suffix)


def _table_to_list(table: pa.ListScalar) -> list[int]:
    return table.values.to_numpy().tolist() if table.is_valid else []
