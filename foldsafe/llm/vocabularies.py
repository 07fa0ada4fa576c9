"""Tokenizer files, read on the driver and shipped to the executors as bytes."""

import base64
import os
import string
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from foldsafe.errors import InputError
from foldsafe.llm import ragged
from foldsafe.llm.segments import Segments, split_at_safe_boundaries

MAX_FILE_BYTES = 64 << 20
SEGMENTS_PER_CALL = 256

# Pre-tokenization regex for byte-level BPE rank files, applied before any merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PROBE_TEXT = "One of the 12 cats' bowls, it's\nfull.\n- Größe: 3 4 (in the\tend)  ok \n été 日本 語 ."


@dataclass(frozen=True)
class VocabularyFile:
    """The contents of a tokenizer file and the suffix that identifies its library."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "VocabularyFile":
        """Read a file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if not path.is_file():
            raise InputError(
                f"No tokenizer file {path}; name its folder or set TOKENIZER_DIR"
            )
        if path.stat().st_size > MAX_FILE_BYTES:
            raise InputError(f"{path} is too large to send to every executor")
        return cls(path.suffix, path.read_bytes())

    def ranks(self) -> dict[bytes, int]:
        """Parse a `.tiktoken` file into a mapping from token to rank."""
        lines = map(bytes.split, self.content.splitlines())
        return {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }


class LibraryTokenizer:
    """A Hugging Face `.json` or SentencePiece `.model` tokenizer that encodes texts by segment.

    Texts are split at spaces, at newlines and before trailing punctuation, but only where doing so
    leaves the token IDs of a probe text unchanged. If no split is safe, texts are encoded whole.
    Finer splits leave fewer distinct segments to encode.
    """

    def __init__(self, file: VocabularyFile):
        self._pieces = self._json = None
        if file.suffix == ".model":
            self._pieces = sentencepiece.SentencePieceProcessor(
                model_proto=file.content
            )
        elif file.suffix == ".json":
            # Disable tokenizer parallelism, as Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._json = tokenizers.Tokenizer.from_buffer(file.content)
            self._json.no_truncation()
            self._json.no_padding()
        else:
            raise InputError(
                f"A tokenizer is a .json or .model file, not {file.suffix}"
            )
        probe_segments = [*_PROBE_TEXT.split(), *_PROBE_TEXT.partition(" ")]
        self._ignores_spaces = self._json is not None and (
            list(map(list, self._encode_joined(probe_segments)))
            == self._encode_each(probe_segments)
        )
        for delimiters in (
            (b" \n", self._word_ends()),
            (b" \n", b""),
            (b" ", b""),
            (b"", b""),
        ):
            self.separators, self.word_ends = delimiters
            if self._cuts_change_nothing():
                break

    def cut(self, texts: pa.Array) -> Segments:
        """Split texts into segments whose concatenated token IDs equal those of the whole text."""
        return split_at_safe_boundaries(
            self._marked(texts), self.separators, self.word_ends
        )

    def encode(self, segments: list[str]) -> Iterator[Sequence[int]]:
        """Yield the token IDs of each segment, without BOS, EOS or other special tokens."""
        encode_batch = (
            self._encode_joined if self._ignores_spaces else self._encode_each
        )
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            yield from encode_batch(segments[start : start + SEGMENTS_PER_CALL])

    def _encode_each(self, segments: list[str]) -> list[list[int]]:
        if self._pieces is not None:
            return self._pieces.encode(
                [segment[1:] for segment in segments], num_threads=1
            )
        encodings = self._json.encode_batch_fast(segments, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_joined(self, segments: list[str]) -> list[array]:
        """Encode segments as one space-joined text to avoid a tokenizer call per segment."""
        encoding = self._json.encode(" ".join(segments), add_special_tokens=False)
        starts = [start for start, _ in encoding.offsets]
        ids = array("I", encoding.ids)
        bounds = np.searchsorted(
            starts, ragged.lengths_to_bounds([len(segment) + 1 for segment in segments])
        )
        return [ids[start:stop] for start, stop in pairwise(bounds.tolist())]

    def _marked(self, texts: pa.Array) -> pa.Array:
        """Prepend a space to each text for SentencePiece, mirroring the dummy prefix it adds."""
        return (
            texts
            if self._pieces is None
            else pc.binary_join_element_wise(" ", texts, "")
        )

    def _word_ends(self) -> bytes:
        """Return punctuation that the pre-tokenizer splits off and no added token contains."""
        if self._json is None or self._json.pre_tokenizer is None:
            return b""
        added_chars = "".join(
            token.content for token in self._json.get_added_tokens_decoder().values()
        )
        pre_tokenize = self._json.pre_tokenizer.pre_tokenize_str
        candidates = (char for char in string.punctuation if char not in added_chars)
        return "".join(
            char for char in candidates if len(pre_tokenize(f"word{char}")) == 2
        ).encode()

    def _cuts_change_nothing(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        segments = self.cut(probe)
        segment_ids = self.encode(
            ragged.to_pylist(segments.distinct.take(segments.codes))
        )
        (expected_ids,) = self._encode_each(ragged.to_pylist(self._marked(probe)))
        return list(chain.from_iterable(segment_ids)) == expected_ids
