"""Normalise leetspeak, inserted spacing and repeated characters with a noisy channel model.

Each input character may decode to itself, to a letter that it resembles, or to nothing if it only
separates or repeats letters. These alternatives form a lattice. The Viterbi algorithm finds the
most likely path under the channel costs and a character language model of the corpus, so "1d10t",
"i d i o t", "id iot" and "idioooot" all become "idiot" while "2024" and "well," are unchanged.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldsafe.llm import ragged
from foldsafe.llm.batches import clean_texts, cache_per_worker, make_text_udf
from foldsafe.llm.segments import SPACE, Segments, split_at, split_words
from foldsafe.session import limit_arrow_batch_size

# Candidate letters for each character: leetspeak, a masked vowel, and Cyrillic homoglyphs.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "#": "h",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
# Characters that may be inserted between letters, including soft hyphens and zero-width characters.
SEPARATORS = " .-_*/,~\u00ad\u200b\u200c\u200d"
PUNCTUATION = ".,:;!?()'\"-"

# Channel costs, in nats, of substituting or deleting a character.
SUBSTITUTION_COST = 2.5
SEPARATOR_COST = 1.0
JOINING_COST = 6.0
REPETITION_COST = 0.5
DOUBLING_COST = 8.0
# Channel costs of leaving a non-letter character unchanged.
PUNCTUATION_COST = 1.0
RARE_SYMBOL_COST = 4.0
LEETSPEAK_CONTEXT_COST = 8.0

# The model's alphabet is a word boundary, the letters a to z (ignoring accents), and a few hash
# buckets for all other letters. Each symbol is predicted from the previous three.
BOUNDARY = 0
N_SYMBOLS = 40
NGRAM_ORDER = 4
N_STATES = N_SYMBOLS ** (NGRAM_ORDER - 1)

# Longer runs without whitespace are split into several lattices to bound the decoder's memory use.
LATTICE_SLOTS = 64
LATTICE_BATCH_SIZE = 8192

# Sentinel emitted for a deleted character: one past the last Unicode code point.
_EPSILON = 0x110000
_MAX_SUBSTITUTIONS = max(map(len, CHAR_SUBSTITUTIONS.values()))


def _encode_char(char: str) -> int:
    if unicodedata.category(char)[0] not in "LM":
        return BOUNDARY
    base = unicodedata.normalize("NFKD", char)[0]
    return (
        1 + ord(base) - ord("a")
        if "a" <= base <= "z"
        else 27 + ord(base) % (N_SYMBOLS - 27)
    )


def _factorise_chars(code_points: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return the distinct characters and, for each position, its index into them."""
    present = np.bincount(code_points) > 0
    return [chr(point) for point in np.flatnonzero(present)], (np.cumsum(present) - 1)[
        code_points
    ]


def _encode_code_points(code_points: np.ndarray) -> np.ndarray:
    chars, index = _factorise_chars(code_points)
    return np.array([_encode_char(char) for char in chars], np.int32)[index]


def _next_state(state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return (state * N_SYMBOLS + symbol) % N_STATES * (symbol != BOUNDARY)


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model: a fixed-size (10 MB) table of costs in nats per state and symbol."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Smooth n-gram counts by Witten-Bell interpolation with all shorter contexts."""
        probs = np.full((1, N_SYMBOLS), 1 / N_SYMBOLS, np.float32)
        for order in range(1, NGRAM_ORDER + 1):
            table = counts.reshape(-1, N_SYMBOLS**order).sum(axis=0, dtype=np.float32)
            # Update in place, one block at a time, because the highest-order table is large.
            for block in table.reshape(-1, *probs.shape):
                n_types = np.count_nonzero(block, axis=1, keepdims=True).clip(1)
                block[:] = (block + n_types * probs) / (
                    block.sum(axis=1, keepdims=True) + n_types
                )
            probs = table.reshape(-1, N_SYMBOLS)
        costs = -np.log(probs.clip(np.finfo(np.float32).tiny, 1, out=probs), out=probs)
        # A boundary that follows another boundary does not end a word, so it has no cost.
        costs[0, BOUNDARY] = 0
        return cls(costs.ravel())

    def cost(self, state: np.ndarray, symbol: np.ndarray | int) -> np.ndarray:
        """Return the negative log probability of each symbol given its state."""
        return self.costs.take(state * N_SYMBOLS + symbol)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in batches:
        words = split_words(clean_texts(batch["text"]))
        padded = pc.binary_join_element_wise(
            " " * (NGRAM_ORDER - 1), words.distinct, " ", ""
        )
        code_points, bounds = ragged.to_code_points(padded)
        symbols = _encode_code_points(code_points)
        ngrams = sum(
            np.roll(symbols, lag) * N_SYMBOLS**lag for lag in range(NGRAM_ORDER)
        )
        weights = np.repeat(
            np.bincount(words.codes, minlength=len(padded)), np.diff(bounds)
        )
        in_word = ngrams % N_SYMBOLS**2 > 0
        np.add.at(counts, ngrams[in_word], weights[in_word])
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "n": counts[observed]})


def fit_character_model(docs: DataFrame, text: str = "text") -> CharacterModel:
    """Fit a character n-gram model on all texts. Each task emits one row per distinct n-gram.

    There are at most `N_SYMBOLS ** NGRAM_ORDER` n-grams. If there are none, the model is uniform.
    """
    limit_arrow_batch_size(docs.sparkSession)
    partial = docs.select(col(text).alias("text")).mapInArrow(
        _count_ngrams, "gram long, n long"
    )
    totals = partial.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_SYMBOLS**NGRAM_ORDER, np.float32)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return CharacterModel.from_counts(counts)


def _is_spaced_out(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Flag the tokens that continue a word of three or more evenly spaced characters."""
    starts = offsets[:-1]
    last_byte = data[offsets[1:] - 1]
    length = pc.utf8_length(ragged.from_bytes(data, offsets, pa.string())).to_numpy()
    length = length - np.add.reduceat(data <= SPACE, starts, dtype=np.int32)
    can_end_word = (length == 1) | (length == 2) & np.isin(last_byte, list(b".,!?;:"))
    spacing = gaps * (np.roll(length == 1, 1) & can_end_word)
    return (spacing > 0) & (
        (spacing == np.roll(spacing, 1)) | (spacing == np.roll(spacing, -1))
    )


def _is_word_continuation(
    model: CharacterModel, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Flag the tokens that the model scores as more likely to continue the previous word.

    Deleting a space only changes the cost of the next few symbols, so this check of its ASCII
    neighbours avoids the full search for nearly all spaces.
    """
    candidates = np.flatnonzero(gaps == 1)
    sizes = np.diff(offsets)
    spaces = offsets[candidates]
    prev_size = sizes[candidates - 1]
    next_size = sizes[candidates]
    before = [
        data.take(spaces - n, mode="clip") * (n <= prev_size)
        for n in range(NGRAM_ORDER - 1, 0, -1)
    ]
    after = [
        data.take(spaces + n, mode="clip") * (n < next_size)
        for n in range(1, NGRAM_ORDER)
    ]
    symbols = np.array(
        [_encode_char(chr(byte).lower()) for byte in range(256)], np.int32
    )

    joined_state = split_state = np.zeros(len(candidates), np.int32)
    for byte in before:
        joined_state = _next_state(joined_state, symbols.take(byte))
    can_join = (
        (joined_state > 0)
        & (symbols.take(after[0]) > 0)
        & (np.max(before + after, axis=0) < 0x80)
    )
    join_gain = model.cost(joined_state, BOUNDARY)
    for symbol in map(symbols.take, after):
        join_gain += model.cost(split_state, symbol) - model.cost(joined_state, symbol)
        joined_state = _next_state(joined_state, symbol)
        split_state = _next_state(split_state, symbol)
    is_continuation = np.zeros(len(gaps), bool)
    is_continuation[candidates] = can_join & (join_gain > JOINING_COST)
    return is_continuation


def _split_into_chunks(model: CharacterModel, texts: pa.Array) -> Segments:
    """Split texts before whitespace, keeping the tokens of "b a d" or "id iot" in one chunk."""
    data, bounds = ragged.flatten_bytes(texts)
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    is_space = data == SPACE
    is_start = (data <= SPACE) & ~(is_space & np.roll(is_space, 1))
    is_start[text_starts] = True
    offsets = np.append(np.flatnonzero(is_start), len(data))
    # Number of spaces between each token and the previous token of the same text.
    gaps = np.add.reduceat(is_space, offsets[:-1], dtype=np.int32)
    gaps[np.searchsorted(offsets, text_starts)] = 0
    should_merge = _is_spaced_out(data, offsets, gaps) | _is_word_continuation(
        model, data, offsets, gaps
    )
    is_start[offsets[:-1][should_merge]] = False
    return split_at(data, bounds, is_start)


@dataclass(frozen=True)
class _Arcs:
    """Lattice arcs, one per candidate decoding of a character; `bounds` groups them by character."""

    bounds: np.ndarray
    point: np.ndarray
    symbol: np.ndarray
    cost: np.ndarray


def _build_lattice(code_points: np.ndarray, bounds: np.ndarray) -> _Arcs:
    chars, index = _factorise_chars(code_points)
    symbols = _encode_code_points(code_points)
    sizes = np.diff(bounds)
    is_letter = symbols != BOUNDARY
    is_digit = np.array([char.isdigit() for char in chars])[index]
    is_separator, is_punctuation, is_substitutable = (
        np.array([char in charset for char in chars])[index]
        for charset in (SEPARATORS, PUNCTUATION, CHAR_SUBSTITUTIONS)
    )
    is_interior = _is_enclosed(is_letter | is_digit, bounds)
    is_between_letters = _is_enclosed(
        is_letter | is_substitutable & ~is_separator, bounds
    )
    position = ragged.spans(np.zeros_like(sizes), sizes)
    chunk_size = np.repeat(sizes, sizes)

    def is_set_at(mask: np.ndarray, *shifts: int) -> np.ndarray:
        """Flag the characters for which `mask` is set at every relative offset in the same chunk."""
        hits = [
            np.roll(mask, -shift)
            & (position >= -shift)
            & (position < chunk_size - shift)
            for shift in shifts
        ]
        return np.all(hits, axis=0)

    is_repeat = (code_points == np.roll(code_points, 1)) & (position > 0)
    # One or two doubled letters are normal spelling, but three in a row count like a tripled letter.
    in_double_run = (
        is_set_at(is_repeat, -4, -2)
        | is_set_at(is_repeat, -2, 2)
        | is_set_at(is_repeat, 2, 4)
    )
    is_elongated = is_repeat & (
        is_set_at(is_repeat, -1) | is_set_at(is_repeat, 1) | in_double_run
    )

    costs = np.full((len(code_points), 2 + _MAX_SUBSTITUTIONS), np.inf, np.float32)
    is_word_gap = (
        (code_points == SPACE)
        & is_between_letters
        & (is_set_at(is_letter, -2, -1) | is_set_at(is_letter, 1, 2))
    )
    is_zero_cost = (
        is_letter | is_word_gap | (code_points <= SPACE) & ~is_between_letters
    )
    # Between two isolated letters, even a hyphen or a full stop is not normal punctuation.
    is_spacing = (
        is_between_letters & ~is_set_at(is_letter, -2) & ~is_set_at(is_letter, 2)
    )
    is_normal_punct = is_punctuation & (~is_interior | is_separator & ~is_spacing)
    is_leet = is_substitutable & ~is_letter
    n_interior_leet = ragged.row_sums(
        (is_leet & _is_enclosed(is_letter, bounds)).astype(int), bounds
    )
    costs[:, 0] = np.select(
        [
            is_zero_cost,
            is_normal_punct,
            is_leet & np.repeat(n_interior_leet > 1, sizes),
        ],
        [0, PUNCTUATION_COST, LEETSPEAK_CONTEXT_COST],
        RARE_SYMBOL_COST,
    )
    may_repeat = is_letter | is_interior
    deletion_cost = np.where(
        is_normal_punct | is_word_gap, JOINING_COST, SEPARATOR_COST
    )
    costs[:, 1] = np.select(
        [
            is_separator & is_between_letters,
            may_repeat & is_elongated,
            may_repeat & is_repeat,
        ],
        [deletion_cost, REPETITION_COST, DOUBLING_COST],
        np.inf,
    )
    emissions = np.array([_get_emissions(char) for char in chars])
    costs[:, 2:] = np.where(emissions[:, 2:] != _EPSILON, SUBSTITUTION_COST, np.inf)[
        index
    ]

    slot, choice = np.nonzero(costs < np.inf)
    point = emissions[index[slot], choice]
    symbol = np.where(choice < 2, symbols[slot], point - ord("a") + 1)
    return _Arcs(
        ragged.lengths_to_bounds(np.bincount(slot)), point, symbol, costs[slot, choice]
    )


def _get_emissions(char: str) -> list[int]:
    substitutes = [ord(letter) for letter in CHAR_SUBSTITUTIONS.get(char, "")]
    return [ord(char), _EPSILON, *substitutes] + [_EPSILON] * (
        _MAX_SUBSTITUTIONS - len(substitutes)
    )


def _is_enclosed(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag the positions that have `mask` set both earlier and later in the same row."""
    prefix_sums = ragged.lengths_to_bounds(mask)
    sizes = np.diff(bounds)
    start_sum = np.repeat(prefix_sums[bounds[:-1]], sizes)
    end_sum = np.repeat(prefix_sums[bounds[1:]], sizes)
    return (prefix_sums[:-1] > start_sum) & (prefix_sums[1:] < end_sum)


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the lowest cost for each key, taking the first on ties."""
    # Non-negative floats sort like their bit patterns, so a single sort orders by key, then cost.
    order = np.argsort(keys << 31 | costs.view(np.int32), kind="stable")
    return order[np.diff(keys[order], prepend=-1) > 0]


def _viterbi(
    model: CharacterModel, arcs: _Arcs, offsets: np.ndarray, best_arcs: np.ndarray
) -> None:
    """Batch-decode the lattices delimited by `offsets`, writing each slot's arc to `best_arcs`."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    lattice = parent = np.arange(len(starts))
    state, cost = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.float32)
    backpointers = []
    for step in range(lengths.max()):
        slots = starts[lattice] + step
        n_arcs = arcs.bounds[slots + 1] - arcs.bounds[slots]
        arc = ragged.spans(arcs.bounds[slots], n_arcs)
        lattice, state, cost, parent = (
            np.repeat(x, n_arcs) for x in (lattice, state, cost, parent)
        )
        symbol = arcs.symbol[arc]
        is_epsilon = arcs.point[arc] == _EPSILON
        cost += arcs.cost[arc] + model.cost(state, symbol) * ~is_epsilon
        state = np.where(is_epsilon, state, _next_state(state, symbol))
        is_last = lengths[lattice] == step + 1
        cost[is_last] += model.cost(state[is_last], BOUNDARY)
        state[is_last] = 0

        survivors = _argmin_by_key(lattice * N_STATES + state, cost)
        is_final = is_last[survivors]
        backpointers.append(
            (
                starts[lattice[survivors]] + step,
                arc[survivors],
                parent[survivors],
                np.flatnonzero(is_final),
            )
        )
        parent = np.flatnonzero(~is_final)
        lattice, state, cost = (x[survivors[parent]] for x in (lattice, state, cost))

    paths = np.zeros(0, np.int64)
    for slots, arc, parent, finished in reversed(backpointers):
        paths = np.concatenate([paths, finished])
        best_arcs[slots[paths]] = arc[paths]
        paths = parent[paths]


def _is_ambiguous(chunks: pa.Array) -> np.ndarray:
    """Flag the chunks that contain a Latin letter and whose lattice has more than one path."""
    code_points, bounds = ragged.to_code_points(chunks)
    chars, index = _factorise_chars(code_points)
    is_latin = np.array([1 <= _encode_char(char) <= 26 for char in chars], bool)[index]
    has_alternative = np.array([char in SEPARATORS for char in chars], bool)[index]
    has_alternative[bounds[1:] - 1] = False
    has_alternative |= code_points == np.roll(code_points, 1)
    has_alternative[bounds[:-1]] = False
    has_alternative |= np.array([char in CHAR_SUBSTITUTIONS for char in chars], bool)[
        index
    ]
    return ragged.row_sums(is_latin, bounds) & ragged.row_sums(has_alternative, bounds)


def deobfuscate(model: CharacterModel, texts: pa.Array) -> pa.Array:
    """Return the most likely original form of each text, in lower case."""
    chunks = _split_into_chunks(model, texts)
    lowercased = pc.utf8_lower(chunks.distinct)
    is_ambiguous = _is_ambiguous(lowercased)
    if not is_ambiguous.any():
        return chunks.join(lowercased)

    code_points, bounds = ragged.to_code_points(lowercased.filter(is_ambiguous))
    n_lattices = -(-np.diff(bounds) // LATTICE_SLOTS)
    lattice_index = ragged.spans(np.zeros_like(n_lattices), n_lattices)
    offsets = np.append(
        np.repeat(bounds[:-1], n_lattices) + lattice_index * LATTICE_SLOTS,
        len(code_points),
    )
    decoded = np.empty(len(code_points), np.uint32)
    for start in range(0, len(offsets) - 1, LATTICE_BATCH_SIZE):
        batch_offsets = offsets[start : start + LATTICE_BATCH_SIZE + 1]
        arcs = _build_lattice(
            code_points[batch_offsets[0] : batch_offsets[-1]],
            batch_offsets - batch_offsets[0],
        )
        best_arcs = np.empty(batch_offsets[-1] - batch_offsets[0], np.int64)
        _viterbi(model, arcs, batch_offsets - batch_offsets[0], best_arcs)
        decoded[batch_offsets[0] : batch_offsets[-1]] = arcs.point[best_arcs]
    is_emitted = decoded != _EPSILON
    restored = ragged.from_code_points(
        decoded[is_emitted], ragged.lengths_to_bounds(is_emitted)[bounds]
    )
    return chunks.join(pc.replace_with_mask(lowercased, is_ambiguous, restored))


def deobfuscate_column(
    spark: SparkSession, model: CharacterModel, text: Column | str
) -> Column:
    """Return the full text, deobfuscated and in lower case; null becomes the empty string."""
    get_model = cache_per_worker(spark, lambda: model)
    return make_text_udf(lambda texts: deobfuscate(get_model(), texts), "string")(text)
