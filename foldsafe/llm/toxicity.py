"""Toxicity scoring that is robust to obfuscated spelling.

Each text is deobfuscated (see `deobfuscation`) and then scored by a sparse logistic regression on
word stem densities, trained on labelled texts. There is no built-in word list.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldsafe.llm import ragged
from foldsafe.llm.batches import make_text_udf
from foldsafe.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    deobfuscate,
    deobfuscate_column,
)
from foldsafe.llm.samples import Sample, draw_balanced_sample
from foldsafe.llm.segments import Segments, split_words

# Stems are word prefixes of these lengths; a stem with a trailing space matches a whole word.
STEM_LENGTHS = range(3, 12)
MAX_STEMS = 2000
# A candidate stem must occur in this many toxic texts and reach this toxic-to-clean density ratio.
MIN_TOXIC_TEXTS = 2
MIN_DENSITY_RATIO = 4.0
# Length normalisation: an occurrence has weight 1 at length zero and decays beyond this many words.
# The exponent is below 1 so that a toxic passage is still detectable in a long text.
SHORT_TEXT_WORDS = 100
LENGTH_NORM_EXPONENT = 0.75
L1_PENALTY, L2_PENALTY = 0.02, 0.005
N_TRAINING_STEPS = 500
WORDS_PER_BATCH = 1 << 17

_ACCENTS_PATTERN = r"[\x{300}-\x{36F}]+"


@dataclass(frozen=True)
class StemScorer:
    """A logistic regression on the densities of at most `MAX_STEMS` stems."""

    stems: list[str]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each deobfuscated text is toxic."""
        words = _normalise_words(split_words(texts))
        word_weights = np.append(self.weights, 0.0)[
            _lookup_stems(words, self.stems)
        ].sum(axis=0)
        return pa.array(
            _sigmoid(self.bias + words.total(word_weights) * _length_norm(words))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and a stem scorer. Neither grows with the corpus."""

    characters: CharacterModel
    scorer: StemScorer


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _normalise_words(words: Segments) -> Segments:
    """Apply NFKD and strip accents, so "ídíót" and "ｉｄｉｏｔ" have the same stems as "idiot"."""
    is_non_ascii = pc.invert(pc.string_is_ascii(words.distinct))
    decomposed = pc.utf8_normalize(words.distinct.filter(is_non_ascii), "NFKD")
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(decomposed, _ACCENTS_PATTERN, "")
    )
    return replace(
        words, distinct=pc.replace_with_mask(words.distinct, is_non_ascii, normalised)
    )


def _length_norm(words: Segments) -> np.ndarray:
    return (1 + np.diff(words.bounds) / SHORT_TEXT_WORDS) ** -LENGTH_NORM_EXPONENT


def _stems(words: Segments, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the stems of `length` and the indices of the distinct words long enough for one."""
    word_indices = np.flatnonzero(
        pc.utf8_length(words.distinct).to_numpy() + 1 >= length
    )
    padded = pc.binary_join_element_wise(words.distinct.take(word_indices), " ", "")
    return pc.utf8_slice_codeunits(padded, 0, length), word_indices


def _lookup_stems(words: Segments, vocabulary: list[str]) -> np.ndarray:
    """Return the `vocabulary` index for each stem length and distinct word, or -1 if absent."""
    lengths = sorted({len(stem) for stem in vocabulary})
    stem_ids = np.full((len(lengths), len(words.distinct)), -1, np.int32)
    for row, length in zip(stem_ids, lengths, strict=True):
        stems, word_indices = _stems(words, length)
        row[word_indices] = (
            pc.index_in(stems, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
    return stem_ids


def _compute_densities(
    words: Segments, word_to_stem: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero stem densities in COO format: stem indices, text indices and values.

    `word_to_stem` maps each distinct word to its stem index, or to -1 if it has none.
    """
    n_texts = len(words.bounds) - 1
    batches = []
    for start, stop in ragged.iter_row_ranges(words.bounds, WORDS_PER_BATCH):
        bounds = words.bounds[start : stop + 1]
        stems = word_to_stem[words.codes[bounds[0] : bounds[-1]]].astype(np.int64)
        flat_indices = stems * n_texts + start + ragged.row_indices(bounds)
        unique_indices, counts = np.unique(flat_indices[stems >= 0], return_counts=True)
        batches.append(
            np.array([*np.divmod(unique_indices, n_texts), counts], np.int32)
        )
    stem_ids, text_ids, counts = np.concatenate(batches, axis=1)
    return stem_ids, text_ids, counts * _length_norm(words)[text_ids]


def _select_toxic_stems(words: Segments, is_toxic: np.ndarray) -> dict[str, float]:
    """Return the stems most associated with toxic texts, mapped to their log density ratios."""
    sample_odds = is_toxic.sum() / (~is_toxic).sum()
    candidates = {}
    for length in STEM_LENGTHS:
        stems, word_indices = _stems(words, length)
        stems = stems.dictionary_encode()
        word_to_stem = np.full(len(words.distinct), -1)
        word_to_stem[word_indices] = stems.indices.to_numpy()
        stem_ids, text_ids, density = _compute_densities(words, word_to_stem)
        in_toxic, clipped_density = is_toxic[text_ids], density.clip(max=1)
        toxic, clean = (
            np.bincount(stem_ids, clipped_density * mask)
            for mask in (in_toxic, ~in_toxic)
        )
        ratio = toxic / (clean + 1) / sample_odds
        is_candidate = (np.bincount(stem_ids, in_toxic) >= MIN_TOXIC_TEXTS) & (
            ratio >= MIN_DENSITY_RATIO
        )
        for i in np.flatnonzero(is_candidate):
            stem, log_ratio = stems.dictionary[i].as_py(), np.log(ratio[i])
            # Among stems with identical occurrences, keep the longest, which is the most specific.
            dedup_key = stem[: STEM_LENGTHS[0]], toxic[i], clean[i]
            candidates[dedup_key] = -toxic[i] * log_ratio, stem, log_ratio
    return {
        stem: log_ratio
        for _, stem, log_ratio in sorted(candidates.values())[:MAX_STEMS]
    }


def _fit_scorer(words: Segments, sample: Sample) -> StemScorer:
    """Fit non-negative weights using projected Adam with an elastic net penalty.

    Stems with a higher density ratio are penalised less, so the more discriminative of two
    correlated stems is preferred. Because the sample is class-balanced, the bias is corrected
    afterwards to match the prior odds of the labelled data.
    """
    class_sizes = dict(zip(sample.classes, sample.class_sizes, strict=True))
    prior_odds = (class_sizes.get("true", 0) + 0.5) / (class_sizes.get("false", 0) + 1)
    is_toxic = np.array([name == "true" for name in sample.classes], bool)[
        sample.labels
    ]
    selected = (
        _select_toxic_stems(words, is_toxic)
        if 0 < is_toxic.sum() < len(is_toxic)
        else {}
    )
    if not selected:
        return StemScorer([], np.zeros(0), np.log(prior_odds))

    stems = list(selected)
    log_ratios = np.array(list(selected.values()))
    by_length = [
        _compute_densities(words, word_to_stem)
        for word_to_stem in _lookup_stems(words, stems)
    ]
    stem_ids, text_ids, density = map(np.concatenate, zip(*by_length, strict=True))
    sample_odds = is_toxic.sum() / (~is_toxic).sum()
    penalty_scale = (log_ratios.max() / log_ratios) ** 2
    params = np.append(np.zeros(len(stems)), np.log(sample_odds))
    weights = params[:-1]
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(N_TRAINING_STEPS):
        logits = params[-1] + np.bincount(
            text_ids, weights[stem_ids] * density, len(is_toxic)
        )
        error = _sigmoid(logits) - is_toxic
        loss_grad = np.bincount(stem_ids, error[text_ids] * density, len(stems))
        grad = np.append(
            loss_grad + penalty_scale * (L1_PENALTY + L2_PENALTY * weights), error.sum()
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        params -= (
            0.3 * (1 - step / N_TRAINING_STEPS) * moment1 / (np.sqrt(moment2) + 1e-9)
        )
        weights.clip(0, out=weights)
    nonzero = np.flatnonzero(weights)
    bias = params[-1] + np.log(prior_odds / sample_odds)
    return StemScorer([stems[i] for i in nonzero], weights[nonzero], bias)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Fit the character model on every `text` in `docs`, and the scorer on the labelled ones.

    In `labels`, the `label` column is 1 or true for a toxic document. Null labels are skipped, and
    `doc_id` is used only as the join key. The scorer is trained on a class-balanced sample of whole
    texts, capped at `max_rows` and `max_bytes`. If either class is missing, every text is scored
    with the smoothed toxic rate, which is 1/3 when there are no labelled examples.
    """
    character_model = fit_character_model(docs)
    labels = labels.withColumn(label, col(label).cast("boolean"))
    sample = draw_balanced_sample(docs, label, max_rows, max_bytes, labels)
    words = _normalise_words(
        sample.words(lambda texts: deobfuscate(character_model, texts))
    )
    return ToxicityModel(character_model, _fit_scorer(words, sample))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add `restored_text`, its `score` in [0, 1], and `predicted` (1 if >= `threshold`, else 0).

    Texts are not truncated and no shuffle is required. A null or empty text gets an empty
    `restored_text` and the same score as any text without a known stem. Duplicate rows get
    identical results, and empty input yields empty output. Existing columns with the output names
    are overwritten.
    """
    deobfuscated = deobfuscate_column(docs.sparkSession, model.characters, text)
    scored = docs.withColumn("restored_text", deobfuscated).withColumn(
        "score", make_text_udf(model.scorer.score, "double")("restored_text")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, without adding columns."""
    deobfuscated = deobfuscate_column(docs.sparkSession, model.characters, text)
    return docs.filter(
        make_text_udf(model.scorer.score, "double")(deobfuscated) < threshold
    )
