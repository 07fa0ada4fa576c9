"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification". Averaging
discards the text length, so the softmax temperature is calibrated as a function of length, and a
text is rejected if its calibrated confidence is too low.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from foldsafe.llm import ragged
from foldsafe.llm.batches import (
    cache_per_worker,
    make_struct_array,
    make_text_udf,
    with_struct_fields,
)
from foldsafe.llm.samples import draw_balanced_sample
from foldsafe.llm.segments import Segments, split_words

UNDETERMINED = "und"
N_BUCKETS = 1 << 18
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 4
WORDS_AT_ONCE, SUBWORDS_AT_ONCE = 1 << 14, 1 << 16

# Training passage lengths in words. They vary so that the model also handles short inputs.
PASSAGE_LENGTHS = (1, 2, 4, 8, 16, 32, 64)
PASSAGES_PER_STEP = 32
MIN_STEPS = 600
LEARNING_RATE = 8.0
# Every nth sampled text is held out from training and used for confidence calibration.
CALIBRATION_STRIDE = 8
MIN_CALIBRATION_PASSAGES = 50


def subword_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and per-word bounds of character n-grams, including boundary markers."""
    starts = range(0, max(len(words), 1), WORDS_AT_ONCE)
    batches = (_hash_subwords(words[start : start + WORDS_AT_ONCE]) for start in starts)
    buckets, counts = map(np.concatenate, zip(*batches, strict=True))
    return buckets, ragged.lengths_to_bounds(counts)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, bounds = ragged.to_code_points(
        pc.binary_join_element_wise("<", words, ">", "")
    )
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
        len(code_points)
    )
    buckets = np.empty((len(code_points), MAX_SUBWORD_LENGTH), np.int32)
    hashes = np.zeros(len(code_points), np.uint64)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = ragged.mix64(hashes + np.roll(code_points, -offset))
        buckets[:, offset] = hashes & np.uint64(N_BUCKETS - 1)
    is_subword = remaining_chars[:, None] > np.arange(MAX_SUBWORD_LENGTH)
    is_subword[bounds[:-1], 0] = is_subword[bounds[1:] - 1, 0] = False
    return buckets[is_subword], ragged.row_sums(is_subword.sum(axis=1), bounds)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier whose size is fixed by `N_BUCKETS` and `EMBEDDING_DIM`.

    The logits of a text with n subwords are scaled by `sharpness * n / (n + half_length)`.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.5

    def logits(self, texts: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated logits and subword count."""
        buckets, bounds = subword_buckets(texts.distinct)
        word_vectors = np.zeros((len(texts.distinct), EMBEDDING_DIM), np.float32)
        for start in range(0, len(buckets), SUBWORDS_AT_ONCE):
            vectors = self.embeddings.take(
                buckets[start : start + SUBWORDS_AT_ONCE], axis=0
            )
            first, last = (
                np.searchsorted(bounds, [start, start + len(vectors) - 1], "right") - 1
            )
            word_slice = slice(first, last + 1)
            word_vectors[word_slice] += np.add.reduceat(
                vectors, (bounds[word_slice] - start).clip(0)
            )
        lengths = texts.total(np.diff(bounds))
        return (
            texts.total(word_vectors) / np.maximum(lengths, 1)[:, None] @ self.output,
            lengths,
        )

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities."""
        scale = self.sharpness * lengths / np.maximum(lengths + self.half_length, 1)
        return _softmax(logits * scale[:, None])

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return `lang_pred`, `score` and `accepted` for each text."""
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            logits, lengths = self.logits(split_words(texts))
            probs = self.probabilities(logits, lengths)[lengths > 0]
            best_idx[lengths > 0], score[lengths > 0] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return make_struct_array(
            lang_pred=predictions, score=score, accepted=score > self.min_score
        )


def _split_into_passages(
    words: Segments, rng: np.random.Generator
) -> tuple[Segments, np.ndarray]:
    """Split texts into random-length passages and return them with their source text indices."""
    ends = np.cumsum(rng.choice(PASSAGE_LENGTHS, len(words.codes)))
    bounds = np.union1d(ends[ends < len(words.codes)], words.bounds)
    return (
        replace(words, bounds=bounds),
        np.searchsorted(words.bounds, bounds[:-1], "right") - 1,
    )


def _run_sgd(
    model: LanguageModel, passages: Segments, labels: np.ndarray, order: np.ndarray
) -> None:
    """Update the model in place by stochastic gradient descent over the passages in `order`."""
    buckets, bounds = subword_buckets(passages.distinct)
    word_sizes = np.diff(bounds)
    passage_sizes = np.diff(passages.bounds)
    for start in range(0, len(order), PASSAGES_PER_STEP):
        batch = order[start : start + PASSAGES_PER_STEP]
        words = passages.codes[
            ragged.spans(passages.bounds[batch], passage_sizes[batch])
        ]
        row = np.repeat(
            np.repeat(np.arange(len(batch)), passage_sizes[batch]), word_sizes[words]
        )
        batch_buckets = buckets[ragged.spans(bounds[words], word_sizes[words])]
        unique_buckets, column = np.unique(batch_buckets, return_inverse=True)
        counts = np.bincount(
            row * len(unique_buckets) + column,
            minlength=len(batch) * len(unique_buckets),
        )
        freqs = counts.astype(np.float32).reshape(len(batch), len(unique_buckets))
        freqs /= freqs.sum(axis=1, keepdims=True)

        hidden = freqs @ model.embeddings[unique_buckets]
        error = _softmax(hidden @ model.output)
        error[np.arange(len(batch)), labels[batch]] -= 1
        lr = LEARNING_RATE * (1 - start / len(order))
        model.embeddings[unique_buckets] -= lr * (freqs.T @ (error @ model.output.T))
        # Use a smaller step: every passage updates the output layer, but few update each embedding.
        model.output[:] -= lr / PASSAGES_PER_STEP**2 * (hidden.T @ error)


def _calibrate(
    model: LanguageModel,
    logits: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Fit logit scaling by grid search, then pick the lowest threshold that reaches `precision`."""

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, lengths)[np.arange(len(labels)), labels]
        return -np.log(probs + 1e-12).mean()

    grid = product(2 ** np.arange(-2, 4.1, 0.5), (0, 5, 10, 20, 40, 80, 160, 320))
    model = min(
        (replace(model, sharpness=s, half_length=h) for s, h in grid), key=log_loss
    )
    probs = model.probabilities(logits, lengths)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = probs.argmax(axis=1) == labels
    precision_at_k = np.cumsum(is_correct[order]) / np.arange(1, len(order) + 1)
    rejected = order[np.flatnonzero(precision_at_k >= precision).max(initial=-1) + 1 :]
    # Cap the threshold so that a text whose calibrated confidence meets the target is not rejected.
    threshold = min(probs[rejected].max(initial=0), precision)
    return replace(model, min_score=max(model.min_score, float(threshold)))


def fit_language_model(
    examples: DataFrame,
    label: str = "lang",
    max_rows: int = 2000,
    max_bytes: int = 6 << 20,
    precision: float = 0.98,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language classifier on `text` and non-null `label` values; no other column is read.

    Training uses a class-balanced sample of untruncated texts, limited by `max_rows` and
    `max_bytes`. `precision` is the fraction of accepted calibration passages that must be correct.
    If no labelled text contains a letter, the returned model has no languages.
    """
    sample = draw_balanced_sample(examples, label, max_rows, max_bytes)
    rng = np.random.default_rng(seed)
    passages, text_idx = _split_into_passages(sample.words(), rng)
    languages = sample.classes if len(text_idx) else []
    labels = sample.labels[text_idx]
    # Embeddings of unseen subwords stay zero, so an unknown script gets no confident prediction.
    model = LanguageModel(
        languages,
        np.zeros((N_BUCKETS, EMBEDDING_DIM), np.float32),
        rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))).astype(
            np.float32
        ),
    )
    if not languages:
        return model

    is_holdout = text_idx % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    is_holdout &= np.isin(labels, labels[~is_holdout])
    is_holdout &= is_holdout.sum() >= MIN_CALIBRATION_PASSAGES
    train_idx = np.flatnonzero(~is_holdout)
    epochs = -(-MIN_STEPS * PASSAGES_PER_STEP // len(train_idx))
    order = rng.permuted(np.tile(train_idx, (epochs, 1)), axis=1).ravel()
    _run_sgd(model, passages, labels, order)
    if not is_holdout.any():
        return model
    sizes = np.diff(passages.bounds)
    codes = passages.codes[np.repeat(is_holdout, sizes)]
    holdout = Segments(
        passages.distinct, codes, ragged.lengths_to_bounds(sizes[is_holdout])
    )
    return _calibrate(model, *model.logits(holdout), labels[is_holdout], precision)


def _predict_language(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    get_model = cache_per_worker(spark, lambda: model)
    schema = "lang_pred string, score double, accepted boolean"
    return make_text_udf(lambda texts: get_model().predict(texts), schema)(text)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and an `accepted` flag.

    A rejected text still gets its most probable language, with ties broken by sort order. If the
    text is null or has no letters, or the model has no languages, the row gets `und` with score 0
    and is rejected. Texts are not truncated and no shuffle is needed. Duplicate rows get identical
    results, empty input gives empty output, and existing columns of the same names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(docs.sparkSession, model, text))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Filter to the rows that `identify_language` accepts, leaving the columns unchanged."""
    return docs.filter(_predict_language(docs.sparkSession, model, text).accepted)
