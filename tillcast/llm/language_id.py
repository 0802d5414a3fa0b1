"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. One linear classifier per bit scores a text's character n-grams, and the
language whose codeword has the lowest loss is predicted. Each bit's loss is weighted by its classifier's reliability
for that language (Dietterich and Bakiri 1995; Escalera, Pujol and Radeva 2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, size, xxhash64

from tillcast.llm.kernels import (
    with_kernel_columns,
    map_characters,
    sizes_to_offsets,
    sum_segments,
    sanitize_text,
)
from tillcast.session import create_local_dataframe
from tillcast.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_EXHAUSTIVE_LANGUAGES = 6

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
WORD_BOUNDARY = 1
# Number of characters hashed at a time. Bounds memory usage for very long texts.
WINDOW = 2**20

# Oversampling margin: ranking twice the row quota plus this many hashes yields too few with probability below 1e-18.
SPARE_LOTS = 100

# Fraction of unseen n-grams tolerated in any text, to allow for names, codes and quotations.
SPARE_NOVELTY = 0.05

EPOCHS = 3
LEARNING_RATE = 0.5


@dataclass(frozen=True)
class NgramProfiles:
    """Sparse L2-normalized vectors, one per text, of the square roots of its hashed n-gram counts."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NgramProfiles:
        """Build profiles from lowercased words and their boundaries. A text without letters has an empty profile."""
        padded = [f" {text} " for text in texts.to_pylist()]
        joined_text = "".join(padded)
        text_offsets = sizes_to_offsets([len(text) for text in padded])
        window_counts = [
            _count_ngrams(joined_text, text_offsets, start)
            for start in range(0, len(joined_text), WINDOW)
        ]
        keys, counts = np.hstack(window_counts)
        if len(window_counts) > 1:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts)
        text_indices = keys >> BUCKET_BITS
        values = np.sqrt(
            counts / np.bincount(text_indices, counts)[text_indices]
        ).astype(np.float32)
        buckets = (keys & (2**BUCKET_BITS - 1)).astype(np.int32)
        return cls(
            sizes_to_offsets(np.bincount(text_indices, minlength=len(padded))),
            buckets,
            values,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each classifier's raw score for each text."""
        per_bit = [
            sum_segments(bit_weights.take(self.buckets) * self.values, self.offsets)
            for bit_weights in weights
        ]
        return np.stack(per_bit, axis=1)

    def share_in(self, bucket_mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's n-grams that fall in the buckets selected by ``bucket_mask``."""
        indices = np.flatnonzero(bucket_mask[self.buckets])
        return sum_segments(
            self.values[indices] ** 2, np.searchsorted(indices, self.offsets)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` (values -1 and 1) and ``reliability`` have shape (languages, bits); ``weights`` has shape
    (bits, buckets). ``max_novelty`` is the maximum fraction of unseen n-grams expected for a text in a known language.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    max_novelty: float = 1.0

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of the margins against each codeword, with shape (texts, languages)."""
        positive_loss = (
            np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        )
        return (
            positive_loss
            + np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each text, as a softmax over the negated losses."""
        losses = self.losses(margins)
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def design_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return an exhaustive code if there are few languages, otherwise the best-separated of several random codes."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        2 * (np.arange(n_languages)[:, None] % 2) - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_rows: int = 4000,
    max_bytes: int = 64 * 2**20,
    seed: int = 0,
) -> LanguageModel:
    """Train the bit classifiers on a stratified sample of untruncated texts, with an equal quota per language.

    Each language contributes its distinct texts with the smallest hashes, so the model is independent of row order
    and partitioning. The sample is capped at ``max_rows`` rows. Only their n-gram profiles are collected to the driver,
    capped at ``max_bytes``. Regardless of these limits, every language keeps its first text, whose profile takes at
    most 1 MiB.

    Rows with a null label or no letters are ignored, and rows are deduplicated. Empty input produces a model with no
    languages. To bound the model size, more than ``MAX_LANGUAGES`` distinct labels raise ``ValueError``.
    """
    sample = _sample_training_profiles(
        labelled_df, text, label, max_rows, max_bytes, seed
    )
    languages, class_ids = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    buckets = sample["buckets"].combine_chunks()
    values = sample["values"].combine_chunks()
    offsets = sizes_to_offsets(buckets.value_lengths().to_numpy())
    profiles = NgramProfiles(
        offsets, buckets.flatten().to_numpy(), values.flatten().to_numpy()
    )

    codewords = design_codewords(len(languages), seed)
    weights, is_correct = _train_bit_classifiers(profiles, codewords[class_ids])
    reliability = np.ones(codewords.shape)
    np.add.at(reliability, class_ids, is_correct)
    reliability /= reliability.mean(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages),
        codewords,
        reliability,
        weights,
        _estimate_novelty_threshold(profiles),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score_gap: float = 0.1,
    max_loss: float = 0.3,
) -> DataFrame:
    """Add the columns ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``, or if the text appears to be
    in an unknown language: the nearest codeword's loss exceeds ``max_loss`` per bit (an uninformative prediction
    gives 0.69), or too many of its n-grams were not seen in training.

    Each row is scored independently on its full text, so duplicate rows are preserved and get the same prediction.
    If the text is null or has no letters, or the model has no languages, the result is ``und``, ambiguous, with score
    0. Ties are broken by language sort order. Existing output columns are overwritten. Empty input returns no rows.
    """
    is_unseen = ~model.weights.any(axis=0)

    def predict(texts: pa.Array) -> dict:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        score_gaps = np.zeros(len(texts))
        profiles = NgramProfiles.of(texts)
        is_scorable = np.diff(profiles.offsets) * len(model.languages) > 0
        is_unknown = ~is_scorable
        if is_scorable.any():
            margins = profiles.margins(model.weights)[is_scorable]
            probs, is_unknown[is_scorable] = model.decode(margins), model.losses(
                margins
            ).min(axis=1) > max_loss * len(margins.T)
            sorted_probs = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)
            labels[is_scorable] = np.array(model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[is_scorable], score_gaps[is_scorable] = (
                sorted_probs[:, -1],
                sorted_probs[:, -1] - sorted_probs[:, -2],
            )
        is_unknown |= profiles.share_in(is_unseen) > model.max_novelty
        return {
            "lang_pred": labels,
            "score": scores.round(9),
            "ambiguous": is_unknown | (score_gaps < min_score_gap),
        }

    return with_kernel_columns(
        docs,
        sanitize_text(text),
        predict,
        "lang_pred string, score double, ambiguous boolean",
    )


def _count_ngrams(
    joined_text: str, text_offsets: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed (text index, bucket) keys and their counts for n-grams that begin in the window at ``start``.

    An n-gram never spans multiple words, but may include a word boundary at either end.
    """
    chunk = joined_text[start : start + WINDOW + MAX_NGRAM_LENGTH - 1]
    char_codes = map_characters(
        chunk, lambda char: ord(char.lower()[0]) if char.isalpha() else WORD_BOUNDARY
    )
    lengths = np.diff(np.clip(text_offsets - start, 0, len(chunk)))
    key_prefixes = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << BUCKET_BITS, lengths
    )
    is_letter = char_codes != WORD_BOUNDARY
    hashes = np.zeros(len(char_codes) + 1, np.uint32)
    in_word = is_letter
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ char_codes[offset:]) * np.uint32(0x9E3779B1)
        if offset:
            in_word = (
                in_word[:-1] | is_letter[1:]
                if offset == 1
                else in_word[:-1] & is_letter[offset - 1 : -1]
            )
        keys.append(
            (key_prefixes[offset:] | hashes >> (32 - BUCKET_BITS))[:WINDOW][
                in_word[:WINDOW]
            ]
        )
    return np.unique(np.concatenate(keys), return_counts=True)


@scratch_scope()
def _sample_training_profiles(
    labelled_df: DataFrame,
    text: str,
    label: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    """Return the labels and profiles of the training sample in pseudorandom order. Only sampled texts are shuffled."""
    df = labelled_df.select(
        sanitize_text(text).alias("text"), col(label).cast("string").alias("label")
    )
    df = df.dropna(subset="label").withColumn("lot", xxhash64("text", lit(seed)))
    hashes = materialize(
        df.filter(col("text").rlike(r"\p{L}")).select("label", "lot").distinct()
    )
    label_counts = (
        hashes.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    row_quota, byte_quota = (
        max(limit // max(len(label_counts), 1), 1) for limit in (max_rows, max_bytes)
    )

    # Hashes are uniform, so each language's smallest ones fall below a predictable cutoff. Rank only those.
    cutoffs = [
        (language, 2.0**64 * ((2 * row_quota + SPARE_LOTS) / count - 0.5))
        for language, count in label_counts
    ]
    cutoffs = broadcast(
        create_local_dataframe(
            labelled_df.sparkSession, cutoffs, "label string, reach double"
        )
    )
    label_window = Window.partitionBy("label").orderBy("lot")
    ranked = (
        hashes.join(cutoffs, "label")
        .filter("lot <= reach")
        .withColumn("rank", row_number().over(label_window))
    )
    sampled_keys = broadcast(ranked.filter(col("rank") <= row_quota))
    sampled_texts = (
        df.join(sampled_keys, ["label", "lot"])
        .select("label", "lot", "rank", "text")
        .distinct()
    )

    def build_profiles(texts: pa.Array) -> dict:
        profiles = NgramProfiles.of(texts)
        return {
            name: pa.ListArray.from_arrays(profiles.offsets, getattr(profiles, name))
            for name in ("buckets", "values")
        }

    profiled = with_kernel_columns(
        sampled_texts,
        col("text"),
        build_profiles,
        "buckets array<int>, values array<float>",
    )
    # Each entry takes 8 bytes: an int32 bucket and a float32 value.
    within_quota = (F.sum(8 * size("buckets")).over(label_window) <= byte_quota) | (
        col("rank") == 1
    )
    sample = profiled.drop("text").withColumn("fits", within_quota).filter("fits")
    with_sort_key = sample.select(
        xxhash64("lot", "label").alias("turn"), "label", "buckets", "values"
    )
    return (
        with_sort_key.orderBy("turn").limit(max(max_rows, len(label_counts))).toArrow()
    )


def _estimate_novelty_threshold(profiles: NgramProfiles) -> float:
    """Return twice the 95th percentile of the leave-one-out fraction of unseen n-grams, plus a tolerance."""
    doc_freq = np.zeros(2**BUCKET_BITS, np.int32)
    for start, stop in pairwise(profiles.offsets):
        doc_freq[profiles.buckets[start:stop]] += 1
    novelty = profiles.share_in(doc_freq == 1)
    return (
        2 * float(np.quantile(novelty, 0.95)) + SPARE_NOVELTY if len(novelty) else 1.0
    )


def _train_bit_classifiers(
    profiles: NgramProfiles, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train logistic regression classifiers for all bits at once using AdaGrad.

    Returns the weights and, for each row, which bits were predicted correctly before first training on that row.
    """
    weights = np.zeros((2**BUCKET_BITS, bits.shape[1]), np.float32)
    grad_sq_sums = np.full_like(weights, 1e-6)
    is_correct = np.zeros(bits.shape)
    for epoch in range(EPOCHS):
        for row, targets in enumerate(bits.astype(np.float32)):
            row_slice = slice(profiles.offsets[row], profiles.offsets[row + 1])
            buckets = profiles.buckets[row_slice]
            values = profiles.values[row_slice]
            active_weights = weights.take(buckets, axis=0)
            signed_margins = targets * (values @ active_weights)
            if epoch == 0:
                is_correct[row] = signed_margins > 0
            grad = np.outer(values, targets * np.exp(-np.logaddexp(0, signed_margins)))
            grad_sq_sums[buckets] = active_sq_sums = (
                grad_sq_sums.take(buckets, axis=0) + grad**2
            )
            weights[buckets] = active_weights + LEARNING_RATE * grad / np.sqrt(
                active_sq_sums
            )
    return np.ascontiguousarray(weights.T), is_correct
