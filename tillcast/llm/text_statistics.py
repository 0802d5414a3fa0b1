"""Text statistics (counts and ratios) used as features by both quality models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tillcast.llm.kernels import (
    GOLDEN_GAMMA,
    TextParts,
    with_kernel_columns,
    map_characters,
    sizes_to_offsets,
    sum_segments,
    sanitize_text,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS.__contains__,
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
    "n_digits": str.isdigit,
    "n_stops": ".!?。".__contains__,
    "n_exclamations": "!".__contains__,
}

# Feature name -> (numerator, denominator). A zero denominator is treated as one.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "short_word_share": ("n_short_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("top_word_count", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("n_words", *RATIOS)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts used in ``RATIOS`` for each text. Characters are classified once per distinct word."""
    n_texts = len(texts)
    words = TextParts.words(texts)
    lines = TextParts.lines(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    class_masks = map_characters(
        "".join(words.distinct.to_numpy(zero_copy_only=False)), _char_class_bitmask
    )
    offsets = sizes_to_offsets(lengths)
    per_word = {
        name: sum_segments(class_masks >> bit & 1, offsets)
        for bit, name in enumerate(CHARACTER_CLASSES)
    }
    per_word |= {
        "word_chars": lengths,
        "n_short_words": lengths <= 3,
        "n_letterless_words": per_word["n_letters"] == 0,
    }

    vocabulary, frequencies = words.once_per_text()
    top_word_count = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_count, vocabulary.owner, frequencies)
    repeats_previous = (np.diff(words.code) == 0) & (np.diff(words.owner) == 0)
    return {
        name: words.per_text(n_texts, values) for name, values in per_word.items()
    } | {
        "n_words": words.per_text(n_texts),
        "n_distinct_words": vocabulary.per_text(n_texts),
        "top_word_count": top_word_count,
        "n_stutters": np.bincount(words.owner[1:][repeats_previous], minlength=n_texts),
        "n_repeat_words": np.bincount(
            words.owner[_repeated_ngram_mask(words)], minlength=n_texts
        ),
        "n_lines": lines.per_text(n_texts),
        "n_dup_lines": lines.per_text(n_texts)
        - lines.once_per_text()[0].per_text(n_texts),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``FEATURES``."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    return np.column_stack([counts["n_words"], *ratios])


def collect_labelled_features(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and binary labels for at most ``max_rows`` documents, sampled and ordered by key hash.

    Labels other than 0 and 1, null keys and labels with no matching document are ignored. Only the sampled labels
    are broadcast, and features are computed only for their documents.
    """
    valid_labels = labels.select(
        col(key).alias("key"), col(label).try_cast("double").alias("label")
    )
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).join(
        docs.select(col(key).alias("key")), "key", "left_semi"
    )
    sampled_labels = (
        valid_labels.orderBy(xxhash64("key"), "label").limit(max_rows).distinct()
    )
    labelled_docs = docs.select(col(key).alias("key"), col(text).alias("text")).join(
        broadcast(sampled_labels), "key"
    )

    def extract_features(texts: pa.Array) -> dict:
        return {"features": build_feature_matrix(compute_text_counts(texts)).tolist()}

    features_df = with_kernel_columns(
        labelled_docs, sanitize_text("text"), extract_features, "features array<double>"
    )
    features_df = features_df.select(xxhash64("key").alias("turn"), "label", "features")
    sample = features_df.orderBy(features_df.columns).limit(max_rows).toArrow()
    features = sample["features"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, len(FEATURES)), sample["label"].to_numpy()


def _char_class_bitmask(char: str) -> int:
    return sum(
        predicate(char) << bit
        for bit, predicate in enumerate(CHARACTER_CLASSES.values())
    )


def _repeated_ngram_mask(words: TextParts) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. Hash matches are verified word by word."""
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owner[:-last_offset] == words.owner[last_offset:])
    columns = [
        words.owner[starts],
        *(words.code[starts + offset] for offset in range(REPEAT_WINDOW)),
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for column in columns:
        hashes = (
            hashes ^ hashes >> np.uint64(29) ^ column.astype(np.uint64)
        ) * GOLDEN_GAMMA
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    first = order[hash_matches]
    second = order[hash_matches + 1]
    is_equal = np.all([column[first] == column[second] for column in columns], axis=0)
    repeated_starts = starts[np.concatenate([first[is_equal], second[is_equal]])]
    mask = np.zeros(len(words.code), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
