"""License text detection by diagonal voting, using only DataFrame operations.

Each word trigram in a document is hashed and joined to its occurrences in the templates. A match votes for a
diagonal, defined as document position minus template position. A verbatim quotation puts all its votes on one
diagonal. Inserted or deleted words shift later votes to a nearby diagonal, so nearby diagonals are merged and the
merged span is verified against its template. Every subrange of the merged matches is scored and the best one is
kept, so spurious matches before or after a notice cannot lower its similarity.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Positions are 0-based.
Only matches are shuffled, and they are grouped by document, so a notice found in most documents causes no data skew.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_union,
    broadcast,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillcast.functions.evaluation import prevent_filter_pushdown
from tillcast.llm.expressions import words
from tillcast.llm.license_templates import TEMPLATES, Template
from tillcast.session import create_local_dataframe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
MAX_TEMPLATE_GRAMS = 500_000

# Maximum distance between diagonals that can be merged, as a fraction of the template length.
MAX_DRIFT = 0.25

_GRAM_COLUMNS = [f"word_{i}" for i in range(GRAM_WORDS)]
_DOCUMENT_COLUMNS = ["key", "text_hash", "n_words"]
_TEMPLATE_COLUMNS = ["template", "label", "family", "length", "drift", "min_similarity"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``key``, ``n_words`` and verified license ``spans``, ordered by position.

    A span has ``first_word``, ``last_word``, the index and ``label`` of its ``template``, and ``similarity``: the
    number of matched template words divided by the greater of the span length and the template length.

    Texts are never truncated. Among overlapping spans of the same template or family, only the most similar is kept,
    with ties going to the earliest. Exact matches are always kept. Null and empty texts have no words and no spans.
    Null is a valid key, and rows are deduplicated on key and text. Other columns are ignored. Empty input returns
    no rows.
    """
    matches = _match_template_grams(
        docs, _build_template_grams(docs.sparkSession, templates), key, text
    )
    diagonals = matches.groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal").agg(
        collect_set("place").alias("places")
    )
    runs = _find_diagonal_runs(diagonals.repartition(*_DOCUMENT_COLUMNS))
    spans = _suppress_overlapping_spans(
        _chain_adjacent_runs(runs).withColumn("span", _best_span()).drop("chain"),
        templates,
    )
    sorted_spans = sort_array(collect_set("span"))
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sorted_spans.alias("spans"))
        .select(col("key").alias(key), "n_words", "spans")
    )


def format_labels(spans: Column) -> Column:
    """Return the distinct span labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(spans["label"])), ",")


def _build_template_grams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = []
    for template_id, (label, text, min_similarity, family) in enumerate(templates):
        tokens = re.findall(
            WORD_PATTERN,
            text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        )
        if len(tokens) < GRAM_WORDS:
            raise ValueError(f"The template {text!r} has fewer than {GRAM_WORDS} words")
        drift = int(MAX_DRIFT * len(tokens)) * (min_similarity < 1)
        metadata = (
            template_id,
            label,
            family or f"#{template_id}",
            len(tokens),
            drift,
            float(min_similarity),
        )
        rows += [
            (*metadata, pos, *tokens[pos : pos + GRAM_WORDS])
            for pos in range(len(tokens) - GRAM_WORDS + 1)
        ]
    if len(rows) > MAX_TEMPLATE_GRAMS:
        raise ValueError(
            f"The templates are broadcast, and may hold at most {MAX_TEMPLATE_GRAMS} words"
        )
    base_schema = "template int, label string, family string, length int, drift int, min_similarity double, place int, "
    grams = create_local_dataframe(
        spark,
        rows,
        base_schema + ", ".join(f"wanted_{name} string" for name in _GRAM_COLUMNS),
    )
    return grams.withColumn(
        "wanted_hash", xxhash64(*(f"wanted_{name}" for name in _GRAM_COLUMNS))
    )


def _match_template_grams(
    docs: DataFrame, template_grams: DataFrame, key: str, text: str
) -> DataFrame:
    """Return one row per n-gram match.

    Each document's first n-gram is kept even if unmatched, so every document appears without a second scan.
    """
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    normalized = docs.select(
        col(key).alias("key"),
        xxhash64(text).alias("text_hash"),
        lowercased.alias("text"),
    )
    tokenized = normalized.withColumn(
        "words", prevent_filter_pushdown(words(col("text"), WORD_PATTERN))
    ).withColumn("n_words", size("words"))
    starts = explode(sequence(lit(0), greatest(col("n_words") - GRAM_WORDS, lit(0))))
    gram_cols = [
        get("words", col("start") + offset).alias(name)
        for offset, name in enumerate(_GRAM_COLUMNS)
    ]
    grams = tokenized.withColumn("start", starts).select(
        *_DOCUMENT_COLUMNS, "start", *gram_cols
    )

    is_exact_match = array(*_GRAM_COLUMNS) == array(
        *(f"wanted_{name}" for name in _GRAM_COLUMNS)
    )
    joined = grams.join(
        broadcast(template_grams),
        xxhash64(*_GRAM_COLUMNS) == col("wanted_hash"),
        "left",
    )
    matches = joined.filter("place IS NOT NULL OR start = 0").withColumn(
        "place", when(is_exact_match, col("place"))
    )
    return matches.withColumn("diagonal", col("start") - col("place"))


def _find_diagonal_runs(diagonals: DataFrame) -> DataFrame:
    """Return one row per ``run`` of consecutive matches on a diagonal, with its ``first`` and ``last`` word positions."""
    positions = col("places")
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )

    def make_run(start: Column, end: Column) -> Column:
        offset = col("diagonal")
        return struct(
            (offset + start).alias("first"),
            (offset + end + GRAM_WORDS - 1).alias("last"),
            "diagonal",
        )

    ordered = diagonals.withColumn("places", sort_array("places"))
    return ordered.select(
        *_DOCUMENT_COLUMNS,
        *_TEMPLATE_COLUMNS,
        explode_outer(zip_with(starts, ends, make_run)).alias("run"),
    )


def _chain_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Add a ``chain`` column with each run and the later runs on nearby diagonals. The template bounds its length."""
    scaled_diagonal = col("run.diagonal") / (col("drift") + 0.5)
    diagonal_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    merged = runs.withColumn("chain", collect_list("run").over(diagonal_window))
    return merged.withColumn(
        "chain", sort_array(F.filter("chain", lambda other: other >= col("run")))
    )


def _best_span() -> Column:
    """Return the most similar span from a run to the end of any run in its chain, or null if below ``min_similarity``."""
    first = col("run.first")

    def make_span(last: Column, similarity: Column) -> Column:
        bounds = first.cast("long").alias("first_word"), last.cast("long").alias(
            "last_word"
        )
        return struct(*bounds, "template", "label", similarity.alias("similarity"))

    def make_state(matched_positions: Column, last: Column, best: Column) -> Column:
        return struct(
            matched_positions.alias("found"), last.alias("last"), best.alias("best")
        )

    def merge_run(acc: Column, run: Column) -> Column:
        matched_positions = array_union(
            acc.found, sequence(run.first - run.diagonal, run.last - run.diagonal)
        )
        last = greatest(acc.last, run.last)
        similarity = least(size(matched_positions), last - first + 1) / greatest(
            "length", last - first + 1
        )
        is_better = similarity > acc.best.similarity
        return make_state(
            matched_positions,
            last,
            when(is_better, make_span(last, similarity)).otherwise(acc.best),
        )

    def apply_threshold(acc: Column) -> Column:
        return when(acc.best.similarity >= col("min_similarity"), acc.best)

    return aggregate(
        "chain",
        make_state(array().cast("array<int>"), first, make_span(first, lit(0.0))),
        merge_run,
        apply_threshold,
    )


def _suppress_overlapping_spans(
    spans: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Set ``span`` to null where it overlaps a higher-ranked span of the same family, unless it is an exact match."""
    max_distance = 2 * max(
        (
            len(re.findall(WORD_PATTERN, template.text.lower()))
            for template in templates
        ),
        default=0,
    )
    family_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "family")
        .orderBy("run.first")
        .rangeBetween(-max_distance, max_distance)
    )
    current = col("span")

    def sort_key(span: Column) -> Column:
        return array(-span.similarity, span.first_word, span.template, span.last_word)

    def suppresses_current(other: Column) -> Column:
        return (
            (other.first_word <= current.last_word)
            & (current.first_word <= other.last_word)
            & (sort_key(other) < sort_key(current))
        )

    with_candidates = spans.withColumn(
        "rivals", collect_list("span").over(family_window)
    )
    return with_candidates.withColumn(
        "span",
        when(
            (current.similarity == 1) | ~exists("rivals", suppresses_current), current
        ),
    )
