"""Map rare spellings in a corpus to frequent words at edit distance 1.

Occurrences are aggregated map-side before any shuffle, so very frequent words do not become hot keys. All later
steps operate on the vocabulary, which remains a distributed table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    translate,
    when,
)

from tillcast.llm.expressions import words
from tillcast.llm.gram_index import find_one_edit_pairs
from tillcast.operators.joins import union_by_name
from tillcast.sources.scratch import materialize, create_scratch_folder, scratch_scope

LETTER = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class VariantRules:
    """Variant detection thresholds. Vocabulary words need ``min_length`` code points and ``min_count`` occurrences.

    A word is a variant of a neighbour at edit distance 1 that occurs at least ``min_ratio`` times as often.
    """

    min_length: int = 6
    min_count: int = 5
    min_ratio: float = 5

    def __post_init__(self) -> None:
        if self.min_length < 2 or self.min_count < 1 or self.min_ratio <= 1:
            raise ValueError(
                "A word needs two code points and one occurrence, and the ratio must be above 1"
            )


def extract_word_occurrences(
    docs: DataFrame,
    min_length: int = 1,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key_col`` and ``word`` for each maximal run of at least ``min_length`` letters (A-Z, a-z, À-ÿ).

    Only A-Z are lowercased. Texts are never truncated. Null and empty texts yield no words, null keys are preserved,
    and duplicate rows yield duplicate words. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    occurrences = docs.select(
        key_col,
        explode(words(col(text_col), f"{LETTER}{{{min_length},}}")).alias("word"),
    )
    return occurrences.withColumn(
        "word", translate("word", ascii_uppercase, ascii_lowercase)
    )


def group_spellings(
    occurrences: DataFrame, rules: VariantRules = VariantRules(), word_col: str = "word"
) -> DataFrame:
    """Aggregate word occurrences into one row per word that satisfies ``rules``, with its canonical form.

    - ``word`` and ``n``: the word and its occurrence count.
    - ``n_near``: the number of neighbours at edit distance 1 (one code point inserted, deleted or substituted).
    - ``form`` and ``form_n``: the most frequent neighbour and its count if it meets ``min_ratio``, otherwise null.
    - ``root``: the last word in the chain of ``form`` links, or the word itself if it has no form.

    Ties between equally frequent neighbours go to the first in code-point order. Words are compared in full,
    regardless of length or script. Null words are skipped, and duplicate rows count as additional occurrences.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    word_counts = occurrences.groupBy(make_valid_utf8(word_col).alias("word")).agg(
        count("*").alias("n")
    )
    eligible_words = word_counts.filter(
        (col("n") >= rules.min_count) & (length("word") >= rules.min_length)
    )
    output_folder = create_scratch_folder(occurrences.sparkSession, "spellings")
    with scratch_scope():
        vocabulary = materialize(
            eligible_words.withColumn("id", monotonically_increasing_id())
        )
        forms = materialize(
            _choose_canonical_forms(vocabulary, find_one_edit_pairs(vocabulary), rules)
        )
        resolved = forms.join(_resolve_roots(forms, rules), "word", "left").withColumn(
            "root", coalesce("root", "word")
        )
        return materialize(
            resolved.select("word", "form", "root", "n", "n_near", "form_n"),
            output_folder,
        )


def _choose_canonical_forms(
    vocabulary: DataFrame, pairs: DataFrame, rules: VariantRules
) -> DataFrame:
    symmetric_pairs_expr = (
        "stack(2, one.word, one.n, other, other.word, other.n, one) AS (word, n, near)"
    )
    candidates = union_by_name(
        [pairs.selectExpr(symmetric_pairs_expr), vocabulary.select("word", "n")]
    )
    sort_key = when(
        col("near").isNotNull(), struct(-col("near.n"), "near.word", "near.n")
    )
    best_matches = candidates.groupBy("word", "n").agg(
        count("near").alias("n_near"), F.min(sort_key).alias("best")
    )
    form = when(col("best.n") >= rules.min_ratio * col("n"), col("best"))
    return best_matches.select(
        "word", "n", "n_near", form["word"].alias("form"), form["n"].alias("form_n")
    )


def _resolve_roots(forms: DataFrame, rules: VariantRules) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a canonical form, using pointer doubling.

    Counts grow by a factor of at least ``min_ratio`` at every hop, which rules out cycles and bounds the chain length.
    """
    variants = forms.filter(col("form").isNotNull())
    max_chain_length = math.log(
        variants.agg(F.max("form_n") / F.min("n")).first()[0] or 1, rules.min_ratio
    )
    links = variants.selectExpr("word", "form AS root")
    n_hops = 1
    while n_hops < round(max_chain_length):
        joined = links.join(links.toDF("root", "further"), "root", "left")
        links = materialize(
            joined.select("word", coalesce("further", "root").alias("root"))
        )
        n_hops = 2 * n_hops
    return links
