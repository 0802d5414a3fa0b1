"""Item catalog operations: reporting groups, English category names and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tillcast.functions.mappings import label_ids
from tillcast.operators.joins import join_lookup
from tillcast.rules import RetailRules
from tillcast.sources.retail_data import RetailData


def category_group(rules: RetailRules) -> Column:
    """Return the reporting group of ``item_category_id``, or null if it has none."""
    return label_ids("item_category_id", rules.category_groups)


def items_with_known_category(data: RetailData) -> DataFrame:
    """Return the items whose category exists in the categories table."""
    return join_lookup(
        data.items,
        data.categories.select("item_category_id"),
        "item_category_id",
        "left_semi",
    )


def item_groups(data: RetailData) -> DataFrame:
    """Return ``item_id`` and ``new_category`` for items with a known category."""
    return items_with_known_category(data).select(
        "item_id", category_group(data.rules).alias("new_category")
    )


def get_translations(
    glossary: DataFrame, src: str = "ru", dest: str = "en"
) -> DataFrame:
    """Return one non-null ``translated_text`` per ``source_text`` for the given language pair."""
    has_translation = (
        (col("src") == src) & (col("dest") == dest) & col("translated_text").isNotNull()
    )
    return (
        glossary.filter(has_translation)
        .groupBy("source_text")
        .agg(F.min("translated_text").alias("translated_text"))
    )


def translate_labels(
    df: DataFrame,
    input_col: str,
    output_col: str,
    glossary: DataFrame,
    src: str = "ru",
    dest: str = "en",
) -> DataFrame:
    """Translate ``input_col`` into ``output_col``, falling back to the original text if it is not in the glossary."""
    lookup = get_translations(glossary, src, dest).toDF(input_col, output_col)
    return join_lookup(df, lookup, input_col, "left").select(
        *df.columns, coalesce(output_col, input_col).alias(output_col)
    )


def describe_categories(data: RetailData) -> DataFrame:
    """Return each category with its English ``category_name`` and its reporting group."""
    translated = translate_labels(
        data.categories, "item_category_name", "category_name", data.glossary
    )
    return translated.withColumn("new_category", category_group(data.rules))


def categorize_items(data: RetailData) -> DataFrame:
    """Enrich items with their English category name and reporting group, dropping items with an unknown category."""
    categories = describe_categories(data).drop("item_category_name")
    return join_lookup(data.items, categories, "item_category_id").select(
        "item_id", "item_name", "item_category_id", "category_name", "new_category"
    )


def merge_catalog_items(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming items into the catalog, replacing matched rows in full, and add each item's ``outcome``."""
    attributes = struct("item_name", "item_category_id")
    old, new = col("old"), col("new")
    joined = existing.select("item_id", attributes.alias("old")).join(
        incoming.select("item_id", attributes.alias("new")), "item_id", "full"
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "not_delivered")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumn("current", coalesce(new, old))
    return merged.select("item_id", "current.*", outcome.alias("outcome"))
