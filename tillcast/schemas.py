"""Schemas and keys of the retail tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONTH = "date_block_num"
MAX_NAME_LENGTH = 255


@dataclass(frozen=True)
class Feed:
    """Definition of a database table and its source CSV files.

    Attributes:
        fields: Column name -> SQL type, in CSV field order.
        file_stems: Accepted file names, without the sequence number and extension.
        parents: Tables referenced by a foreign key, which has the same name as the parent's primary key.
    """

    name: str
    fields: Mapping[str, str]
    file_stems: tuple[str, ...]
    primary_key: str | None = None
    parents: tuple[Feed, ...] = ()

    @property
    def row_key(self) -> str:
        """The column that identifies a stored row: the primary key, or ``row_no`` if there is none."""
        return self.primary_key or "row_no"

    @property
    def columns(self) -> list[str]:
        """Columns of the stored table, row key first."""
        return [self.row_key, *(name for name in self.fields if name != self.row_key)]


CATEGORIES = Feed(
    name="item_categories",
    fields={"item_category_name": "string", "item_category_id": "bigint"},
    file_stems=("item_categories",),
    primary_key="item_category_id",
)
SHOPS = Feed(
    name="shops",
    fields={"shop_name": "string", "shop_id": "bigint"},
    file_stems=("shops",),
    primary_key="shop_id",
)
ITEMS = Feed(
    name="catalog_items",
    fields={"item_name": "string", "item_id": "bigint", "item_category_id": "bigint"},
    file_stems=("catalog_items", "items"),
    primary_key="item_id",
    parents=(CATEGORIES,),
)
SALES = Feed(
    name="sales_train",
    fields={
        "sale_date": "date",
        MONTH: "int",
        "shop_id": "bigint",
        "item_id": "bigint",
        "item_price": "double",
        "item_cnt_day": "int",
    },
    file_stems=("sales_train",),
    parents=(SHOPS, ITEMS),
)
PAIRS = Feed(
    name="sales_test",
    fields={"pair_id": "bigint", "shop_id": "bigint", "item_id": "bigint"},
    file_stems=("sales_test", "test"),
    primary_key="pair_id",
    parents=(SHOPS, ITEMS),
)

# In dependency order: parent tables come before the tables that reference them.
FEEDS = (CATEGORIES, SHOPS, ITEMS, SALES, PAIRS)

# Table name -> integer partition column.
PARTITION_COLUMNS = {SALES.name: MONTH}

WEIGHTS_SCHEMA = "layer_no bigint, in_unit bigint, out_unit bigint, weight double"

# Table schemas for a snapshot, which is a folder with one ``<name>.parquet`` per table.
SNAPSHOT_SCHEMAS = {
    "sales_train": (
        "row_no bigint, date_text string, date_block_num int, shop_id bigint, item_id bigint, "
        "item_price double, item_cnt_day int"
    ),
    "sales_test": "pair_id bigint, shop_id bigint, item_id bigint",
    "catalog_items": "item_id bigint, item_name string, item_category_id bigint",
    "item_categories": "item_category_id bigint, item_category_name string",
    "shops": "shop_id bigint, shop_name string",
    "csv_lines": "file_name string, line_no bigint, feed string, line_text string",
    "glossary": "source_text string, src string, dest string, translated_text string",
    "gazetteer": "city string, lat double, lon double",
    "mlp_weights": WEIGHTS_SCHEMA,
}

CLEAN_SALES_SCHEMA = (
    "row_no bigint, sale_date date, date_block_num int, shop_id bigint, item_id bigint, "
    "item_price double, item_cnt_day int, new_category string, sales double"
)
NAMED_SALES_SCHEMA = (
    "row_no bigint, sale_date date, date_block_num int, shop_id bigint, shop_name string, "
    "item_id bigint, item_name string, item_price double, item_cnt_day int, sales double"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, such as those above."""
    return [column.split()[0] for column in schema.split(",")]
