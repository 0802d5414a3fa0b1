"""Tests for the CSV export of sales enriched with names. All names are synthetic."""

import csv
import gzip

from tests.helpers import write_snapshot
from tillcast.queries import cleaning


def test_export_compresses_repeated_names_and_round_trips_through_standard_csv_reader(
    spark, tmp_path, monkeypatch
):
    name = ' Игра "Шахматы", ' + "очень " * 20 + "\nбольшая "
    snapshot = write_snapshot(
        tmp_path,
        sales_train=[(row_no, "2.1.2013", 0, 1, 7, 1.5, 2) for row_no in range(2000)],
        catalog_items=[(7, name, 19)],
        item_categories=[(19, "games")],
        shops=[(1, "Москва ТЦ")],
    )
    monkeypatch.setattr(cleaning, "scratch_path", lambda *_: f"{tmp_path}/export")
    assert [
        row.item_name for row in cleaning.export_sales_csv(spark, snapshot).collect()
    ] == [name] * 2000

    files, rows = list(tmp_path.glob("export/part-*")), []
    assert sum(file.stat().st_size for file in files) < 2000 * len(name.encode()) / 10
    for file in files:
        with gzip.open(file, "rt", encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    assert [(row["item_name"], row["sale_date"]) for row in rows] == [
        (name, "2013-01-02")
    ] * 2000
