"""End-to-end tests that chain CLI commands into typical workflows."""

from uuid import uuid4

import pytest

from tests import tiny_chain
from tests.helpers import collect_sorted_rows, write_files, write_snapshot
from tillcast.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its stdout. ``@`` expands to a directory with ``delivery`` and ``snapshot``."""
    write_files(tmp_path / "delivery", tiny_chain.FILES)
    (tmp_path / "snapshot").mkdir()
    write_snapshot(tmp_path / "snapshot", **tiny_chain.TABLES)

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def test_reporting_pipeline_end_to_end(run, read):
    db_name = f"test_{uuid4().hex}"
    assert "item_cnt_day" in run("infer-schemas @delivery")
    assert "sales_train" in run("load-inferred @delivery @inferred")
    run(f"build-database @delivery {db_name}")
    run(f"load @delivery {db_name} shops")
    assert "unchanged" in run(f"upsert-items @delivery {db_name}")
    assert "rows_added" in run(f"append @delivery {db_name}")
    run(f"purge {db_name}")
    assert "rows_deleted" in run(f"delete {db_name} --shops 10 --dry-run")
    run(f"delete {db_name} --categories 8 84 --shops 23 24")
    run(f"publish-reports {db_name} @reports")
    assert collect_sorted_rows(read("reports/total")) == [(0, 259.97), (33, 90.0)]
    run(f"forecast db:{db_name} @out")
    assert collect_sorted_rows(
        read("out/forecast").select("pair_id", "date_block_num")
    ) == [(1, 34), (2, 34), (4, 34)]
    run(f"forecast db:{db_name} @out --month 2013-02")
    assert {row.date_block_num for row in read("out/forecast").collect()} == {1}
    assert "basis" in run("backtest @snapshot --end-month 2013-05 --by-basis")


def test_prediction_pipeline_end_to_end(run, read, tiny, tmp_path):
    run("process @delivery @processed --lookups @snapshot")
    for model_type in ("encoded", "embedding"):
        run(f"train-{model_type} @processed/clean_sales @{model_type} --epochs 2")
        assert read(f"{model_type}/loss_history").count() == 2
        run(f"score-pairs @{model_type}/model @snapshot @{model_type} --month 11")
        assert (
            read(f"{model_type}/scored_pairs").dropna(subset="predicted_units").count()
            == 4
        )
    tiny.sales.write.parquet(f"{tmp_path}/inbox")
    run("stream-model-error @inbox @snapshot @encoded/model @errors")
    assert read("errors/predictions").count() == 9


def test_evaluates_forecast_for_past_month(run, read):
    assert "score" in run("monthly-table @snapshot @features")
    run("forecast @snapshot @out --month 2013-02")
    run("evaluate-forecasts @out/forecast_csv @snapshot @judged --month 2013-02")
    assert (
        collect_sorted_rows(
            read("judged/forecast_scores").select("date_block_num", "n_forecast")
        )
        == [(1, 3)] * 2
    )


def test_stored_rollups_respect_rules_file(run, tmp_path):
    (tmp_path / "rules.json").write_text('{"outlier_units": 701}')
    assert "13980.0" in run("backfill @snapshot @base")
    assert "27980.0" in run("--rules @rules.json backfill @snapshot @base --rewrite 1")
    assert run("superseded @base").endswith("part=1\n")
    assert "old_sales" not in run("restate @snapshot @categories")
    assert "old_sales" in run("restate @snapshot @categories")
    assert "28000.0" in run("merge-delivery @snapshot @delivery @ledger")


def test_streams_process_available_data_and_terminate(run, tiny, tmp_path):
    tiny.sales.write.parquet(f"{tmp_path}/postings")
    write_files(tmp_path / "files", {"monday.csv": tiny_chain.FILES["sales_train.csv"]})
    assert "monday.csv" in run("stream-ingest @files @ingested")
    assert "13980.0" in run("stream-clean @postings @snapshot @clean")
    assert "14000.0" in run("stream-shop-revenue @postings @snapshot @revenue")
    assert "351.0" in run("stream-item-encodings @postings @snapshot @encodings")


def test_query_writes_output_and_rejects_custom_rules(run, read):
    run("query net_sales_by_month @snapshot --output @result")
    assert read("result").count() == 5
    with pytest.raises(SystemExit, match="default rules"):
        run("--rules @rules.json query net_sales_by_month @snapshot")


def test_missing_feed_requires_allow_missing_flag(spark, run, read, tmp_path):
    write_files(
        tmp_path / "partial",
        {
            name: lines
            for name, lines in tiny_chain.FILES.items()
            if name != "shops.csv"
        },
    )
    with pytest.raises(FileNotFoundError, match="no files of shops"):
        run("process @partial @out")
    run("process @partial @out --allow-missing")
    # Clean sales retain rows with unknown shops, while the rollups include only shops in the shops table.
    assert spark.read.csv(f"{tmp_path}/out/clean_sales", header=True).count() == 9
    assert read("out/monthly_total").isEmpty()
