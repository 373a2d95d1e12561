"""Test the CLI end to end with a synthetic export and order feed."""

import csv
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from quaymark.cli import main
from quaymark.queries.registry import QUERIES
from tests.support import list_data_files, raw_row, write_csv, write_table


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output rows."""

    def run_command(command):
        output_dir = tmp_path_factory.mktemp("result") / "rows"
        assert main([*command.split(), "--output", str(output_dir)], spark) == 0
        return pq.read_table(output_dir).to_pylist()

    return run_command


@pytest.fixture
def feed(tmp_path):
    """Write a feed with one message that updates order line 2 to a late delivery."""
    feed_metadata = {"feed_id": 1, "sent_at": datetime(2019, 1, 1, tzinfo=UTC)}
    message = raw_row(2, order_id="2", days_for_shipping_real="9", **feed_metadata)
    (tmp_path / "feed").mkdir()
    write_table(tmp_path / "feed", "order_feed", [message])
    return tmp_path / "feed"


def test_pipeline_loads_export_and_updates_measures_after_merge(
    run, tmp_path, warehouse, feed
):
    source_dir = write_csv(
        tmp_path / "source" / "a.csv", [raw_row(1), raw_row(2, order_id="2")]
    )
    warehouse_arg = f"--warehouse {warehouse.root}"
    otif_command = f"measures otif_rate --by year --where year=2017 --data {warehouse.folder('gold')}"

    assert (
        len(run(f"rebuild --source {source_dir} {warehouse_arg} --database daily"))
        == 11
    )
    assert run(f"add --source {source_dir} {warehouse_arg}")[0]["row_count"] == 2
    assert {
        row["table_name"]: row["row_count"] for row in run(f"marts {warehouse_arg}")
    } == {
        "flat_export": 2,
        "dashboard": 16,
        "market_sketches": 1,
        "otif_monthly": 1,
    }
    assert run(otif_command) == [{"year": 2017, "otif_rate": 1.0}]

    assert run(f"merge --feed {feed} {warehouse_arg}") == [
        {"merge_action": "updated", "count": 1}
    ]
    assert run(f"{otif_command} --where customer_segment=") == [
        {"year": 2017, "otif_rate": 0.5}
    ]
    assert run(f"peek otif_monthly {warehouse_arg}")[0]["otif_rate_pct"] == 50
    assert len(run(f"publish {warehouse_arg} --database daily")) == 12


def test_stream_processes_available_data_and_stops(run, tmp_path, feed):
    (order,) = run(f"stream orders --landing {feed} --state {tmp_path / 'state'}")
    assert (order["order_id"], order["otif_state"]) == (2, "failed")


def test_query_prints_or_writes_results(spark, sample_dir, tmp_path, capsys):
    command = ["query", "largest_orders", "--data", sample_dir]
    assert main(command, spark) == 0
    assert "line_items" in capsys.readouterr().out

    assert (
        main([*command, "--output", str(tmp_path / "out"), "--format", "csv"], spark)
        == 0
    )
    (output_file,) = list_data_files(tmp_path / "out")
    assert len(list(csv.DictReader(output_file.read_text().splitlines()))) == 10


def test_missing_table_returns_nonzero_exit_code(spark, warehouse):
    assert main(["marts", "--warehouse", warehouse.root], spark) == 1


def test_list_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line for line in lines if not line.startswith(" ")] == list(QUERIES)
    assert len(lines) >= 3 * len(QUERIES)
