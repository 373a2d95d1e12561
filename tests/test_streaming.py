"""Tests for streaming jobs under crashes, batch retries and late data, using synthetic messages."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quaymark.queries import sql
from quaymark.session import session_settings
from quaymark.sources import schemas
from quaymark.sources.warehouse import read_table
from quaymark.streaming import tables
from quaymark.streaming.ingest import BronzeIngest, SilverUpsert
from quaymark.streaming.monitors import DailyLateRate, OrderTracker, QualityMonitor
from quaymark.streaming.replay import NUM_DELIVERIES, replay_feed
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    raw_row,
    read_rows,
    collect_rows,
    count_scanned_rows,
    run_sql,
    write_csv,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def large_tables(monkeypatch):
    """Make upserted tables behave like large ones, compacting on the second change batch."""
    monkeypatch.setattr(tables, "MAX_CHANGE_SHARE", 1000)
    monkeypatch.setattr(tables, "MAX_CHANGE_BATCHES", 1)


def write_to_landing(landing, messages):
    file_index = len(list(landing.iterdir()))
    pq.write_table(
        create_arrow_table(schemas.FEED_SCHEMA, messages),
        landing / f"{file_index}.parquet",
    )


def catch_up(job, landing):
    job.start(str(landing)).awaitTermination()


def crash_and_restart(job, landing):
    """Fail a batch after it writes its tables but before Spark commits it, then restart the job."""

    class CrashingJob(type(job)):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            raise ConnectionError("gone")

    with pytest.raises(StreamingQueryException, match="gone"):
        catch_up(CrashingJob(job.spark, job.folder), landing)
    catch_up(job, landing)


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (SilverUpsert, "stream_silver_upsert"),
        (DailyLateRate, "stream_daily_late_rate"),
        (OrderTracker, "stream_order_otif"),
        (QualityMonitor, "stream_quality_monitor"),
    ],
)
def test_job_recovers_from_crash_without_data_loss_or_duplicates(
    spark, tmp_path, landing, awkward_dir, large_tables, job_type, statement
):
    messages = read_rows(awkward_dir, "order_feed")
    job = job_type(spark, str(tmp_path / "job"))
    for offset, run_job in enumerate([catch_up, crash_and_restart, catch_up]):
        write_to_landing(landing, messages[offset::3])
        run_job(job, landing)
    expected = run_sql(awkward_dir, sql.load_statement(statement)).to_pylist()
    assert_same_rows(collect_rows(job.result()), expected)


def test_bronze_ingest_appends_each_file_exactly_once(spark, tmp_path, landing):
    job = BronzeIngest(spark, str(tmp_path / "job"))
    write_csv(landing / "first.csv", [raw_row(1), raw_row(1)])
    catch_up(job, landing)
    write_csv(landing / "second.csv", [raw_row(1)])
    (landing / "third.csv").write_text("header\ntoo,few\n")
    crash_and_restart(job, landing)

    file_names = sorted(row.file_name for row in job.result().collect())
    assert file_names == ["first.csv", "first.csv", "second.csv"]
    assert job.rejected.read().collect() == [("third.csv", "too,few")]


def test_order_state_reflects_latest_line_version(spark, tmp_path, landing):
    job = OrderTracker(spark, str(tmp_path / "job"))

    def send_and_get_states(feed_id, **overrides):
        sent_at = datetime(2019, 1, 1, tzinfo=UTC)
        write_to_landing(
            landing, [raw_row(1, feed_id=feed_id, sent_at=sent_at, **overrides)]
        )
        catch_up(job, landing)
        return dict(job.result().select("order_id", "otif_state").collect())

    assert send_and_get_states(1, shipping_date=None) == {1: "open"}
    assert send_and_get_states(3) == {1: "otif"}
    assert send_and_get_states(2, order_status="CANCELED") == {1: "otif"}
    assert send_and_get_states(4, order_id="2", days_for_shipping_real="9") == {
        2: "failed"
    }


def test_replay_runs_multiple_batches_and_quarantines_invalid_messages_once(
    spark, tmp_path, sample_dir
):
    job = SilverUpsert(spark, str(tmp_path / "job"))
    replay_feed(job, read_table(spark, sample_dir, "order_feed"))
    invalid_ids_sql = f"""
        SELECT DISTINCT feed_id FROM ({sql.load_statement("cleaned_feed")})
        WHERE order_item_id IS NULL OR order_date IS NULL OR shipping_date IS NULL
    """
    quarantined = collect_rows(job.excluded.read().select("feed_id"))
    assert_same_rows(quarantined, run_sql(sample_dir, invalid_ids_sql).to_pylist())
    assert sum(len(level.batches()) for level in job.lines.levels) == NUM_DELIVERIES


def list_stored_batches(table):
    return [level.batches() for level in table.levels]


@pytest.fixture
def hits(spark):
    return create_df(
        spark, {"key": "string", "hits": "bigint"}, [{"hits": 1}, {"hits": 2}]
    )


def test_large_table_compacts_changes_without_full_rewrite(
    spark, tmp_path, hits, large_tables
):
    table = tables.create_counter_table(
        spark, str(tmp_path), {"key": "string"}, ["hits"]
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5, 6):
        table.upsert(hits, batch_id)
        assert table.read().collect() == [(None, 3 * (batch_id + 1))]
    assert list_stored_batches(table) == [[0], [4, 6], [5]]

    for incomplete_batch in ("batch=7", "batch=8"):
        Path(table.snapshots.folder, incomplete_batch).mkdir()
    assert table.read().collect() == [(None, 21)]


def test_old_snapshots_are_deleted_unless_written_by_another_run(spark, tmp_path, hits):
    for run_batch_ids in ([0], range(1, 7)):
        table = tables.create_counter_table(
            spark, str(tmp_path), {"key": "string"}, ["hits"]
        )
        for batch_id in run_batch_ids:
            table.upsert(hits, batch_id)
    assert list_stored_batches(table) == [[0, 4, 6], [], [5]]
    assert table.read().collect() == [(None, 21)]


def test_key_lookup_skips_unrelated_state_files(spark, tmp_path):
    table = tables.create_counter_table(
        spark, str(tmp_path), {"id": "bigint"}, ["hits"]
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        table.upsert(spark.range(20_000).selectExpr("id", "2 * id AS hits"), 0)
    matched_df = table.rows_before(1, spark.range(7, 20_000, 19_000))
    assert sorted(matched_df.collect()) == [(7, 14), (19_007, 38_014)]
    assert count_scanned_rows(matched_df) <= 2_000
