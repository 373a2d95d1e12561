"""Test CSV export parsing with synthetic records, some deliberately malformed."""

import gzip
import random
from pathlib import Path

import pytest

from quaymark.errors import DataCheckError
from quaymark.session import session_settings
from quaymark.sources import csv_export, export_archive, schemas
from tests.support import (
    assert_same_rows,
    csv_record,
    create_df,
    get_executed_plan,
    raw_row,
    collect_rows,
    count_scanned_rows,
    write_csv,
)

NULL_ROW = dict.fromkeys(schemas.RAW_SCHEMA)


def load(spark, directory):
    """Parse the files under a directory and return the accepted rows and rejected records."""
    with csv_export.data_records(csv_export.read_lines(spark.read, str(directory))) as (
        records_df,
        record_count,
    ):
        rejected = [
            row.record for row in csv_export.get_rejected_records(records_df).collect()
        ]
        accepted = collect_rows(csv_export.parse_valid_records(records_df))
    assert len(accepted) + len(rejected) == record_count
    return accepted, sorted(rejected)


def write_records(path, records):
    content = "".join(f"{record}\n" for record in ["header", *records]).encode(
        "latin-1"
    )
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def generate_edge_case_rows(count):
    """Generate rows with quotes, commas, newlines and whole CSV records embedded in fields."""
    rng = random.Random(4)
    fragments = ['"', '""', ",", "\n", "\n", "\r\n", "\\", "ã", " ", "x" * 40]
    fragments.append(f"\n{csv_record(raw_row(0))}\n")

    def generate_field():
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 30])))

    columns = ("payment_type", "product_description", "shipping_mode")
    return [
        NULL_ROW | raw_row(n) | {name: generate_field() for name in columns}
        for n in range(count)
    ]


@pytest.mark.parametrize("split_bytes", [257, 4096, 10**8])
def test_round_trip_is_lossless_for_any_split_size(spark, tmp_path, split_bytes):
    rows = generate_edge_case_rows(40)
    write_csv(tmp_path / "orders +1%.csv", rows)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        loaded, rejected = load(spark, tmp_path)
    assert_same_rows(loaded, [row | {"file_name": "orders +1%.csv"} for row in rows])
    assert rejected == []


def test_only_unquoted_empty_fields_are_null(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [{"payment_type": "", "market": " "}, {}])
    loaded, _ = load(spark, tmp_path)
    actual = {(row["payment_type"], row["market"], row["sales"]) for row in loaded}
    assert actual == {("", " ", None), (None, None, None)}


def test_rejects_malformed_records_and_keeps_adjacent_records(spark, tmp_path):
    valid_record = csv_record(raw_row(1))
    inch_mark_record = f'12" set{valid_record}'
    malformed_records = [
        "",
        "too,few",
        f"{valid_record},",
        f'"closed"early{valid_record}',
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["", inch_mark_record, *malformed_records, valid_record])
    )
    loaded, rejected = load(spark, tmp_path)
    assert {row["payment_type"] for row in loaded} == {'12" set', None}
    assert len(loaded) == 2 and rejected == sorted(malformed_records)


def test_reads_gzip_file_with_crlf_line_endings(spark, tmp_path):
    content = f"header\r\n{csv_record(raw_row(1, order_city='São Paulo'))}\r\n"
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content.encode("latin-1")))
    (row,), _ = load(spark, tmp_path)
    assert (row["order_city"], row["shipping_mode"]) == ("São Paulo", "Standard Class")


@pytest.mark.parametrize("name", ["a.csv", "a.csv.gz"])
def test_unclosed_quote_raises_error(spark, tmp_path, name):
    records = [csv_record(raw_row(n)) for n in range(1000)]
    write_records(tmp_path / name, [*records[:9], f'"{records[9]}', *records[10:]])
    with (
        session_settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}),
        pytest.raises(DataCheckError, match=f"a quote is never closed in .*{name}"),
    ):
        load(spark, tmp_path)


@pytest.mark.parametrize("name", ["a.csv", "a.csv.gz"])
def test_stray_quote_closed_by_later_field_rejects_only_its_record(
    spark, tmp_path, name
):
    records = [
        csv_record(raw_row(n, market="a, b" if n == 900 else "c")) for n in range(1000)
    ]
    write_records(tmp_path / name, [*records[:9], f'"{records[9]}', *records[10:]])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        loaded, rejected = load(spark, tmp_path)
    assert (len(loaded), rejected) == (999, [f'"{records[9]}'])


def test_single_line_records_are_not_shuffled_or_cached(spark, tmp_path):
    rows = [
        raw_row(n, market="two\nlines" if n < 3 else 'a "b", c') for n in range(500)
    ]
    source_dir = write_csv(tmp_path / "a.csv", rows)
    with csv_export.data_records(csv_export.read_lines(spark.read, source_dir)) as (
        records_df,
        record_count,
    ):
        assert len(records_df.collect()) == record_count == 500
        file_scan_plan, _, cache_scan_plan = get_executed_plan(records_df).partition(
            "InMemoryTableScan"
        )
        assert (
            "FileScan text" in file_scan_plan
            and "Exchange" not in file_scan_plan
            and cache_scan_plan
        )
        assert count_scanned_rows(records_df, "InMemoryTableScan") == 3


def test_export_restored_in_multiple_volumes_loads_as_one_file(spark, tmp_path):
    rows = generate_edge_case_rows(25)
    records = [
        '"a\nheader"',
        *map(csv_record, rows),
        '"never closed',
        csv_record(rows[0]),
    ]
    archive_rows = [
        {
            "file_name": "dir/ä b.csv",
            "record_no": record_no,
            "record_bytes": text.encode("latin-1"),
        }
        for record_no, text in enumerate(records, 1)
    ]
    restore_dir = str(tmp_path / "restored")
    duplicate_header_df = create_df(
        spark, schemas.ARCHIVE_SCHEMA, [*archive_rows, archive_rows[0]]
    )
    export_archive.restore_files(
        duplicate_header_df, restore_dir, records_per_volume=10
    )

    loaded, rejected = load(spark, restore_dir)
    assert len(list(Path(restore_dir).rglob("part-*"))) == 3
    assert_same_rows(
        loaded, [row | {"file_name": "dir/ä b.csv"} for row in [*rows, rows[0]]]
    )
    assert len(rejected) == 1 and "never closed" in rejected[0]
