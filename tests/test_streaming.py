"""Tests that streams match batch results regardless of arrival order, batching, restarts and replays."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from tallyfold.plans.measurements import sql as measurement_sql
from tallyfold.plans.retail import sql as retail_sql
from tallyfold.sources import schemas
from tallyfold.streaming import retail, runner, scoring, sql
from tests.awkward_tables import RETAIL_CSV_FILES, RETAIL_CSV_HEADER, make_invoice_line
from tests.support import assert_matches_sql, to_sorted_rows, write_rows

STREAMS = [
    (retail.stream_country_month_spend, "retail_lines", retail_sql.COUNTRY_MONTH_SPEND),
    (retail.stream_invoice_totals, "retail_lines", sql.INVOICE_TOTALS),
    (retail.stream_customer_churn, "retail_lines", retail_sql.CUSTOMER_CHURN),
    (retail.stream_favourite_words, "retail_lines", sql.FAVOURITE_WORDS),
    (retail.stream_resend_upsert, "retail_resends", sql.LATEST_RESENDS),
    (retail.stream_csv_ingest, "retail_csv", sql.LOAD_REPORT),
    (scoring.stream_ensemble_scoring, "wide_test", measurement_sql.SAVED_MODEL_VOTES),
]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last commit log entry to simulate a crash between writing and committing a batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream[0].__name__)
def test_batch_replay_after_restart_is_idempotent(
    spark, awkward_data, tmp_path, stream
):
    job, table_name, reference_sql = stream
    source_table = pq.read_table(f"{awkward_data}/{table_name}.parquet")
    output_dir = tmp_path / "out"
    shutil.copy(f"{awkward_data}/saved_models.parquet", tmp_path)
    (tmp_path / table_name).mkdir()

    def write_part_file(part):
        path = tmp_path / table_name / f"part-{part}.parquet"
        pq.write_table(source_table.take(list(range(part, len(source_table), 3))), path)
        return path

    write_part_file(0), write_part_file(1)
    job(spark, str(tmp_path), str(output_dir), files_per_batch=1)
    delete_last_commit(output_dir)
    os.utime(write_part_file(2), (86_400, 86_400))
    assert_matches_sql(
        job(spark, str(tmp_path), str(output_dir)), reference_sql, awkward_data
    )

    if table_name == "retail_csv":
        written_df = spark.read.parquet(str(output_dir / "records"))
        records_df = written_df.select("record_id", "status", *schemas.LINE_COLUMNS)
        assert_matches_sql(records_df, retail_sql.RETAIL_CSV_INGEST, awkward_data)


def test_streaming_ingest_reads_csv_exports(spark, awkward_data, tmp_path):
    (tmp_path / "retail_csv").mkdir()
    for name, records in RETAIL_CSV_FILES.items():
        (tmp_path / "retail_csv" / name).write_text("\n".join(records) + "\n")
    report_df = retail.stream_csv_ingest(
        spark, str(tmp_path), str(tmp_path), files_per_batch=2
    )
    normalised_df = report_df.withColumn(
        "file_name", substring_index("file_name", "/", -1)
    )
    assert_matches_sql(normalised_df, sql.LOAD_REPORT, awkward_data)
    ids_df = spark.read.parquet(str(tmp_path / "records")).select("record_id")
    assert ids_df.count() == ids_df.distinct().count() == 21


def test_streaming_lines_from_csv_requires_line_no_column(spark, tmp_path):
    path = tmp_path / "retail_lines.csv"
    record = "A,S,CUP,2,01/12/2010 08:26,1.5,7.0,Aland"
    path.write_text(f"line_no,{RETAIL_CSV_HEADER}\n5,{record}\n")
    totals_df = retail.stream_invoice_totals(spark, str(tmp_path))
    assert to_sorted_rows(totals_df) == [("A", 5, 7, "12/2010", 1, 3.0)]
    path.write_text(f"{RETAIL_CSV_HEADER}\n{record}\n")
    with pytest.raises(ValueError, match="line_no"):
        retail.stream_invoice_totals(spark, str(tmp_path))


def test_late_arriving_first_line_reassigns_invoice_customer(spark, tmp_path):
    def append_and_run(file_name, *lines):
        write_rows(tmp_path / "retail_lines" / file_name, schemas.RETAIL_LINES, lines)
        return to_sorted_rows(
            retail.stream_customer_churn(spark, str(tmp_path), str(tmp_path / "out"))
        )

    second_period_date = "01/07/2011 10:00"
    status = append_and_run(
        "a",
        make_invoice_line(5, "A"),
        make_invoice_line(6, "B", date=second_period_date),
        make_invoice_line(7, "C", customer=2),
    )
    assert status == [(1, True, True, False), (2, True, False, True)]
    status = append_and_run(
        "b",
        make_invoice_line(1, "B", date=second_period_date, customer=3),
        make_invoice_line(2, "C", date="tbc"),
    )
    assert status == [(1, True, False, True), (3, False, True, False)]


def test_late_arriving_line_can_win_top_word_tiebreak(spark, tmp_path):
    def append_and_run(line_no, description):
        path = tmp_path / "retail_lines" / f"{line_no}.parquet"
        write_rows(
            path,
            schemas.RETAIL_LINES,
            [make_invoice_line(line_no, description=description)],
        )
        return to_sorted_rows(
            retail.stream_favourite_words(spark, str(tmp_path), str(tmp_path / "out"))
        )

    assert append_and_run(9, " ") == [(1, None, 0, 0)]
    assert append_and_run(5, "CUP CUP JUG") == [(1, "CUP", 2, 3)]
    assert append_and_run(7, "MUG") == [(1, "CUP", 2, 4)]
    assert append_and_run(1, "JUG") == [(1, "JUG", 2, 5)]


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "retail_lines").mkdir()
    assert retail.stream_invoice_totals(spark, str(tmp_path)).count() == 0


def test_uses_rocksdb_state_store_on_cluster(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    favourites_df = retail.stream_favourite_words(spark, awkward_data, str(tmp_path))
    assert_matches_sql(favourites_df, sql.FAVOURITE_WORDS, awkward_data)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert all(
        spark.conf.get(key, None) is None for key in runner.ROCKSDB_STATE_SETTINGS
    )


def test_stream_rejects_files_with_missing_column(spark, awkward_data):
    inputs = {"retail_resends": f"{awkward_data}/retail_lines.parquet"}
    with pytest.raises(ValueError, match="export_no"):
        retail.stream_resend_upsert(spark, inputs)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    (tmp_path / "retail_lines").mkdir()
    write_rows(tmp_path / "waiting", schemas.RETAIL_LINES, [make_invoice_line(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            retail.stream_country_month_spend, spark, str(tmp_path), every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        (tmp_path / "waiting").rename(tmp_path / "retail_lines" / "arrived")
        query.processAllAvailable()
        query.stop()
    assert to_sorted_rows(future.result()) == [("Aland", "12/2010", 1, 1.0, 1.0)]
