"""Tests for table readers, CSV round trips, job outputs and keyed tables."""

import gzip
from types import SimpleNamespace

import hypothesis
import pytest
from hypothesis import strategies

from tallyfold.session import get_checkpoint_dir
from tallyfold.small_tables import create_literal_table
from tallyfold.sources import schemas
from tallyfold.sources.csv_files import CsvFormat, read_csv, read_records, write_csv
from tallyfold.sources.folders import exists, new_scratch_path, temporary_folder
from tallyfold.sources.keyed_table import KeyedTable
from tallyfold.sources.output import JobOutput
from tallyfold.sources.tables import CsvInputs, count_features, read_table
from tests.support import read_csv_lines, write_input_table, to_sorted_rows, settings

NOTES_TABLE = schemas.TableSpec(
    "notes", {"note": "string", "number": "bigint", "amount": "double"}
)
PASSENGER_HEADER = (
    "survived,sex,age,n_siblings_spouses,parch,fare,{},deck,embark_town,alone\n"
)

edge_case_text = strategies.text(
    strategies.sampled_from(' \t\r\n",\\#\x00\ufeffa\U0001f33f')
)
note_rows = strategies.tuples(
    strategies.none() | edge_case_text,
    strategies.integers(-(2**63), 2**63 - 1),
    strategies.none() | strategies.floats(allow_nan=False, allow_infinity=False),
)


@hypothesis.settings(max_examples=5, deadline=None, database=None, derandomize=True)
@hypothesis.given(rows=strategies.lists(note_rows, min_size=60, max_size=80))
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    csv_dir = str(tmp_path_factory.mktemp("csv") / "notes")
    source_df = create_literal_table(spark, rows, NOTES_TABLE.ddl)
    write_csv(source_df, csv_dir)
    lossless_format = CsvFormat(multi_line=True, line_end="\n")
    assert to_sorted_rows(
        read_csv(spark, csv_dir, NOTES_TABLE, lossless_format)
    ) == to_sorted_rows(source_df)


def test_csv_reader_matches_columns_by_header_and_parses_float_formatted_ids(
    spark, tmp_path
):
    header = "\ufeffChurn,Customer ID,Invoice,ValueM,InvoiceDate,Unused"
    text = header + "\r\n1,17850.0,7,0.5,12,x\r\n0,,8,,1,y\r\n"
    (tmp_path / "labelled_invoices.csv").write_text(text, newline="")
    df = read_table(spark, str(tmp_path), schemas.LABELLED_INVOICES)
    assert df.dtypes == list(schemas.LABELLED_INVOICES.columns.items())
    assert to_sorted_rows(df) == [(7, 0.5, 12, 17850, 1), (8, None, 1, None, 0)]


def test_csv_rows_without_ids_are_numbered_in_read_order(spark, tmp_path):
    def make_passenger_csv(class_header, ages):
        rows = [f"1,male,{age},0,0,7,Third,A,B,y\n" for age in ages]
        return PASSENGER_HEADER.format(class_header) + "".join(rows)

    (tmp_path / "a.csv").write_text(make_passenger_csv("class", [1, 2, 3]))
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(make_passenger_csv("Class", [4, 5]).encode())
    )
    df = read_table(
        spark, {"passengers_train": str(tmp_path)}, schemas.PASSENGERS_TRAIN
    )
    expected = [(number, float(number), "Third") for number in range(1, 6)]
    assert to_sorted_rows(df.select("passenger_id", "age", "ticket_class")) == expected
    assert to_sorted_rows(df.where("age > 3").select("passenger_id")) == [(4,), (5,)]


@pytest.mark.parametrize(("note", "is_split"), [("a, b", True), ("a\nb", False)])
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, note, is_split
):
    records = [f'"{note}",{number},1\n' for number in range(300)]
    (tmp_path / "notes.csv").write_text("note,number,amount\n" + "".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        inputs = CsvInputs(str(tmp_path), CsvFormat(multi_line=not is_split))
        df = read_table(spark, inputs, NOTES_TABLE)
        actual = df.selectExpr("note", "spark_partition_id() AS task").toPandas()
    assert (
        actual.note.tolist() == [note] * 300 and (actual.task.nunique() > 1) == is_split
    )


def test_read_fails_on_embedded_newline_without_multiline_option(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('note,number,amount\n"a\nb",1,1\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), NOTES_TABLE).collect()


def test_read_table_uses_configured_encoding(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        "note,number,amount\n£20 CAFÉ,1,1\n", encoding="latin-1"
    )
    df = read_table(
        spark, CsvInputs(str(tmp_path), CsvFormat("ISO-8859-1")), NOTES_TABLE
    )
    assert to_sorted_rows(df) == [("£20 CAFÉ", 1, 1.0)]


def test_raw_records_are_numbered_across_splits_and_files(spark, tmp_path):
    files = {"a.csv": [f"a{n}" for n in range(500)], "b.csv": ["header", "", "b2"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        records = sorted(read_records(spark, str(tmp_path)).collect())
    assert [record.record_id for record in records] == list(range(1, 504))
    assert [(r.file_name[-5:], r.record_no, r.raw_line) for r in records] == [
        (name, record_no, line)
        for name, lines in files.items()
        for record_no, line in enumerate(lines)
    ]


def test_read_fails_on_missing_column_or_table(spark, tmp_path):
    (tmp_path / "wide_train.csv").write_text("id,target,0,2\n1,0.0,0.5,0.5\n")
    num_features = count_features(spark, str(tmp_path), schemas.WIDE_TRAIN)
    with pytest.raises(ValueError, match="f1"):
        read_table(
            spark,
            str(tmp_path),
            schemas.with_features(schemas.WIDE_TRAIN, num_features),
        )
    inputs = write_input_table(
        tmp_path, schemas.TableSpec("notes", {"note": "string"}), [("a",)]
    )
    with pytest.raises(ValueError, match="amount"):
        read_table(spark, inputs, NOTES_TABLE)
    with pytest.raises(FileNotFoundError):
        read_table(spark, inputs, schemas.RETAIL_LINES)


@pytest.mark.parametrize(
    "second_file", ["note,amount,number\na,1,1\n", "note,number,amount\na,1,x\n"]
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_text("note,number,amount\na longer note,1,1\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), NOTES_TABLE).collect()


def test_rerun_overwrites_outputs_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    output = JobOutput(spark, str(tmp_path), "job")
    output.csv("numbers", spark.range(9))
    output.csv("numbers", spark.range(1))
    output.report("figures", spark.range(2))
    assert read_csv_lines(tmp_path / "numbers") == ("id", ["0"])
    assert read_csv_lines(tmp_path / "reports" / "figures") == ("id", ["0", "1"])
    with pytest.raises(FileExistsError):
        output.table("keep.txt", spark.range(1))
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )


def test_temporary_folder_cleanup_preserves_other_outputs(spark):
    output_df = JobOutput(spark, None, "job").table("numbers", spark.range(3))
    with temporary_folder(spark) as temp_dir:
        spark.range(1).write.parquet(f"{temp_dir}/numbers")
    assert not exists(spark, temp_dir) and output_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    schema = "k int, v int"
    table, expected = (
        KeyedTable(spark, str(tmp_path), schema, ["k"], "v = 0", snapshot_every=3),
        {},
    )
    for version in range(6):
        changes = {version: 7, version // 2: None, 100: version % 2}
        expected_before = {key: value for key, value in expected.items() if value != 0}
        table.upsert(create_literal_table(spark, changes.items(), schema))
        expected |= changes
        assert dict(table.read(before=version).collect()) == expected_before
    assert dict(table.read().collect()) == expected
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["3"]


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, v int", ["k"])
    table.upsert(create_literal_table(spark, [(1, 1)], table.schema))
    write_input_table(
        tmp_path / "changes" / "1",
        schemas.TableSpec("part-0", {"k": "int", "v": "int"}),
        [(9, 9)],
    )
    assert to_sorted_rows(table.read()) == [(1, 1)]
    table.upsert(create_literal_table(spark, [(1, 2), (2, 2)], table.schema))
    assert table.versions() == [0, 1]
    assert to_sorted_rows(table.read()) == [(1, 2), (2, 2)]
