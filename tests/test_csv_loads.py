"""Tests for CSV ingestion with different encodings and inferred schemas."""

import pandas as pd
import pytest

from tallyfold.operators.inference import sanitise_column_names
from tallyfold.plans.any_csv import csv_inferred_load
from tallyfold.plans.retail.ingest import retail_csv_ingest
from tallyfold.sources.csv_files import CsvFormat
from tallyfold.sources.tables import CsvInputs

# Synthetic data: ASCII, then byte sequences that are valid only in some encodings.
DESCRIPTIONS = [b"PLAIN", b"VOUCHER \xa320 CAF\xc9", b"\x805", b"\x81", b"CAF\xc3\x89"]


def write_csv_export(folder):
    lines = [
        b"header",
        *(b"1,A,%s,2,01/12/2010 08:26,2.5,7,UK" % text for text in DESCRIPTIONS),
    ]
    (folder / "retail_csv.csv").write_bytes(b"\r\n".join(lines))
    return lines


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1", "windows-1252", "ascii"])
def test_records_are_decoded_losslessly_or_quarantined(spark, tmp_path, encoding):
    lines = write_csv_export(tmp_path)
    inputs = CsvInputs(str(tmp_path), CsvFormat(encoding))
    records = sorted(retail_csv_ingest(spark, inputs, str(tmp_path)).collect())
    texts = [description.decode(encoding, "replace") for description in DESCRIPTIONS]
    assert [(record.status, record.description) for record in records] == [
        ("bad_encoding", None) if "\ufffd" in text else ("ok", text) for text in texts
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "records")).where(
        "outcome = 'quarantined'"
    )
    assert all(
        record.raw_bytes == lines[record.record_no]
        for record in quarantine_df.collect()
    )


@pytest.mark.parametrize("encoding", ["UTF-16", "shift_jis"])
def test_rejects_encodings_that_cannot_be_read_by_line(spark, tmp_path, encoding):
    write_csv_export(tmp_path)
    with pytest.raises(ValueError, match=encoding):
        retail_csv_ingest(spark, CsvInputs(str(tmp_path), CsvFormat(encoding)))


def test_infers_schemas_for_files_with_different_headers(spark, tmp_path):
    files = {
        "a.csv": '\ufeff"id",Unit Price,,ID\n1,2,"x,y",\n2,2.5,"",\n3,4\n4,"5,6,7\n',
        "b.csv": "id,Unit Price,,ID\n9,0.5,z,\n",
        "c.csv": "only\n7\n\n",
        "d.csv": 'bro"ken,header\n1,2\n',
    }
    (tmp_path / "mixed").mkdir()
    for name, text in files.items():
        (tmp_path / "mixed" / name).write_text(text)
    fields_df = csv_inferred_load(
        spark, str(tmp_path), str(tmp_path), sources=["mixed"]
    )
    assert fields_df.count() == 3 * 4 + 2

    tables = [spark.read.parquet(str(path)) for path in (tmp_path / "tables").iterdir()]
    tables = [table.drop("_source", "_file_name", "_record_id") for table in tables]
    assert {tuple(table.dtypes): set(table.collect()) for table in tables} == {
        (
            ("id", "bigint"),
            ("Unit Price", "double"),
            ("column_3", "string"),
            ("ID_4", "string"),
        ): {
            (1, 2.0, "x,y", None),
            (2, 2.5, None, None),
            (9, 0.5, "z", None),
        },
        (("only", "bigint"),): {(7,), (None,)},
    }
    quarantine_pdf = pd.read_parquet(tmp_path / "records" / "outcome=quarantined")
    assert dict(zip(quarantine_pdf.raw_line, quarantine_pdf.status, strict=True)) == {
        "3,4": "wrong_field_count",
        '4,"5,6,7': "malformed",
        'bro"ken,header': "bad_header",
        "1,2": "bad_header",
    }


def test_sanitised_column_names_are_unique():
    assert sanitise_column_names(["a_3", "A", "a", None, "b"], ["B"]) == [
        *("a_3", "A", "a_3_3", "column_4", "b_5")
    ]
