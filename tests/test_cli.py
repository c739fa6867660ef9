"""The CLI exposes every job and its parameters."""

import pandas as pd
import pytest

from tallyfold.catalog import all_jobs
from tallyfold.cli import build_parser, main
from tests.support import read_csv_lines


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_passes_options_and_output_dir_to_job(awkward_data, tmp_path, capsys):
    periods = "2009-12:2010-12,2011-12:2012-01"
    path_args = ["--inputs", awkward_data, "--output", str(tmp_path)]
    main(["customer_churn", *path_args, "--periods", periods])
    assert len(pd.read_parquet(tmp_path / "result")) == 4
    assert read_csv_lines(tmp_path / "reports" / "churn_counts")[1] == ["4,2,2"]
    assert "in_second" in capsys.readouterr().out


def test_accepts_per_table_input_paths(awkward_data, tmp_path):
    table_args = ["--table", "retail_lines", f"{awkward_data}/retail_lines.parquet"]
    options = ["--output", str(tmp_path), "--stop-words", "jug", "of"]
    main(["personas_without_stop_words", *table_args, *options])
    assert {"JUG", "of", "w0"} & set(pd.read_parquet(tmp_path / "result").word) == {
        "w0"
    }
