"""Each output CSV file is small enough to be read by a single task."""

from tallyfold.sources.csv_files import write_csv


def test_large_partition_is_written_as_multiple_files_with_headers(spark, tmp_path):
    write_csv(spark.range(450_000, numPartitions=1), str(tmp_path / "rows"))
    files = [
        path.read_text().split() for path in sorted((tmp_path / "rows").glob("*.csv"))
    ]
    assert all(lines[0] == "id" and len(lines) <= 200_001 for lines in files)
    assert [int(line) for lines in files for line in lines[1:]] == list(range(450_000))
