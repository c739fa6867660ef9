"""Tests that streaming word counts handle a large backlog by adding tasks, keeping task size bounded."""

from tallyfold.sources import schemas
from tallyfold.streaming import retail, sql
from tests.support import assert_matches_sql, write_rows


def test_task_count_scales_with_backlog_and_state_survives_restart(
    spark, tmp_path, monkeypatch
):
    count_words = retail.running_word_counts
    task_counts = []
    state_partition_counts = []
    monkeypatch.setattr(
        retail,
        "running_word_counts",
        lambda *args: task_counts.append(args[4]) or count_words(*args),
    )
    monkeypatch.setattr(retail, "WORD_TASK_BYTES", 4000)
    monkeypatch.setattr(retail, "WORD_STATE_BYTES", 6000)
    for start in (0, 200):
        lines = [
            (
                n,
                "1",
                "A",
                f"w{n % 7} w{n % 11}",
                1,
                "01/12/2009 07:02",
                1.0,
                n % 13,
                "Veldoria",
            )
            for n in range(start, start + 200)
        ]
        path = tmp_path / "retail_lines.parquet" / f"{start}.parquet"
        write_rows(path, schemas.RETAIL_LINES, lines)
        result_df = retail.stream_favourite_words(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_matches_sql(result_df, sql.FAVOURITE_WORDS, tmp_path)
        state_partition_counts.append(
            len(list((tmp_path / "out/checkpoint/state/0").glob("[0-9]*")))
        )
    assert (
        4 < task_counts[0] < task_counts[1]
        and 4 < state_partition_counts[0] == state_partition_counts[1]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
