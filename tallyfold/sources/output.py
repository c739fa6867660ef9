"""Job output directories and result writers."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.values import quoted
from tallyfold.small_tables import collect_at_most, create_literal_table
from tallyfold.sources.csv_files import write_csv
from tallyfold.sources.folders import child, exists, make_folder, new_scratch_path

MAX_REPORT_ROWS = 100_000
# Contains an empty marker for each subdirectory that a job has written and may safely overwrite.
RESULTS_MANIFEST = "_results"

log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet with a ``_SUCCESS`` marker and read it back.

    The returned DataFrame is backed by the written files, so it survives executor loss.
    """
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*map(quoted, df.columns)) if partition_by else written_df


class JobOutput:
    """A job's output directory. Each result is a subdirectory that is overwritten on rerun.

    Other contents are protected: the job fails rather than overwrite a path that is not a previous
    result. If ``folder`` is not given, a new directory under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str) -> None:
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, job_name)
        self._may_hold_other_files = bool(folder)
        log.debug("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        """Return the output path for a result, such as ``scores`` or ``reports/accuracy``."""
        if self._may_hold_other_files:
            self._claim(name.partition("/")[0])
        return child(self.folder, name)

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a result as Parquet and return a DataFrame backed by the written files."""
        return write_table(df, self.path(name), partition_by)

    def csv(
        self, name: str, df: DataFrame, headers: Mapping[str, str] | None = None
    ) -> str:
        """Write a result as CSV files with headers and return the output path."""
        path = self.path(name)
        write_csv(df, path, headers)
        return path

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Log a small metrics table, write it as one CSV file under ``reports`` and return it."""
        rows = collect_at_most(df, MAX_REPORT_ROWS, f"rows in the report {name}")
        for row in rows:
            log.info("%s: %s", name, row.asDict())
        report_df = create_literal_table(self.spark, rows, df.schema.toDDL())
        self.csv(f"reports/{name}", report_df.coalesce(1))
        return report_df

    def _claim(self, subdir: str) -> None:
        path = child(self.folder, subdir)
        marker_path = child(self.folder, RESULTS_MANIFEST, subdir)
        if exists(self.spark, path) and not exists(self.spark, marker_path):
            raise FileExistsError(
                f"{path} is not a result of an earlier run; use another folder"
            )
        make_folder(self.spark, marker_path)
