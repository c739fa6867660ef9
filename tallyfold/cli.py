"""Run any job from the command line. A job's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from tallyfold.catalog import Job, all_jobs
from tallyfold.functions.months import ChurnPeriods
from tallyfold.session import build_session
from tallyfold.sources.csv_files import PLAIN_CSV, CsvFormat
from tallyfold.sources.output import JobOutput
from tallyfold.sources.tables import CsvInputs

PREVIEW_ROWS = 20


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Return a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallyfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in (jobs or all_jobs()).items():
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job_fn)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, write its result to ``result`` in the output directory, and print a preview."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)

    name = options.pop("job")
    input_dir = options.pop("inputs")
    table_paths = options.pop("table")
    job_fn = jobs[name]
    spark = build_session(options.pop("master"))
    job_output = JobOutput(spark, options.pop("output"), name)
    if "output" in inspect.signature(job_fn).parameters:
        options["output"] = job_output.folder
    csv_format = CsvFormat(options.pop("encoding"), options.pop("multi_line"))
    result_df = job_fn(
        spark, CsvInputs(input_dir or dict(table_paths), csv_format), **options
    )
    job_output.table("result", result_df).show(PREVIEW_ROWS)
    print(f"Results are in {job_output.folder}")


def _add_options(parser: argparse.ArgumentParser, job_fn: Job) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--inputs", help="folder with the tables as NAME.parquet or NAME.csv"
    )
    input_group.add_argument(
        "--table",
        nargs=2,
        action="append",
        metavar=("NAME", "PATH"),
        help="path of one table",
    )
    parser.add_argument(
        "--output", help="result folder (default: under spark.checkpoint.dir)"
    )
    parser.add_argument(
        "--encoding", default=PLAIN_CSV.encoding, help="encoding of CSV input"
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="CSV records may span lines"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    for parameter in inspect.signature(job_fn).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help="default: %(default)s",
                **_infer_argument_kwargs(parameter.default),
            )


def _infer_argument_kwargs(default: Any) -> dict[str, Any]:
    """Infer an option's argparse ``type`` and ``nargs`` from its default value."""
    if isinstance(default, ChurnPeriods):
        return {"type": ChurnPeriods.parse}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "*"}
    return {"type": str if default is None else type(default)}
