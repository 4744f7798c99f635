"""Command-line interface with one subcommand per job, exposing that job's options."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from wardlens import jobs
from wardlens.plans.releases.deidentify import Secret
from wardlens.session import build_session
from wardlens.sinks.folders import Folder
from wardlens.sources import SourceError
from wardlens.streaming.base import StreamJob, read_parquet_stream
from wardlens.streaming.deliveries import ChartValueTable
from wardlens.streaming.sepsis import SepsisCohortStream
from wardlens.streaming.ventilation import VentilationSessionsStream
from wardlens.streaming.vitals import (
    HourlyVitalsStream,
    LatestVitalsStream,
    ShockIndexStream,
    VitalSignsStream,
)

STREAMS = {
    "stream_latest_vitals": LatestVitalsStream,
    "stream_sepsis_cohort": SepsisCohortStream,
    "stream_shock_index": ShockIndexStream,
    "stream_ventilation_sessions": VentilationSessionsStream,
    "stream_vital_signs": VitalSignsStream,
    "stream_vitals_hourly": HourlyVitalsStream,
}

SOURCE_HELP = (
    "a folder of Parquet tables, or @FILE for a JSON file that describes another source"
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    handler = options.pop("run")
    try:
        handler(SparkSession.getActiveSession() or build_session(), **options)
    except SourceError as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Run a job on the clinical tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, doc_source: object, handler: Callable
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(doc_source)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(run=handler)
        return command

    for name in jobs.__all__:
        job = getattr(jobs, name)
        _add_job_options(add_command(name, job, partial(_run_job, job)), job)

    for name, stream in STREAMS.items():
        command = add_command(name, stream, partial(_run_stream, stream))
        command.add_argument("source", type=_parse_source, help=SOURCE_HELP)
        command.add_argument(
            "--inbox", required=True, help=f"where {stream.follows} files arrive"
        )
        command.add_argument(
            "--output", required=True, help="where the table and checkpoints lie"
        )
        command.add_argument(
            "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
        )

    command = add_command("chartevents_merge", ChartValueTable, _merge_batches)
    command.add_argument(
        "deliveries", nargs="+", help="Parquet folders, known by their location"
    )
    command.add_argument(
        "--output", required=True, help="where the table and quarantine lie"
    )
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    _, source_param, *params = inspect.signature(job).parameters.values()
    if source_param.annotation is str:
        command.add_argument(source_param.name, help="a folder of tables")
    else:
        command.add_argument(source_param.name, type=_parse_source, help=SOURCE_HELP)
    command.add_argument(
        "--save", metavar="FOLDER", help="write the rows to a new Parquet folder"
    )
    command.add_argument("--explain", action="store_true", help="print the plan first")
    for param in params:
        metavar, parse = _get_metavar_and_parser(param.annotation)
        required = param.default is param.empty
        command.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=parse,
            metavar=metavar,
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {param.default}",
        )


def _get_metavar_and_parser(annotation: object) -> tuple[str, Callable[[str], object]]:
    if annotation is timedelta:
        return "HOURS", lambda text: timedelta(hours=float(text))
    if annotation is Secret:
        return "FILE", lambda path: Path(path).read_text(encoding="utf-8").strip()
    if annotation is str or {str, type(None)} <= set(get_args(annotation)):
        return "TEXT", str
    return "JSON", json.loads


def _parse_source(text: str) -> str | dict:
    """Parse a path or an ``@FILE`` JSON config. The file keeps passwords off the command line."""
    return (
        json.loads(Path(text[1:]).read_text(encoding="utf-8"))
        if text.startswith("@")
        else text
    )


def _run_job(
    job: Callable, spark: SparkSession, save: str | None, explain: bool, **options
) -> None:
    result_df = job(spark, **options)
    if explain:
        result_df.explain("formatted")
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(truncate=60)


def _run_stream(
    stream: type[StreamJob],
    spark: SparkSession,
    source: str | dict,
    inbox: str,
    output: str,
    every: str | None,
) -> None:
    job = stream(spark, source, output)
    input_df = read_parquet_stream(spark, stream.follows, inbox)
    if every:
        job.start(input_df, processingTime=every).awaitTermination()
    else:
        job.catch_up(input_df)


def _merge_batches(spark: SparkSession, deliveries: Sequence[str], output: str) -> None:
    table = ChartValueTable(Folder(spark, output))
    for batch_path in deliveries:
        table.merge(Folder(spark, batch_path).uri, spark.read.parquet(batch_path))
