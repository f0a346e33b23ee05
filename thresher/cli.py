"""CLI: ``thresher select SETTINGS`` runs feature selection and ``thresher run JOB DATA_DIR`` runs a built-in job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from thresher.plans.delivery import deliver_reduced_model
from thresher.plans.job import read_settings, run_settings_file
from thresher.queries import (
    history,
    inputs,
    models,
    preparation,
    profiles,
    rankings,
    scores,
    screens,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules in :mod:`thresher.queries`, keyed by name."""
    return {
        name: job
        for module in (
            inputs,
            preparation,
            profiles,
            screens,
            rankings,
            models,
            scores,
            history,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("thresher").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("thresher").getOrCreate()
    if args.command == "select":
        summary_cols = [
            "workflow",
            "step",
            "number_vars_used",
            "auc_train",
            "auc_valid",
            "stop_reason",
            "selected",
        ]
        run_settings_file(spark, args.settings).select(*summary_cols).show(1000)
        return
    if args.command == "deliver":
        deliver_reduced_model(spark, read_settings(spark, args.settings)).drop(
            "vars_used", "variables"
        ).show(1000)
        return

    job = jobs[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        parser.error(
            f"{args.job} writes no files of its own; use --result to save its rows"
        )
    result = job(
        spark, args.data_dir, **({"output": args.output} if args.output else {})
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(50)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thresher", description="Feature selection on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")
    for name, help_text in [
        ("select", "run a selection"),
        ("deliver", "select, then refit and save the reduced model"),
    ]:
        subparsers.add_parser(name, help=help_text).add_argument(
            "settings", help="a TOML settings file"
        )
    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("data_dir", help="the folder with the project's tables")
    run_parser.add_argument(
        "--output",
        help="the folder for the logs, rankings or tables that the job writes",
    )
    run_parser.add_argument(
        "--result",
        help="save the job's rows as a new Parquet table instead of showing the first ones",
    )
    return parser
