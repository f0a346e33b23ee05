"""Command-line interface for corpus jobs: ``python -m thresher.llm JOB DATA_DIR RESULT``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from thresher.llm import queries


def discover_corpus_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in :mod:`thresher.llm.queries` with the signature ``(spark, sf_dir)``, keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if list(inspect.signature(job).parameters) == ["spark", "sf_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_corpus_jobs()
    parser = argparse.ArgumentParser(
        prog="thresher.llm", description="Corpus preparation on Spark"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument("data_dir", help="the folder with the corpus's tables")
        subparser.add_argument(
            "result", help="where to save the job's rows as a new Parquet table"
        )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("thresher").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
