"""Command-line interface: ``rolescout JOB DATA_DIR OUTPUT_DIR``, with one subcommand per job."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from rolescout.cluster import SHARED_FOLDER_SETTING, session_builder
from rolescout.errors import InvalidInputError, MissingInputError, TooLargeError
from rolescout.plans import (
    analysis,
    explanation,
    exploration,
    features,
    ingestion,
    preparation,
    quality,
    ranking,
    scoring,
    training,
)
from rolescout.sources.results import ResultStore
from rolescout.streaming import jobs as streams

_MODULES = (
    analysis,
    ingestion,
    quality,
    exploration,
    features,
    preparation,
    training,
    scoring,
    explanation,
    ranking,
    streams,
)

type Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {job.__name__: job for module in _MODULES for job in module.JOBS}

# These jobs write only models or auxiliary reports to their output directory; the caller must persist the result.
_STORE_ONLY_EXTRAS = (
    quality.table_profile,
    ingestion.read_zipped_events,
    training.fit_logistic,
    training.fit_sparse_logistic,
    training.fit_forest,
    training.fit_boosted,
    training.fit_perceptron,
    training.key_factors_by_role,
)

# Job parameters exposed as CLI options, mapped to (argument type, help text).
_OPTIONS = {
    "model_dir": (
        str,
        "folder with the <family>_models tables, if they are not in the data folder",
    ),
    "delivery_dir": (
        str,
        "folder with the new deliveries, if they are not in the data folder",
    ),
    "family": (
        str,
        "the family of the models to use, or best for each role's best stored model",
    ),
    "row_ids": (json.loads, "the rows to explain, as JSON: [17, 42]"),
    "candidates": (
        json.loads,
        'candidate numbers to search, as JSON: [0, 1], or {"boosted": [0, 1]} for all families',
    ),
    "choose_by": (
        str,
        "f1 to choose the family on the test rows, cv_f1 to choose it on the folds",
    ),
    "sample_size": (int, "rows to explain per role; by default all are"),
    "min_games": (int, "games that a player needs to be ranked"),
    "score": (str, "numeric column to rank by"),
    "role": (str, "the role to look at"),
    "size": (int, "rows to draw per role"),
    "seed": (int, "seed of the pseudo-random choice"),
    "c": (float, "inverse strength of the penalty"),
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rolescout", description="Player performance analysis on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input")
        subparser.add_argument("output_dir", help="folder for the result tables")
        subparser.add_argument(
            "--shared-dir",
            help=f"folder for intermediate data; sets {SHARED_FOLDER_SETTING}",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                arg_type, help_text = _OPTIONS[parameter.name]
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, type=arg_type, default=parameter.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one job, write its result to the output directory and print the first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    builder = session_builder()
    if args["shared_dir"]:
        builder = builder.config(SHARED_FOLDER_SETTING, args["shared_dir"])
    spark = builder.getOrCreate()

    parameters = inspect.signature(job).parameters
    try:
        result = job(
            spark, **{name: value for name, value in args.items() if name in parameters}
        )
    except (MissingInputError, InvalidInputError, TooLargeError) as error:
        print(f"rolescout: {error}", file=sys.stderr)
        return 2
    if "output_dir" not in parameters or job in _STORE_ONLY_EXTRAS:
        result = ResultStore(spark, args["output_dir"]).write(args["job"], result)
    result.show(truncate=40)
    return 0
