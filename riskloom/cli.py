"""Command-line interface to list jobs, run a single job, or run the staged training pipeline."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.classifiers import (
    CANDIDATE_CLASSIFIERS,
    CLASSIFIERS,
    Classifier,
    apply_settings,
)
from riskloom.plans import (
    decisions,
    distributions,
    evaluation,
    exploration,
    history,
    ingestion,
    monitoring,
    preprocessing,
    profiles,
    quality,
    segments,
    stages,
    training,
)
from riskloom.session import build_session
from riskloom.sources import files
from riskloom.sources.formats import write_parquet
from riskloom.streaming import jobs as streams

_JOB_MODULES = (
    stages,
    ingestion,
    quality,
    history,
    profiles,
    distributions,
    segments,
    exploration,
    preprocessing,
    training,
    evaluation,
    decisions,
    monitoring,
    streams,
)


def _has_job_signature(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose only required parameters are ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _has_job_signature(func)
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", dest="data_dir", required=True, help="the folder of raw tables"
    )
    common.add_argument("--master", help="the Spark master, if spark-submit names none")

    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    stages_parser = subparsers.add_parser(
        "stages",
        parents=[common],
        help="Take the raw tables to a saved model, restartably.",
    )
    stages_parser.add_argument(
        "--out",
        dest="out_dir",
        required=True,
        help="the folder for the stages' outputs",
    )
    stages_parser.add_argument(
        "--only",
        choices=stages.STAGES,
        help="run just this stage, even if it is finished",
    )
    _add_model_options(stages_parser, CANDIDATE_CLASSIFIERS)
    stages_parser.set_defaults(action=_run_stages)

    for name, job in find_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        job_parser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        parameters = inspect.signature(job).parameters
        if "out_dir" in parameters:
            job_parser.add_argument(
                "--out",
                dest="out_dir",
                required=True,
                help="the folder for the job's tables",
            )
        if "model_dir" in parameters:
            job_parser.add_argument(
                "--model-dir",
                help="the saved model to score with; by default OUT_DIR/best_model",
            )
        if "model" in parameters:
            job_parser.add_argument(
                "--model", choices=CLASSIFIERS, default=parameters["model"].default
            )
        if "classifiers" in parameters:
            _add_model_options(job_parser, parameters["classifiers"].default)
        if "zero_filled" in parameters:
            job_parser.add_argument(
                "--zero-filled",
                nargs="+",
                default=(),
                help="the numbers whose gaps count as 0",
            )
        job_parser.add_argument(
            "--save",
            metavar="DIR",
            help=f"write the result to DIR/{name} instead of showing it",
        )
        job_parser.set_defaults(action=_run_job, job=job)
    return parser


def _add_model_options(
    parser: argparse.ArgumentParser, defaults: Sequence[Classifier]
) -> None:
    default_names = [classifier.name for classifier in defaults]
    parser.add_argument(
        "--models",
        nargs="+",
        choices=CLASSIFIERS,
        default=default_names,
        help="which to compare",
    )
    parser.add_argument(
        "--model-settings",
        metavar="FILE",
        help="settings by model as JSON, as tuning writes them",
    )


def _build_classifiers(
    spark: SparkSession, arguments: argparse.Namespace
) -> list[Classifier]:
    settings = (
        files.read_metadata(spark, arguments.model_settings)
        if arguments.model_settings
        else {}
    )
    if settings is None:
        raise FileNotFoundError(
            f"{arguments.model_settings} is absent or holds no JSON."
        )
    return apply_settings([CLASSIFIERS[name] for name in arguments.models], settings)


def _run_stages(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    pipeline = stages.StagedRun(
        spark,
        arguments.data_dir,
        arguments.out_dir,
        _build_classifiers(spark, arguments),
    )
    reports = (
        {arguments.only: pipeline.run(arguments.only)}
        if arguments.only
        else pipeline.resume()
    )
    print(json.dumps(reports, indent=2))


def _run_job(arguments: argparse.Namespace) -> None:
    job = arguments.job
    spark = build_session(arguments.master)
    job_kwargs = {
        name: value
        for name, value in vars(arguments).items()
        if name in inspect.signature(job).parameters
    }
    if "models" in arguments:
        job_kwargs["classifiers"] = _build_classifiers(spark, arguments)
    result = job(spark, **job_kwargs)
    if arguments.save:
        write_parquet(result, f"{arguments.save}/{job.__name__}")
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (FileNotFoundError, stages.StageInputError) as error:
        parser.exit(1, f"riskloom: {error}\n")
