"""Run any job from the command line. Options are generated from the job's parameters."""

import argparse
import dataclasses
import inspect
import logging
import types
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from reelrank.plans import (
    bias,
    evaluation,
    experiments,
    loading,
    maintenance,
    matrix,
    models,
    preparation,
    quality,
    recommendations,
    similarity,
    tags,
)
from reelrank.session import build_session
from reelrank.storage.scratch import scratch_scope
from reelrank.streaming import ingestion, monitoring, serving

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    quality,
    preparation,
    matrix,
    similarity,
    bias,
    evaluation,
    experiments,
    models,
    recommendations,
    tags,
    maintenance,
    ingestion,
    monitoring,
    serving,
)


def discover_jobs(modules: Sequence[types.ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        common_group = subparser.add_argument_group("options of every job")
        common_group.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        common_group.add_argument(
            "--save-to", help="new Parquet folder for the returned table"
        )
        common_group.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def get_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Build a job's keyword arguments from the parsed command-line ``args``."""
    job_kwargs = {}
    for parameter in _get_job_parameters(job):
        annotation = parameter.annotation
        if dataclasses.is_dataclass(annotation):
            value = annotation(
                **{
                    f.name: getattr(args, f.name)
                    for f in dataclasses.fields(annotation)
                }
            )
        else:
            value = getattr(args, parameter.name)
        job_kwargs[parameter.name] = (
            dict(value) if get_origin(annotation) is Mapping else value
        )
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then clean up its intermediate tables."""
    args = build_parser(modules).parse_args(argv)
    job = discover_jobs(modules)[args.job]
    job_kwargs = get_job_kwargs(job, args)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_scope(spark):
        result = job(spark, **job_kwargs)
        if args.save_to:
            result.write.parquet(args.save_to)
            result = spark.read.schema(result.schema).parquet(args.save_to)
        if args.show:
            result.show(args.show, truncate=60)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if default is inspect.Parameter.empty:
        option_kwargs = {"required": True}
    else:
        option_kwargs = {"default": default, "help": f"default: {default}"}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        **option_kwargs,
        **_argparse_type_kwargs(annotation),
    )


def _argparse_type_kwargs(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is types.UnionType:
        return _argparse_type_kwargs(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    if origin is Mapping:

        def parse_key_value(text: str) -> tuple:
            key, value = text.split(":")
            return type_args[0](key), type_args[1](value)

        return {"type": parse_key_value, "nargs": "+", "metavar": "KEY:VALUE"}
    return (
        {"action": argparse.BooleanOptionalAction}
        if annotation is bool
        else {"type": annotation}
    )
