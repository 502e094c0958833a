"""Run any job or report from the command line: `python -m tillroll <job> <source> [options]`.

A job is a public function that takes `(spark, source, ...)` and returns a DataFrame. Its remaining parameters
become CLI options and its docstring becomes the help text, so new jobs do not need to be registered here.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

import tillroll
from tillroll.governance.masking import ANALYST, mask_pii
from tillroll.session import build_session
from tillroll.sources.landing import Patterns
from tillroll.streaming.batches import Pace

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("governance", "jobs", "members", "quality", "reports", "streaming")

# Argument parsers by parameter type. Parameters of unsupported types are available only to Python callers.
PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Patterns | None: json.loads,
}


def find_jobs() -> dict[str, Job]:
    packages = [import_module(f"tillroll.{name}") for name in JOB_PACKAGES]
    module_infos = [
        info
        for package in packages
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return find_jobs_in_modules(*(import_module(info.name) for info in module_infos))


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Job]:
    return dict(
        sorted(
            {job for module in modules for job in inspect.getmembers(module, _is_job)}
        )
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=tillroll.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in (jobs or find_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--role",
            default=ANALYST,
            help="who reads the result (default: %(default)s)",
        )
        subparser.add_argument(
            "--output",
            help="new Parquet folder for the whole result, instead of a preview",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    job = options["job"]
    available_args = {
        **options,
        "spark": build_session(),
        "pace": Pace(options.get("bytes_per_batch"), options.get("interval")),
    }
    result = job(
        **{
            name: available_args[name]
            for name in inspect.signature(job).parameters
            if name in available_args
        }
    )
    masked_result = mask_pii(result, options["role"])
    if options["output"]:
        masked_result.write.parquet(options["output"])
    else:
        masked_result.show(50, truncate=40)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    has_job_signature = list(inspect.signature(member).parameters)[:2] in (
        ["spark", "source"],
        ["spark", "landing"],
    )
    return has_job_signature and get_type_hints(member)["return"] is DataFrame


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = type_hints[name]
        option = f"--{name.replace('_', '-')}"
        if param_type is Pace:
            parser.add_argument(
                "--bytes-per-batch", type=int, help="how much a batch reads at most"
            )
            parser.add_argument(
                "--interval",
                help="keep running, with a batch this often, such as '1 minute'",
            )
        elif name == "run_time":
            parser.add_argument(
                option,
                type=PARSERS[param_type],
                default=datetime.now(),
                help="default: now",
            )
        elif param_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif param_type not in PARSERS or name == "role":
            continue
        elif parameter.default is parameter.empty:
            parser.add_argument(name, type=PARSERS[param_type])
        else:
            parser.add_argument(
                option,
                type=PARSERS[param_type],
                default=parameter.default,
                help="default: %(default)s",
            )
