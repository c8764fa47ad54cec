"""Command-line interface: `benefold JOB DATA_DIR [options]`.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

import benefold
from benefold.plans.reports.roster import ExpectedHeadcounts
from benefold.session import build_session
from benefold.sources.inputs import InputOptions
from benefold.sources.outputs import Outputs

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("benefold.jobs", "benefold.plans", "benefold.streaming")
_INPUT_OPTIONS = inspect.signature(InputOptions).parameters


def _headcount(text: str) -> tuple[str, int]:
    ein, headcount = text.rsplit("=", 1)
    return ein, int(headcount)


# argparse settings by type annotation. Parameters of other types can only be set from Python.
_OPTIONS = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    Sequence[str]: {"nargs": "+", "metavar": "TEXT"},
    float: {"type": float, "metavar": "X"},
    str: {"metavar": "TEXT"},
    str | None: {"metavar": "PATH"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    ExpectedHeadcounts
    | None: {"type": _headcount, "action": "append", "metavar": "EIN=COUNT"},
}


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        not func.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def find_jobs() -> dict[str, Job]:
    """Scan the job packages for public `(spark, data_dir, ...) -> DataFrame` functions."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {name: func for name, func in functions if _is_job(func)}
    return dict(sorted(jobs.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="benefold", description=benefold.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument(
            "--conf", action="append", default=[], metavar="SPARK_SETTING=VALUE"
        )
        command.add_argument(
            "--save", metavar="PATH", help="publish the result in this folder"
        )
        parameters = dict(inspect.signature(job).parameters)
        if "options" in parameters:
            parameters |= _INPUT_OPTIONS
        for parameter in list(parameters.values())[2:]:
            if parameter.annotation in _OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag, default=parameter.default, **_OPTIONS[parameter.annotation]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show or save its result, and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    job, master, save_dir = (args.pop(name) for name in ("job", "master", "save"))
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    if "options" in inspect.signature(job).parameters:
        args["options"] = InputOptions(
            **{name: args.pop(name) for name in _INPUT_OPTIONS}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("benefold").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master, spark_conf)
    try:
        result_df = job(spark, **args)
        if save_dir:
            Outputs(spark, save_dir).parquet(job.__name__, result_df)
        else:
            result_df.show(truncate=80)
    except Exception:
        logger.exception("%s failed", job.__name__)
        return 1
    return 0
