"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marketpanel import InputError, Locations, Period, Screen, Store, StoreError
from marketpanel.plans.analytics import jobs as analytics
from marketpanel.plans.audit import jobs as audit
from marketpanel.plans.audit import steps as audit_steps
from marketpanel.plans.ingest import jobs as ingest
from marketpanel.plans.ingest import steps as ingest_steps
from marketpanel.plans.models import jobs as models
from marketpanel.plans.panel import jobs as panel
from marketpanel.plans.panel import steps as panel_steps
from marketpanel.plans.portfolio import jobs as portfolio
from marketpanel.plans.universe import jobs as universe
from marketpanel.plans.universe import steps as universe_steps
from marketpanel.session import build_session
from marketpanel.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (ingest, panel, audit, universe, analytics, portfolio, models, streams)
_STEP_MODULES = (ingest_steps, panel_steps, audit_steps, universe_steps)

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Job parameters that map directly to a CLI option of the same name.
_OPTIONS: dict[str, dict[str, Any]] = {
    "arrivals": {
        "help": "folder in which new Parquet files arrive; default: backfill from --data"
    },
    "baseline": {
        **_DATE_OPTION,
        "help": "day of the load to compare with, if the store has no panel",
    },
    "benchmark": {"help": "ticker of the benchmark fund"},
    "csv_folder": {"help": "folder of the panel's CSV copy"},
    "cutoffs": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "UTC days on which a new delivery begins",
    },
    "delivery": {"help": "name under which the delivery is recorded"},
    "ends": {**_DATE_OPTION, "nargs": "+", "help": "end date of each run"},
    "first_month": {
        **_DATE_OPTION,
        "help": "first month to forecast from; training uses those before",
    },
    "months": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "months to reselect; default: all",
    },
    "replace": {"action": "store_true", "help": "replace an existing clean table"},
    "restart": {
        "action": "store_true",
        "help": "start over instead of resuming a stopped run",
    },
    "risk_aversion": {
        "type": float,
        "help": "how much variance counts against forecast return",
    },
    "since": {**_DATE_OPTION, "help": "first exchange day that counts"},
    "table": {"help": "name of the table to import into"},
    "years": {"type": int, "nargs": "+", "help": "years to test on"},
}


def available_jobs() -> dict[str, Job]:
    """Return all public jobs and steps, keyed by name."""
    return {
        name: job
        for module in (*_JOB_MODULES, *_STEP_MODULES)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, write its result or show its first rows, and return the exit code."""
    jobs = available_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketpanel").setLevel(logging.INFO)
    spark = build_session(options.get("master"))
    job = jobs[options["job"]]
    try:
        result_df = job(spark, **_build_job_arguments(job, spark, options))
    except (InputError, StoreError, ValueError) as error:
        print(f"{options['job']}: {error}", file=sys.stderr)
        return 1
    if "output" in options:
        result_df.write.parquet(options["output"])
    else:
        result_df.show(truncate=False)
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketpanel")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    add = subparser.add_argument
    required = parameter.default is parameter.empty
    match parameter.name:
        case "data":
            add(
                "--data",
                required=True,
                help="folder that holds <input>.parquet for each input",
            )
            for source in fields(Locations):
                add(
                    _to_flag(source.name),
                    metavar="PATH",
                    help="another location for this input",
                )
            add(
                "--standard-rules",
                action="store_true",
                help="use built-in overrides and quotas",
            )
        case "store":
            add(
                "--store",
                required=required,
                help="folder of stored tables; default: scratch",
            )
            add("--database", help="name of the store's database in the catalog")
        case "period":
            add("--start", **_DATE_OPTION, help=f"first day; default: {Period.start}")
            add("--end", **_DATE_OPTION, help="day after the last; default: today")
        case "screen":
            for name, default in vars(parameter.default).items():
                add(_to_flag(name), type=int, metavar="N", help=f"default: {default}")
        case name:
            add(_to_flag(name), required=required, **_OPTIONS[name])


def _build_job_arguments(
    job: Job, spark: SparkSession, options: dict[str, Any]
) -> dict[str, Any]:
    def get_overrides(config_class: type) -> dict[str, Any]:
        return {
            f.name: options[f.name] for f in fields(config_class) if f.name in options
        }

    arguments = {}
    for parameter in _get_job_parameters(job):
        match parameter.name:
            case "data":
                locations = Locations.under(options["data"])
                if "standard_rules" in options:
                    locations = replace(
                        locations, sector_overrides=None, sector_quotas=None
                    )
                arguments["data"] = replace(locations, **get_overrides(Locations))
            case "store" if "store" in options:
                arguments["store"] = Store(
                    spark, options["store"], options.get("database")
                )
            case "period":
                arguments["period"] = Period(**get_overrides(Period))
            case "screen":
                arguments["screen"] = replace(
                    parameter.default, **get_overrides(Screen)
                )
            case name if name in options:
                arguments[name] = options[name]
    return arguments


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
