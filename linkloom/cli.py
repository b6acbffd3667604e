"""Command-line interface with one subcommand per job in `linkloom.plans` and one option per job parameter."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from linkloom import plans
from linkloom.errors import InputError, StepError
from linkloom.rules.catalog import (
    DEFAULT_RULES,
    FUZZY_RULES,
    REFINED_RULES,
    SEARCH_FREE_RULES,
)
from linkloom.rules.storage import load_rules
from linkloom.session import build_session
from linkloom.sources.database import Database

PRESETS = {
    rules.name: rules
    for rules in (DEFAULT_RULES, FUZZY_RULES, REFINED_RULES, SEARCH_FREE_RULES)
}

# argparse settings keyed by type annotation. Parameters of other types keep their defaults.
OPTIONS = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "RuleSet": {"help": f"one of {', '.join(PRESETS)}, or a JSON file of rule weights"},
    "Database": {"help": "a JSON file of connection settings"},
}


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions whose first parameter is `spark` in `modules` (default: all of `linkloom.plans`)."""
    module_names = (
        info.name for info in pkgutil.iter_modules(plans.__path__, "linkloom.plans.")
    )
    return {
        name: function
        for module in modules or map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "linkloom",
        description=modules[0].__doc__ if modules else "Entity linking on Spark.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(*modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, input_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(input_param.name, help="where the input lies")
        for param in option_params:
            if param.annotation in OPTIONS:
                flag = "--" + param.name.replace("_", "-")
                required = param.default is param.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    **OPTIONS[param.annotation],
                )
        subparser.add_argument(
            "--result",
            help="write the job's result to this new Parquet folder instead of showing it",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments."""
    options = dict(vars(args))
    job = options.pop("job")
    result_path = options.pop("result")
    if "rules" in options:
        options["rules"] = PRESETS.get(options["rules"]) or load_rules(
            spark, options["rules"]
        )
    if "database" in options:
        options["database"] = Database.from_file(spark, options["database"])
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command line and run the job. User-fixable errors exit with a message instead of a traceback."""
    args = build_parser(*modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    try:
        run(build_session(), args)
    except (InputError, StepError) as error:
        raise SystemExit(f"linkloom: {error}") from error
