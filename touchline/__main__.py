"""Run a job from the command line: ``python -m touchline JOB --input DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame

from touchline.models.boosting import Boosting
from touchline.plans import (
    facts,
    features,
    form,
    ingest,
    modelling,
    quality,
    refresh,
    storage,
    streams,
)
from touchline.session import build_session

_JOB_MODULES = (
    refresh,
    ingest,
    facts,
    form,
    features,
    modelling,
    quality,
    storage,
    streams,
)
_BOOSTING_OPTIONS = ("trees", "max_depth", "learning_rate", "min_leaf_rows")


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose only required parameters are ``spark`` and ``data_dir``."""

    def get_required_params(function: Callable) -> list[str]:
        return [
            p.name
            for p in inspect.signature(function).parameters.values()
            if p.default is p.empty
        ]

    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and get_required_params(function) == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a CLI parser with one subcommand per job and options for its supported parameters."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder, in place of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter.name, parameter.default)
    return parser


def _add_options(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "output_dir":
        parser.add_argument(
            "--output",
            dest=name,
            required=True,
            help="base location of the stored outputs",
        )
    elif name == "seasons":
        parser.add_argument(
            flag, nargs="+", metavar="SEASON", help="work on these seasons only"
        )
    elif isinstance(default, Boosting):
        for option in _BOOSTING_OPTIONS:
            _add_options(parser, option, getattr(default, option))
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, int | float | str):
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[args.pop("job")]
    save_path = args.pop("save")
    if boosting_param := inspect.signature(job).parameters.get("boosting"):
        args["boosting"] = replace(
            boosting_param.default,
            **{name: args.pop(name) for name in _BOOSTING_OPTIONS},
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
