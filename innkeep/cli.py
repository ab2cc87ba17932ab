"""Run a job or report from the command line: `python -m innkeep <job> <source> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from innkeep.catalog import discover_jobs
from innkeep.session import build_session


def _parse_rates(text: str) -> dict[str, Decimal]:
    """Parse exchange rates in the format `eur=1.1,gbp=1.3`."""
    pairs = (pair.split("=") for pair in text.split(","))
    try:
        return {currency: Decimal(rate) for currency, rate in pairs}
    except (ArithmeticError, ValueError):
        raise argparse.ArgumentTypeError(
            f"expected rates like eur=1.1,gbp=1.3: {text}"
        ) from None


# Option parsers, keyed by the type annotation of the job parameter.
_ARG_PARSERS = {
    "str": str,
    "Target": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "Mapping[str, Decimal]": _parse_rates,
}


def _add_job_parser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.set_defaults(job=job)
    job_parser.add_argument(
        "source", help="folder with the tables, or one that a job has written"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        required = parameter.default is inspect.Parameter.empty
        job_parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_ARG_PARSERS[parameter.annotation.removesuffix(" | None")],
            required=required or parameter.name == "target",
            default=parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )
    job_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    job_parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    job_parser.add_argument(
        "--explain", action="store_true", help="print the result's plan first"
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="innkeep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(discover_jobs().items()):
        _add_job_parser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job, output, show, explain = map(options.pop, ("job", "output", "show", "explain"))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("innkeep").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if explain:
        result_df.explain("formatted")
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(show, truncate=False)
