"""Command-line interface: ``python -m loanshelf JOB DATA_DIR [options]``. Options come from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from functools import partial
from threading import Event
from typing import get_args, get_origin

from loanshelf.plans.registry import Jobs, all_jobs
from loanshelf.session import build_session
from loanshelf.streaming.service import run_polling_loop


def _parse_datetime(text: str) -> datetime | None:
    return None if text == "now" else datetime.fromisoformat(text)


def _parse_date(text: str) -> date | None:
    return None if text == "today" else date.fromisoformat(text)


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not an amount: {text!r}") from None


_ARG_PARSERS: dict[object, Callable[[str], object]] = {
    datetime | None: _parse_datetime,
    date | None: _parse_date,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Decimal: _parse_amount,
    int | None: int,
    float | None: float,
    str | None: str,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    # Always require --root; otherwise a job would write its changes to a location that nothing reads.
    if parameter.default is inspect.Parameter.empty or parameter.name == "root":
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif get_origin(annotation) is list:
        parser.add_argument(flag, nargs="+", type=get_args(annotation)[0], **kwargs)
    else:
        parser.add_argument(
            flag, type=_ARG_PARSERS.get(annotation, annotation), **kwargs
        )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanshelf", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job, every=None)
        subparser.add_argument(
            "data_dir", help="an input folder, or the root of a saved database"
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            _add_option(subparser, parameter)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--output", help="a new folder to write the result to as Parquet"
        )
        output_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        if name.startswith("stream_"):
            output_group.add_argument(
                "--every",
                type=float,
                metavar="SECONDS",
                help="keep running, with this pause",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, num_rows, poll_interval = (
        options.pop(name) for name in ("job", "output", "show", "every")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loanshelf").setLevel(logging.INFO)

    run_job = partial(job, build_session(), options.pop("data_dir"), **options)
    if poll_interval is not None:
        stop_event = Event()
        signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
        run_polling_loop(run_job, stop_event, poll_interval)
    elif output_path:
        run_job().write.parquet(output_path)
    else:
        run_job().show(num_rows)
