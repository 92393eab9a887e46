"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from catchwork import catalog
from catchwork.session import build_session
from catchwork.sinks.tables import OutputFolder
from catchwork.storage import delete_scratch_on_exit

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Sequence[str] | None: {"nargs": "+"},
}
_SNAPSHOT_HELP = "a Parquet table, or exported JSON or JSON Lines files"
_INBOX_HELP = "the folder in which Parquet files arrive"
_OPTION_HELP = {
    "output": "the folder to write to",
    "run_at": "the run's time, which names reports and dates derived passwords",
    "data_dir": "a folder that holds the input tables as <name>.parquet",
    "registrations": "a Parquet table; the two plans also take a CSV export, or a folder for its newest one",
    "exports": "the folder above the teams' drop folders",
    "report": "the folder of a facility or worker report",
    "labels": "the lists to write, as the report's index labels them (default: all)",
    "districts": "district names without '-DHO' (default: all)",
    "concepts": "the stored dictionary, a Parquet table",
    "concept_files": "a CSV file, a folder of them, or a Parquet table of their lines",
    "responses": "the delivery log, a Parquet table",
    "batch": "the output folder of a provisioning run",
    "batch_ids": "the batches of a shared log to report, as their outboxes name them (default: all)",
    "envelope": "the key under which JSON files list their entries",
    "scorer": "'edit', or 'blocks', which is kinder to swapped letters (default: %(default)s)",
    "source_label": "what location descriptions call the tree's own system (default: %(default)s)",
    "least_score": "the least score at which a reject still names its best match, 80 at most (default: %(default)s)",
    "requests": "a Parquet table of requests with their batches, such as a job's outbox",
    "strict": "fail instead of setting bad input aside",
    "derive_passwords": "give accounts a first password that can be worked out from the name",
    "with_passwords": "keep passwords in the ledger or its hand-out",
    "catchment_lists": "the output folder of catchment-list, a CSV file or a folder of them",
    **dict.fromkeys(["batches", "segments"], "how many to make (default: %(default)s)"),
    **dict.fromkeys(
        ["roster", "fuzzy_roster", "exact_roster"],
        "a Parquet table, a CSV file or a folder of them",
    ),
    **dict.fromkeys(
        ["org_units", "existing_users", "user_groups", "locations", "pages"],
        _SNAPSHOT_HELP,
    ),
    **dict.fromkeys(["inbox", "roster_inbox", "response_inbox"], _INBOX_HELP),
}


def store_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    """Run a built-in query on a directory of tables and write the result under the query's name."""
    return OutputFolder(spark, output).write(
        name, catalog.queries()[name](spark, data_dir)
    )


def _add_options(subparser: argparse.ArgumentParser, job: Callable, skip: int) -> None:
    type_hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[skip:]:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=_OPTION_HELP.get(parameter.name),
            **_ARGPARSE_KWARGS_BY_TYPE.get(type_hints[parameter.name], {}),
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="catchwork", description="Spark jobs for bed-net campaigns and registries."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        return subparser

    for name, job in sorted(catalog.get_jobs().items()):
        _add_options(add_command(name, job), job, skip=1)
    query_parser = add_command("query", store_query)
    query_parser.add_argument(
        "name",
        choices=sorted(catalog.queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    _add_options(query_parser, store_query, skip=2)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Results are never printed because some contain passwords."""
    options = vars(build_parser().parse_args(argv))
    spark = build_session()
    delete_scratch_on_exit(spark)
    options.pop("job")(spark, **options)
    print(f"Written to {options['output']}")
