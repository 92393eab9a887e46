"""Test that the CLI exposes each job with its parameters and that the README lists them all."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from catchwork import catalog, cli
from catchwork.plans.accounts.fuzzy import run_fuzzy_provisioning
from catchwork.session import parallelism
from tests.support import collect_sorted


def test_options_are_parsed_using_job_parameter_types():
    command = "fuzzy-provisioning --roster a --org-units b --existing-users c --output d --run-at 2025-03-10 --strict"
    options = cli.build_parser().parse_args(command.split())
    assert (options.job, options.run_at) == (
        run_fuzzy_provisioning,
        datetime(2025, 3, 10),
    )
    assert (options.strict, options.derive_passwords, options.scorer) == (
        True,
        False,
        "edit",
    )

    options = cli.build_parser().parse_args(
        "catchment-extract --org-units a --output b --districts Lake Hills".split()
    )
    assert options.districts == ["Lake", "Hills"]


def test_missing_required_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        cli.main(["facility-plan", "--registrations", "a", "--output", "b"])
    assert "required: --run-at" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["fuzzy-provisioning", "query"])
def test_help_describes_options(capsys, command):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert "the folder to write to" in capsys.readouterr().out


def test_query_result_is_written_under_query_name(datasets, output):
    cli.main(
        [
            "query",
            "national_total",
            "--data-dir",
            datasets["empty"],
            "--output",
            output.root,
        ]
    )
    assert collect_sorted(output.read("national_total"), "facility nets") == [
        ("NATIONAL TOTAL", 0)
    ]


def test_readme_lists_every_job_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    jobs = [name for name in catalog.get_jobs() if not name.startswith("live-")]
    queries = [
        name
        for name, query in catalog.queries().items()
        if query.__module__.endswith(".queries")
    ]
    assert [name for name in jobs + queries if f"`{name}`" not in readme] == []


def test_local_session_uses_one_shuffle_partition_per_core(spark):
    assert parallelism(spark) == spark.sparkContext.defaultParallelism
