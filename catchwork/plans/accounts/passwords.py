"""Initial password policy and missing-password warnings for new accounts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwork.functions.names import derive_initial_password
from catchwork.sinks.tables import OutputFolder
from catchwork.storage import write_with_metrics


@dataclass(frozen=True)
class PasswordPolicy:
    """The roster's `password` column takes precedence. Derived passwords are guessable, so they are opt-in."""

    run_at: datetime
    derive: bool = False

    @property
    def rule(self) -> str:
        """A description of all settings that determine the passwords, apart from the roster."""
        return f"derived for {self.run_at.year}" if self.derive else "given"

    def column(self, accounts: DataFrame) -> Column:
        """Build the password column for `accounts`; null passwords are omitted from the request."""
        provided = (
            F.col("password")
            if "password" in accounts.columns
            else F.lit(None).cast("string")
        )
        return (
            F.coalesce(
                provided,
                derive_initial_password("first_name", "surname", self.run_at.year),
            )
            if self.derive
            else provided
        )


def requested_password() -> Column:
    """Extract the password from a request's JSON `payload`."""
    return F.get_json_object("payload", "$.password")


def is_password_missing() -> Column:
    """Return a predicate for rows whose request payload has no password."""
    return F.isnotnull("payload") & requested_password().isNull()


def password_warnings(plan: DataFrame) -> DataFrame:
    """Return a warning row for each request in the plan that has no password."""
    return plan.where(is_password_missing()).select(
        "row_order", F.lit("no_password").alias("problem"), "username"
    )


def write_warnings(batch: OutputFolder, warnings: DataFrame) -> None:
    """Write a batch's `warnings`, and log how many of its accounts would have no password."""
    missing_password_metric = F.count_if(F.col("problem") == "no_password")
    _, missing_count = write_with_metrics(
        partial(batch.write, "warnings"), warnings, missing_password_metric
    )
    if missing_count:
        logging.getLogger(__name__).warning(
            "%d requests have no password; see %s",
            missing_count,
            batch.path("warnings"),
        )
