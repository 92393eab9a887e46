"""Append-only ledger of the accounts created across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catchwork.sinks.tables import OutputFolder
from catchwork.storage import exists, materialize, read_parquet

LEDGER_TABLE = "ledger"
# Row numbers restart in every roster, but a username is never created twice.
ENTRY_KEY = ["row_order", "username"]


def append_to_ledger(output: OutputFolder, accounts: DataFrame) -> DataFrame:
    """Append any accounts not already in the ledger, and return the full ledger."""
    path = output.path(LEDGER_TABLE)

    def read_ledger() -> DataFrame:
        return (
            read_parquet(output.spark, [path], accounts.schema)
            if exists(output.spark, path)
            else accounts.limit(0)
        )

    new_accounts = materialize(
        accounts.join(read_ledger(), ENTRY_KEY, "anti").select(accounts.columns)
    )
    if not new_accounts.isEmpty():
        new_accounts.write.mode("append").parquet(path)
    return read_ledger()
