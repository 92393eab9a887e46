from __future__ import annotations

import pytest

from catchwork.llm import arrays
from catchwork.llm.arrays import PORTION_BYTES
from catchwork.llm.bpe import BpeTokenizer
from catchwork.llm.queries import BPE_FILE
from catchwork.llm.tables import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> BpeTokenizer:
    return BpeTokenizer(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(autouse=True)
def small_portions(monkeypatch, settings):
    """Reduce the chunk and Arrow batch sizes so tasks process small tables in many batches, like large ones."""
    monkeypatch.setattr(arrays, "PORTION_BYTES", 20_000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})


@pytest.fixture
def usual_portions(small_portions, monkeypatch, settings):
    """Restore the default chunk and Arrow batch sizes for tests whose tables are already large."""
    monkeypatch.setattr(arrays, "PORTION_BYTES", PORTION_BYTES)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})
