import os

import pytest

from tillhouse.llm.jobs import VOCABULARY


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable broadcast joins to exercise the join strategy used on a large corpus."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillhouse.operators.joins.BROADCAST_MEMORY_BYTES", -1)
