import pytest

from rolescout.llm import cliques


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(autouse=True)
def small_crowds(monkeypatch) -> None:
    """Lower the size threshold so that small near-duplicate groups exercise the large-group code path."""
    monkeypatch.setattr(cliques, "MIN_CROWD_BLOCKS", 4)
