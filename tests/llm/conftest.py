from collections.abc import Iterator

import pytest

from touchline.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins to simulate a large input."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
