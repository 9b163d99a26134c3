import os
import random

import pytest

from refundry.llm.jobs import VOCABULARY_FILE


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def without_broadcasts(configured):
    """Disable automatic broadcast joins so small tables get the same query plans as large ones."""
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def ranks_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
