import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")
