import os
import random
from pathlib import Path

import pandas as pd
import pytest


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> pd.DataFrame:
    """Load the corpus documents, left-joined with their labels."""
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    return pd.read_parquet(f"{corpus_dir}/documents.parquet").merge(labels, how="left")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
