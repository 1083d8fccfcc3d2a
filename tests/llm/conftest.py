import os
from pathlib import Path

import pytest
import tokenizers

from threadlake.llm.corpus import TOKENIZER_FILE, corpus_tokenizer, configure_session


@pytest.fixture(scope="session", autouse=True)
def prepared(spark):
    configure_session(spark)


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer():
    return corpus_tokenizer()


@pytest.fixture(scope="session")
def library():
    """Load the reference tokenizer from the `tokenizers` library to compute expected token ids."""
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


@pytest.fixture(scope="session")
def true_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
