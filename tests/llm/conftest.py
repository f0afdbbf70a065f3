import pytest

from farelane.llm.queries import (
    PIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="session")
def piece_model_path():
    return resolve_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def word_tokenizer_path():
    return resolve_tokenizer_path(WORD_TOKENIZER_FILE)
