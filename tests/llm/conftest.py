import pytest

from somasift.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from somasift.llm.tokenizer_files import tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL)
