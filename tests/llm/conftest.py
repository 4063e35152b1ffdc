import pytest
import tokenizers

from tillroll.llm.queries import BYTE_TOKENIZER
from tillroll.llm.tokenizing import Tokenizer, vocabulary_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer(vocabulary_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids using the tokenizers library directly."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(vocabulary_path(BYTE_TOKENIZER))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
