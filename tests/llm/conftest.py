import pytest
from tokenizers import Tokenizer

from freshet.llm.corpus_folder import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that tokenizes a whole text in one call. The word-by-word encoder must match it."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
