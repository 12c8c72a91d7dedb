from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from starloom.llm.queries import WORD_TOKENIZER_FILE
from starloom.llm.tokenizer import tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text into reference token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
