"""Reference tokenizer fixture for the token counting and packing tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from courselens.llm.corpus import default_tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
