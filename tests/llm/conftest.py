"""Fixtures for tickwire's BPE tokenizer and the reference one from the tokenizers library."""

import os

import pytest
import tokenizers

from tickwire.llm import bpe


@pytest.fixture(scope="session")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file()


@pytest.fixture(scope="session")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_TOKENIZER}"
    )
