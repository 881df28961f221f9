"""Shared corpus test fixtures: the same tokenizer loaded by this package and by the ``tokenizers`` library."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.bpe_codec import BytePairCodec
from shelfcast.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def codec(tokenizer_file):
    return BytePairCodec(tokenizer_file)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))
