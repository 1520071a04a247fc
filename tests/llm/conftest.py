"""The operators' tests use the shared session and small rows that they build themselves."""

import os

import pytest

from huddle.llm.tokens import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer_json():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
