import os

import pytest


@pytest.fixture(scope="session")
def model():
    from cartwheel.llm.sentencepiece_codec import read_model

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_model()
