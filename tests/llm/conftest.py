import os

import pytest

from tests import conftest as shared


spark, scratch = shared.spark, shared.scratch


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a file in the folder of public tokenizers."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)
