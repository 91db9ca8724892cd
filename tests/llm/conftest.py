import os

import pytest
from tokenizers import Tokenizer

from tickscale.llm.byte_bpe import DEFAULT_TOKENIZER, ByteBpe


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return a data directory with about 1,000 documents."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def bpe() -> ByteBpe:
    return ByteBpe()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    """Load the same vocabulary as `bpe` with the reference `tokenizers` library."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
