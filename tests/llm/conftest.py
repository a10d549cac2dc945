import pytest
from tokenizers import Tokenizer

from roadflow.llm.queries import BYTE_TOKENIZER
from roadflow.llm.tokens.bpe import Codec
from roadflow.llm.tokens.vocabulary import tokenizer_path
from roadflow.operators import joins


@pytest.fixture(scope="session")
def codec() -> Codec:
    return Codec.load(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the reference ``tokenizers`` implementation from the same file as ``codec``."""
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture
def shuffled_joins(configure, monkeypatch) -> None:
    """Simulate a large corpus: force shuffle joins and treat a few hundred rows as a hot key."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 24)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
