"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

_SYLLABLES = "ba ce di fo gu ha ji ké lo mu ña or pe qui ra st tu ver wä zo".split()
_FUNCTION_WORDS = "the of and to in is that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "it's they'RE we'll ''s 'd ' s 'llama",
    "a  b   c\n\n d \n",
    "no\u00a0break\u3000wide\u2028line\x85next\x1cfile \u00a0x",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 한\u1112\u1161\u11ab",
    "日本語のテキスト 😀👍🏽 ½ ٣٤ 12345",
    "nul\x00byte",
    "<|endoftext|>",
    "end  <|endoftext|>'s <|startoftext|>x<|ENDOFTEXT|><|endof",
    "text|> " + "x" * 300 + " " + "ab" * 150 + "!" * 99,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random text with the statistics of clean prose."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0])
    return "".join(words)


def make_edge_case_rows(long_doc_words: int = 60_000) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(0, long_doc_words)]))
    return [
        *rows,
        (-7, generate_prose(1, 80)),
        (-7, generate_prose(1, 80)),
        (-7, generate_prose(2, 80)),
        (None, generate_prose(3, 80)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition ``doc_id``/``text`` DataFrame. Each extra column holds its own name."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs_df.withColumns({name: lit(name) for name in extra_columns})


def assert_extra_columns_preserved(result_df: DataFrame, *extra_columns: str) -> None:
    """Assert that each extra column from ``make_documents_df`` appears once and is unchanged."""
    row = result_df.first()
    assert all(
        result_df.columns.count(name) == 1 and row[name] == name
        for name in extra_columns
    )
