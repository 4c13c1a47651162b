"""Synthetic documents for the tests."""

import random

from pyspark.sql import functions as F

from creaseline.runtime import create_small_df

DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string", "source": "string"}

# Names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    *(
        "kept",
        "size",
        "Rate",
        "copy",
        "count",
        "host",
        "text_key",
        "text_hash",
        "removed_lines",
    ),
    *(
        "key",
        "place",
        "fact",
        "index",
        "node",
        "root",
        "p",
        "toxic",
        "ids",
        "file",
        "slot",
    ),
    *("_key_doc_id", "_key_source", "_fact_doc_id", "_metadata", "a.b", "two words"),
)


def random_text(n_words, seed):
    """Generate random alphabetic words that are very unlikely to repeat."""
    rng = random.Random(seed)
    lengths = (rng.randint(4, 8) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuwé", k=length)) for length in lengths
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two words\n",
    "no break spaces\x1cand\x85controls \x00 stay inside",
    "İstanbul STRAßE ΟΔΟΣ é ́ 😀🏏 中文没有空格",
    "it's <|endoftext|>we'll<|startoftext|> 3.14 #*$%&|<> ",
    "same line\r\nsame line\r\n\n\nsame line",
    "echo " * 300,
    "x" * 20_000,
    random_text(30_000, "long"),
]


def documents(spark, *rows):
    """Build a DataFrame from (id, text, source) tuples or texts (IDs from 1, source "web")."""
    records = (
        row if isinstance(row, tuple) else (i, row, "web")
        for i, row in enumerate(rows, 1)
    )
    return create_small_df(
        spark, (dict(zip(DOCUMENT_COLUMNS, row)) for row in records), DOCUMENT_COLUMNS
    )


def with_clashing_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_columns_untouched(result_df, input_df):
    assert result_df.columns == input_df.columns
    assert {row[name] for row in result_df.collect() for name in CLASHING_COLUMNS} == {
        "mine"
    }
