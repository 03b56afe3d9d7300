"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two",
    "  padded\twith\r\nwhite   space \n",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile",
    "ÄÖÜ İstanbul ΟΔΟΣ straße e\u0301 \u0301x J\u030c",
    "日本語のテキスト 😀 👩‍👩‍👧 𝒳",
    "nul\x00inside \ufffd \ufeff ▁ ▁x",
    "<|endoftext|> <s> </s> <unk> <0x41> it's we'll 12345",
    "a a a a a a a",
    "x" * 3000,
]

_SYLLABLES = ["ta", "ri", "on", "mel", "su", "ka", "dor", "in", "ve", "lu", "pra", "es"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly selected words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = generate_text(rng.getrandbits(32), 1) + "x"
    return " ".join(tokens)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_from_rows(spark, list(enumerate(texts)))


def create_documents_from_rows(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add extra map-typed columns, which Spark can't hash or sort."""
    return df.withColumns(
        {
            name: F.create_map(F.lit("extra"), F.lit(1))
            for name in (*column_names, "dotted.name")
        }
    )


def by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
