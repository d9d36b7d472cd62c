"""Small corpora for the tests. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de ki lo mu na re si to vu ché ßo".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "_key_0",
    "_result_0",
    "_repeat_0",
    "count",
    "node",
    "words",
    "label",
    "a.b",
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def make_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_text(rng, 1) + "x"
    return " ".join(words)


def make_edge_case_docs(long_words: int = 60_000) -> list[Doc]:
    """Build documents with nulls in every column, empty and long texts, unusual whitespace, and duplicate ids and rows."""
    rng = random.Random(0)
    duplicate_doc = Doc(-7, make_random_text(rng, 60))
    return [
        Doc(-1, None),
        Doc(-2, ""),
        Doc(-3, " \t\n\x0b\x0c\r "),
        Doc(-4, "One\x0bTWO É\x85three\x1c\x00 \U0001f600\r\n", None, None),
        Doc(-5, make_random_text(rng, long_words)),
        Doc(-6, "x" * 70 + "y " + "x" * 70 + "z"),
        duplicate_doc,
        duplicate_doc,
        Doc(-8, make_random_text(rng, 55)),
        Doc(-8, make_random_text(rng, 56)),
        Doc(None, make_random_text(rng, 57)),
        Doc(None, None, None, None),
        Doc(2**62, f"  {make_random_text(rng, 3)}\n"),
    ]


def documents(
    spark: SparkSession, docs: list[Doc], *conflicting_columns: str
) -> DataFrame:
    """Create a DataFrame of documents, adding `PASSTHROUGH_COLUMNS` and ``conflicting_columns`` set to 'extra'."""
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], _SCHEMA)
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in (*PASSTHROUGH_COLUMNS, *conflicting_columns)}
    )


def results(found: DataFrame) -> list:
    """Collect an operator's result, asserting that column names are unique and passthrough columns are unchanged."""
    assert len({column.lower() for column in found.columns}) == len(found.columns)
    rows = found.collect()
    assert all(row[name] == "extra" for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows
