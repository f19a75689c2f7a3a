"""Small test corpora. All texts, pages and labels are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from larder.frames import create_local_df
from larder.sources.catalog import table_path

SCHEMAS = {
    "documents": {"doc_id": "int64", "text": "string", "lang": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}
_SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstvz" for vowel in "aeouäé"]


def random_text(seed: int, n_words: int = 60) -> str:
    """Generate `n_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        new_word = random_text(rng.getrandbits(32), 1)
        words[position : position + 1] = rng.choice(
            [[new_word], [], [words[position], new_word]]
        )
    return " ".join(words)


def make_documents_df(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns(dict.fromkeys(columns, lit("mine")))


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables with no rows given are written empty."""
    for name, fields in SCHEMAS.items():
        records = [
            dict(zip(fields, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)), table_path(data_dir, name)
        )
    return str(data_dir)


def read_local_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as row tuples, sorted by the first column."""
    table = pq.read_table(table_path(data_dir, name), columns=list(columns)).sort_by(
        columns[0]
    )
    return list(zip(*table.to_pydict().values(), strict=True))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two words",
    "a\xa0b c d\x85e \x00 \x1c ÉCOLE école İ ß 😀 é <|endoftext|> it's",
    "line\nline\n\n \nline\r\n#*$%&|<> " + random_text(1),
    "again " * 400,
    random_text(2),
    random_text(2),
    random_text(2).upper().replace("Ä", "ä").replace("É", "é").replace(" ", "\n "),
    random_text(2) + " postscript",
    f"{random_text(3)} {random_text(4, 25)}! {random_text(5)}",
    random_text(6, 30_000),
]
_ARTICLE = f"<nav><a href='/'>Home</a></nav><article><h1>Tea &amp; €</h1><p>{random_text(7)}</article>"
EDGE_CASE_TABLES = {
    "documents": [
        (i * 7 - 20, text, [None, "en", "de"][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "pages": [
        (-1, None, None),
        (2, "", ""),
        (3, "https://example.com/a b\r\nWARC-Type: forged", _ARTICLE),
        (10, "https://example.com/é", _ARTICLE),
        (9, "https://example.com/", _ARTICLE),
        (4, "https://example.com/long", f"<p>{random_text(8, 60_000)}</p>"),
        (
            5,
            "https://example.com/broken",
            "\r\n\r\nWARC/1.1\r\n<![x]><p <<a href=</b>&#x0;&#99999999;",
        ),
    ],
    "benchmark": [
        (10, random_text(4, 25)),
        (9, random_text(4, 12)),
        (2, "two, WORDS"),
        (3, None),
        (None, "one"),
    ],
    "labels": [
        (-20, 0, 0),
        (-13, None, 1),
        (43, 1, None),
        (50, 1, 0),
        (36, 0, 0),
        (999, 1, 1),
    ],
}
