"""Test corpora and helpers. All texts, keys and passwords in these tests are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termcast.sources.scratch import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Extra columns whose names collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = (
    "row_hash",
    "serial",
    "size",
    "score",
    "shard",
    "kept",
    "identity",
    "document",
    "_range",
    "odd.name `x`",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ten", "ur", "é", "sha", "no", "vi", "ber"]
    ranks = (int(rng.paretovariate(0.25)) % 10**5 for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "nul\0inside and\xa0no\u2003break \x1c\x85 spaces",
    "ÉCOLE école ΟΔΟΣ İstanbul 中文 😀 e\u0301",
    "x" * 70_000,
    generate_text(1, 40_000),
]

EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "en", "web")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=9000)
    ),
    *[(9100, "a row that is delivered three times", "en", "web")] * 3,
    (9100, "another text under the same id", None, None),
    (None, "a text without an id", "fr", "books"),
    (None, None, None, None),
    (-(2**63), "the lowest id", "", ""),
    (2**63 - 1, "the highest id", "de", "web"),
]


def make_documents_df(spark, rows, partitions: int = 3):
    """Build a DataFrame from rows starting with (doc_id, text) and add `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    extra_columns = [
        f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    ]
    return (
        create_small_df(spark, padded_rows, DOCUMENTS_SCHEMA)
        .selectExpr("*", *extra_columns)
        .repartition(partitions)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def write_corpus(corpus_dir: Path, rows, labels=()) -> str:
    tables = {
        "documents": (
            rows,
            {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"},
        ),
        "labels": (labels, {"doc_id": "int64", "quality": "int32"}),
    }
    for name, (table_rows, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in table_rows],
            pa.schema(column_types.items()),
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(
    corpus_dir: str,
    table_name: str = "documents",
    columns=("doc_id", "text", "lang", "source"),
) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
