from collections import Counter
from importlib.resources import files

import duckdb
import pytest

from termcast.llm import exact_dedup, jobs
from termcast.llm.exact_dedup import (
    DedupHashTable,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, generate_text, read_rows, write_corpus

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def run_reference_sql(corpus_dir: str) -> Counter:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        return Counter(
            connection.sql(
                (files("termcast.llm") / "sql/exact_dedup.sql").read_text()
            ).fetchall()
        )


def test_job_matches_reference_sql(spark, odd_corpus):
    assert Counter(
        collect_rows(jobs.exact_dedup(spark, odd_corpus))
    ) == run_reference_sql(odd_corpus)


def test_oversized_buckets_are_repartitioned_recursively(
    spark, like_large_data, tmp_path, monkeypatch
):
    rows = [(doc_id, generate_text(doc_id % 150, 100)) for doc_id in range(300)]
    rows += [
        (doc_id, "one  hot text" + " " * (doc_id % 7)) for doc_id in range(300, 900)
    ]
    rows += [(doc_id, "longer than any table " * 500) for doc_id in range(900, 910)]
    corpus_dir = write_corpus(tmp_path, rows)
    levels = []
    original_resolve = exact_dedup._resolve

    def resolve_spy(records, table_bytes, level):
        levels.append(level)
        return original_resolve(records, table_bytes, level)

    monkeypatch.setattr(exact_dedup, "_resolve", resolve_spy)
    result_df = exact_duplicates(
        make_documents_df(spark, read_rows(corpus_dir)), table_bytes=4096
    )
    assert (
        Counter(collect_rows(result_df, *COLUMNS)) == run_reference_sql(corpus_dir)
        and max(levels) >= 2
    )


def test_hash_collisions_do_not_merge_distinct_content():
    table = DedupHashTable(budget=10_000)
    for member, content in enumerate([b"a", b"b", b"a", b"c", b"b"]):
        table.add(
            {
                "member": member,
                "content": content,
                "digest": "f" * 64,
                "group_size": 1,
                "rank": {"by": -member},
            }
        )
    assert {entry["content"]: entry["members"] for entry in table.entries} == {
        b"a": [2, 0],
        b"b": [4, 1],
        b"c": [3],
    }


def test_dedup_keeps_longest_text_then_smallest_id(spark):
    rows = [
        (1, "a b"),
        (3, "a  b"),
        (2, " ab "),
        (None, "a\n\nb"),
        (4, "A b"),
        (5, "a\xa0b"),
        (6, None),
        (7, " "),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (8, "twice"), (8, "twice"), (8, "twice", "de", "news")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.schema.simpleString() == docs_df.schema.simpleString()
    assert collect_rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (2, 4, 5, 7, 8)
    ]


def test_rejects_memory_budget_below_two_records(spark):
    with pytest.raises(ValueError, match="table_bytes"):
        exact_duplicates(make_documents_df(spark, []), table_bytes=1)
