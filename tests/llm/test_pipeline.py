from collections import Counter

import pytest

import corpus_pipeline
from termcast.llm import jobs
from termcast.llm.__main__ import JOBS, main
from termcast.sources.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, generate_text, read_rows

DOCUMENT_JOBS = [
    job for job in (*JOBS, corpus_pipeline.run) if job is not jobs.html_extraction
]


def test_cli_runs_job_with_options(spark, small_data, tmp_path):
    main(
        [
            "document_sketches",
            small_data,
            "--fraction",
            "0.5",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert collect_rows(saved_df) == collect_rows(
        jobs.document_sketches(spark, small_data, 0.5)
    )


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    labels = dict(read_rows(odd_corpus, "labels", ["doc_id", "quality"]))
    rows = read_rows(odd_corpus)
    long_text = "\n".join(text for doc_id, text, *_ in rows if labels.get(doc_id) == 1)
    low_quality_text = generate_text(7, 200).upper().replace(" ", "!! ")
    injected_rows = list(
        enumerate(
            [
                long_text,
                long_text.replace(" ", "\n"),
                f"{long_text} Fin.",
                low_quality_text,
            ],
            start=20_001,
        )
    )
    docs_df = make_documents_df(spark, [*rows, *injected_rows])
    columns, id_counts_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns and collect_rows(
            docs_df.select("score", "size", "kept").distinct()
        ) == [("mine",) * 3]
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs_df, "doc_id"))
        )

    filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    retained_ids = [
        [doc_id for doc_id, _ in injected_rows if doc_id in ids]
        for ids in (filtered, exact_deduped, near_deduped)
    ]
    assert retained_ids == [[20_001, 20_002, 20_003], [20_001, 20_003], [20_001]]
    assert all(doc_id in filtered for doc_id, label in labels.items() if label == 1)
    assert (
        filtered >= exact_deduped >= near_deduped
        and set(mixed) < set(near_deduped)
        and mixed.most_common(1)[0][1] >= 3
    )
    assert encoded == mixed and docs_df.filter("n_tokens != size(token_ids)").isEmpty()
