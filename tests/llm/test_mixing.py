import math
from collections import Counter, defaultdict

import pytest

from termcast.llm import jobs
from termcast.llm.mixing import mix_sources, plan_mix
from termcast.operators import skew
from termcast.sources.scratch import create_small_df
from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, generate_text, read_rows, split_words


def reference_mixing_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        if not (
            sources_over_cap := [
                source
                for source in weights
                if weights[source] * size_per_weight > 3 * sizes[source]
            ]
        ):
            return {
                **capped_targets,
                **{
                    source: weight * size_per_weight
                    for source, weight in weights.items()
                },
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_job_meets_source_targets_with_exponentially_tilted_sampling_rates(
    spark, odd_corpus
):
    rows = read_rows(odd_corpus)
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    plan_df = jobs.source_mix(spark, odd_corpus)
    assert Counter(collect_rows(plan_df, "doc_id", "size")) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)

    for source, target in reference_mixing_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


ROWS = [
    *(
        (doc_id, generate_text(doc_id, 5 + doc_id % 40), "en", "web")
        for doc_id in range(400)
    ),
    *[(400, "the same row many times", "en", None)] * 200,
    (401, "not wanted", "en", "spam"),
    (402, "not named", "en", "other"),
    (403, None, "en", "web"),
]
WEIGHTS = [("web", 4.0), (None, 1.0), ("spam", 0.0), ("absent", 9.0)]


def test_mix_matches_plan_regardless_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    weights_df = create_small_df(spark, WEIGHTS, "source string, weight double")
    plan = plan_mix(make_documents_df(spark, ROWS), weights_df, share=0.7).collect()
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    word_budget = 0.7 * sum(row.size for row in plan)
    assert (
        planned_copies[400] * 5 == pytest.approx(word_budget / 5, abs=5)
        and planned_copies[403] == 1
        and not {401, 402} & set(planned_copies)
    )

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    docs_df = make_documents_df(spark, ROWS[::-1], partitions=5)
    mixed_df = mix_sources(docs_df, weights_df, share=0.7)
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    )
