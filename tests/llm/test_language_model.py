import math
import zlib
from collections import Counter, defaultdict

import pytest

from termcast.llm import hash_arrays, jobs
from termcast.llm.language_model import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    load_language_model,
    score_documents,
    train_language_model,
)
from tests.compare import approx_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_rows,
    split_words,
)

START, END = "<start of text>", "<end of text>"


class ReferenceKneserNeyModel:
    """In-memory reference n-gram model with modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.total = Counter()
        self.mass = defaultdict(float)
        for length, counts in self.counts.items():
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.mass[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def ngrams(self, text):
        tokens = [*[START] * (self.order - 1), *split_words(text), END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        backoff_prob = self.probability(ngram[1:])
        if not self.total[context]:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.mass[context] * backoff_prob
        ) / self.total[context]

    def score(self, text) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def assert_close(actual, expected):
    sorted_results = [
        sorted((str(doc_id), values) for doc_id, *values in rows)
        for rows in (actual, expected)
    ]
    for (doc_id, values), (expected_id, expected_values) in zip(
        *sorted_results, strict=True
    ):
        assert doc_id == expected_id and values == pytest.approx(
            expected_values, rel=1e-6
        )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0, 0.5, 1.4, 2.0])
    assert (
        estimate_discounts(9, 0, 0, 0)
        == estimate_discounts(1, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_job_matches_reference_model(spark, odd_corpus):
    rows = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1, text)
        for doc_id, text, *_ in read_rows(odd_corpus)
    ]
    train_texts = [text for _, held_out, text in rows if not held_out]
    model = ReferenceKneserNeyModel(train_texts, 3)
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), END]
    )
    n_train, expected = counts.total(), []
    for doc_id, held_out, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), END]]
        unigram_score = sum(
            math.log10((count + 0.5) / (n_train + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        score = model.score(text)
        perplexity = 10 ** (-score / len(token_counts))
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                n_train,
                unigram_score,
                score,
                perplexity,
            )
        )
    assert_close(collect_rows(jobs.lm_scores(spark, odd_corpus)), expected)


@pytest.mark.parametrize(
    "order, reach", [(1, "mounted"), (2, "copied"), (3, "routed"), (4, "mounted")]
)
def test_scores_match_reference_across_orders_and_shard_access_modes(
    spark, tmp_path, monkeypatch, order, reach
):
    monkeypatch.setattr(hash_arrays, "is_mounted", lambda path: reach != "copied")
    monkeypatch.setattr(
        hash_arrays, "MAX_MAPPED_BYTES", 0 if reach == "routed" else 2**30
    )
    train_rows = [(doc_id, generate_text(doc_id % 25, 200)) for doc_id in range(30)]
    model_dir = str(tmp_path / "a model")
    assert (
        train_language_model(
            make_documents_df(spark, train_rows), order, model_dir, 12_000
        )
        .levels[0]
        .table.shard_bits
        == 2
    )

    rows = [*train_rows[:3], *EDGE_CASE_ROWS]
    reference_model = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    scores_df = score_documents(
        make_documents_df(spark, rows), load_language_model(spark, model_dir)
    )
    assert_close(
        collect_rows(scores_df, "doc_id", "score"),
        [(row[0], reference_model.score(row[1])) for row in rows],
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_text(seed, 300) for seed in range(5)], 3)
    for context in [(START, START), ("lo", "lo"), ("never", "lo"), ("never", "seen")]:
        tokens = [*model.counts[1], ("unknown",)]
        assert sum(
            model.probability((*context, *token)) for token in tokens
        ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "a b")]),
        train_language_model(make_documents_df(spark, []), order=2),
    )
    assert collect_rows(scores_df) == approx_rows([(1, 3, 0, 0.0, 0.0, 1.0)])
