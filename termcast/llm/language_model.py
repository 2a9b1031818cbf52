"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each order is counted in one shuffle, from highest to lowest, without pruning. Lower orders need continuation
counts: the number of distinct n-grams that extend each of theirs. Each occurrence of an n-gram with count c
contributes 1 / c, so these are also sums by hash key, and no task has to collect all contexts of a frequent word.

A text is tokenized into ASCII-lowercased words followed by an end token. Start tokens pad the initial contexts.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.llm.columns import utf8_bytes
from termcast.llm.hash_arrays import (
    BLOCK_SCHEMA,
    ShardedHashTable,
    map_with_lookups,
    write_aggregated_shards,
)
from termcast.llm.words import Words
from termcast.sources import files
from termcast.sources.scratch import new_scratch_path

NGRAM_ORDER = 3
TEXT_BYTES_PER_SHARD = 6 * 2**20

# Discounts for counts 0, 1, 2 and 3+, used when the corpus is too small or too repetitive to estimate them.
FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]

_START, _END = np.uint64(1), np.uint64(2)

# Column indices of an n-gram's statistics. _TOTAL and _MASS describe it as a context: the sum and discounted mass of
# its extensions' adjusted counts. The highest order stores only the count, which is also its adjusted count.
_COUNT, _ADJUSTED, _TOTAL, _MASS = range(4)

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramLevel:
    """Lookup table and discounts for the n-grams of one order."""

    table: ShardedHashTable
    discounts: Sequence[float]

    def adjusted(self, stats: np.ndarray) -> np.ndarray:
        return stats[:, min(_ADJUSTED, self.table.width - 1)]

    def discount(self, stats: np.ndarray) -> np.ndarray:
        return np.take(
            self.discounts, self.adjusted(stats).astype(np.int64), mode="clip"
        )


@dataclass(frozen=True)
class LanguageModel:
    """A persisted n-gram language model.

    Attributes:
        levels: one level per n-gram order, starting with unigrams.
        n_tokens, n_distinct: total and distinct token counts in the training corpus.
        total, mass: the sum of the adjusted unigram counts, and the mass discounted from it.
    """

    levels: Sequence[NgramLevel]
    n_tokens: int
    n_distinct: int
    total: int
    mass: float


def train_language_model(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    model_dir: str | None = None,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Train on all full texts, including duplicates. With an empty corpus, every token has probability 1.

    Args:
        model_dir: directory to save the model in for `load_language_model`. Defaults to a scratch path.
        text_bytes_per_shard: limits per-task memory to about 20 times this value.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(utf8_bytes().alias("text"))
    model_dir = files.qualify_path(
        spark, model_dir or new_scratch_path(spark, "language-model")
    )
    n_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    shard_bits = math.ceil(math.log2(max(n_bytes / text_bytes_per_shard, 1)))

    levels: list[NgramLevel] = []
    for length in range(order, 0, -1):
        table_path = f"{model_dir}/{length}-grams-{uuid.uuid4().hex}"
        table = ShardedHashTable(
            table_path,
            shard_bits,
            width=4 if levels else 1,
            tail_bits=64 if length == 1 else 32,
        )
        table, (n_tokens, total, *count_of_counts) = write_aggregated_shards(
            table, _build_ngram_blocks(texts, table, length, levels), _finalize_counts
        )
        levels.insert(0, NgramLevel(table, estimate_discounts(*count_of_counts[:4])))

    mass = float(
        np.take(levels[0].discounts, range(1, 6), mode="clip") @ count_of_counts
    )
    model = LanguageModel(levels, n_tokens, sum(count_of_counts), total, mass)
    files.write_json(spark, f"{model_dir}/model.json", asdict(model))
    return model


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    if (metadata := files.read_json(spark, f"{model_dir}/model.json")) is None:
        raise FileNotFoundError(f"There is no language model in {model_dir}")
    levels = [
        NgramLevel(ShardedHashTable(**level["table"]), level["discounts"])
        for level in metadata.pop("levels")
    ]
    return LanguageModel(levels, **metadata)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity` for each input row.

    `score` is the log10 probability of the full text, with all out-of-vocabulary words mapped to one token.
    `unigram_score` is the baseline under a unigram model with add-0.5 smoothing. Null, empty and blank texts
    contain only the end token. Duplicate rows and null ids are scored normally, other columns are ignored, and
    empty input returns no rows.
    """

    def prepare_lookups(batch: pa.RecordBatch):
        tokens = _tokenize(batch["text"])
        return tokens.ngrams(len(model.levels)), lambda *stats_by_level: _score_batch(
            model, batch["doc_id"], tokens, stats_by_level
        )

    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes().alias("text"))
    scores = map_with_lookups(
        texts, [level.table for level in model.levels], prepare_lookups, _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with adjusted counts 1 to 4."""
    if min(n1, n2, n3) == 0:
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    estimates = [
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    ]
    return [0.0, *estimates] if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into lowercased words and add start and end tokens."""
    tokens = Words.of([b"^ " + text.lower() + b" $" for text in texts.to_pylist()])
    tokens.hashes[tokens.offsets[:-1]], tokens.hashes[tokens.offsets[1:] - 1] = (
        _START,
        _END,
    )
    return tokens


def _build_ngram_blocks(
    texts: DataFrame,
    table: ShardedHashTable,
    length: int,
    higher_levels: Sequence[NgramLevel],
) -> DataFrame:
    """Build blocks of per-occurrence contributions to the n-gram statistics, using the next higher order."""

    def prepare_lookups(batch: pa.RecordBatch):
        tokens = _tokenize(batch["text"])
        ngrams = tokens.ngrams(length + bool(higher_levels))
        prediction_mask = np.ones(len(tokens.hashes))
        prediction_mask[tokens.offsets[:-1]] = 0

        def build_blocks(higher_stats: np.ndarray | None = None) -> pa.RecordBatch:
            if higher_stats is None:
                return table.blocks(ngrams[length - 1], [prediction_mask])
            weight = prediction_mask / np.maximum(higher_stats[:, _COUNT], 1)
            total = weight * higher_levels[0].adjusted(higher_stats)
            mass = weight * higher_levels[0].discount(higher_stats)
            return table.blocks(
                ngrams[length - 1],
                [prediction_mask, weight, np.roll(total, -1), np.roll(mass, -1)],
            )

        return ngrams[length:], build_blocks

    return map_with_lookups(
        texts,
        [level.table for level in higher_levels[:1]],
        prepare_lookups,
        BLOCK_SCHEMA,
    )


def _finalize_counts(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Round off floating-point error. Also return raw and adjusted totals and the count-of-counts (1 to 4, 5+)."""
    sums[:, :_MASS], sums[:, _MASS:] = np.rint(sums[:, :_MASS]), sums[:, _MASS:].astype(
        np.float32
    )
    adjusted_counts = sums[:, min(_ADJUSTED, sums.shape[1] - 1)].astype(np.int64)
    count_of_counts = np.bincount(np.minimum(adjusted_counts, 5), minlength=6)[1:]
    return sums, np.array(
        [sums[:, _COUNT].sum(), adjusted_counts.sum(), *count_of_counts]
    )


def _score_batch(
    model: LanguageModel,
    doc_ids: pa.Array,
    tokens: Words,
    stats_by_level: Sequence[np.ndarray],
) -> pa.RecordBatch:
    probability = np.full(len(tokens.hashes), 1 / (model.n_distinct + 1))
    total, mass = model.total, model.mass
    for level, stats in zip(model.levels, stats_by_level):
        numerator = level.adjusted(stats) - level.discount(stats) + mass * probability
        np.divide(numerator, total, out=probability, where=total > 0)
        if level.table.width > 1:
            total = np.roll(stats[:, _TOTAL], 1)
            mass = np.roll(stats[:, _MASS], 1)

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        """Sum the token values of each document, excluding its start token."""
        values[tokens.offsets[:-1]] = 0
        return np.add.reduceat(values, tokens.offsets[:-1])

    counts = stats_by_level[0][:, _COUNT]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": tokens.counts - 1,
            "n_known": sum_per_document((counts > 0).astype(np.int64)),
            "unigram_score": sum_per_document(
                np.log10(
                    (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1))
                )
            ),
            "score": sum_per_document(np.log10(probability)),
        }
    )
