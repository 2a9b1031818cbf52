"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), with built-in operations only.

Among all document rates that give each source its target of words, those closest in relative entropy to taking
every document once are min(max_copies, exp(tilt * size)), with one tilt per source. The tilts minimise the convex
dual, whose gradient is each source's surplus of words. Long documents move furthest from a rate of 1, since
they meet the target with the fewest changes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.functions.numbers import fill_null
from termcast.llm.columns import word_count
from termcast.llm.rows import (
    with_surrogate_key,
    row_identity,
    salted_join,
    join_full_rows,
)
from termcast.operators import skew
from termcast.operators.ordering import with_exclusive_cumsum
from termcast.sources.scratch import keeps_only_result, materialize

MAX_COPIES = 3
MAX_NEWTON_STEPS = 100

# A source is balanced when its expected words are within half a word of its target, or within this share.
TOLERANCE = 1e-6

# Rates are rounded in whole multiples of 1 / _RATE_UNIT, which add up alike in any order.
_RATE_UNIT = 2**24


@keeps_only_result
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Decide how many copies of each document make the sources' words follow their weights.

    A source's target stops at `max_copies` times its words, and the excess goes to the others by weight. Its
    copies miss the target by at most half a document, mostly a short one. Reruns agree.

    Returns for each row `doc_id`, `source`, `size` (its words), `source_size`, `target`, `rate`, `copies` and
    `row_hash`. Null is a source like any other, and one without a positive weight gets no copies. Otherwise a
    document without words stays once. Repeated rows count separately, other columns only break ties, and an
    empty table gives no rows.

    Args:
        weights: one row per `source`, with its `weight`.
        share: the words of the whole mix, as a share of the words of all documents.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    rows = with_surrogate_key(
        docs.select(
            *row_identity(docs),
            F.col("source").cast("string"),
            word_count().alias("size"),
        )
    )
    lengths = with_surrogate_key(
        rows.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = lengths.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.min(F.nullif("size", F.lit(0))).alias("shortest"),
    )
    given = weights.select(
        F.col("source").alias("named"), F.col("weight").cast("double")
    )
    sources = materialize(
        sources.join(given, F.expr("source <=> named"), "left").drop("named")
    )

    join = _SourceJoin(sources)
    tilts = _solve_tilts(
        lengths, _with_target_word_counts(sources, share, max_copies), join, max_copies
    )
    rate = (
        F.when(F.col("weight") > 0, _sampling_rate(max_copies))
        .otherwise(0.0)
        .alias("rate")
    )
    described = ["doc_id", "source", "size", "source_size", "target"]
    rated = materialize(
        join(rows, tilts).select(*described, rate, "row_hash", "serial")
    )
    return _with_copy_counts(rated, join, seed).select(
        *described, "rate", "copies", "row_hash"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Each document, with all its columns, as many times as `plan_mix` decides."""
    plan = plan_mix(docs, weights, share, max_copies, seed)
    return join_full_rows(
        docs, plan.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


class _SourceJoin:
    """Joins tables of one row per source: broadcast if the sources' measured size allows, and otherwise salted."""

    _BYTES_PER_ROW = 128

    def __init__(self, sources: DataFrame) -> None:
        size = sources.agg(
            F.sum(fill_null(F.octet_length("source"), 0) + self._BYTES_PER_ROW)
        ).first()[0]
        self._fits = (size or 0) <= skew.MAX_BROADCAST_BYTES

    def __call__(self, facts: DataFrame, table: DataFrame) -> DataFrame:
        if not self._fits:
            return salted_join(facts, table, "source")
        named = F.broadcast(table.withColumnRenamed("source", "named"))
        return facts.join(named, F.expr("source <=> named")).drop("named")


def _with_target_word_counts(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Water filling: one level of words per unit of weight, at which each source gets at most its cap.

    Assuming that the sources which fill up soonest are full gives a lower bound of the level. The highest of
    those bounds is the level.
    """
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    weighted = sources.filter(weight > 0)
    words, all_weight = sources.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, weight))
    ).first()
    filling = with_exclusive_cumsum(
        weighted, [cap / weight, "source"], {"full": cap, "full_weight": weight}
    )
    bound = F.try_divide(
        share * (words or 0) - F.col("full"), (all_weight or 0) - F.col("full_weight")
    )
    level = filling.agg(F.max(bound)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0)
    )


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _solve_tilts(
    lengths: DataFrame, targets: DataFrame, join: _SourceJoin, max_copies: int
) -> DataFrame:
    """Newton's method on the dual, each step one aggregation over the words per source and document size.

    A document has one source, so the Hessian is diagonal. The step is taken on the logarithm of the expected
    words, which is nearly linear in the tilt. One that leaves the bracket around the root halves it instead.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    expected = F.col("expected")
    takes_none = F.lit(-100.0)
    takes_all = (math.log(max_copies) + TOLERANCE) / fill_null("shortest", 1)
    start = F.when(target <= 0, takes_none).when(
        target >= F.col("source_size") * max_copies, takes_all
    )
    state = targets.withColumns(
        {"tilt": start.otherwise(0.0), "low": takes_none, "high": takes_all}
    )

    def total(amount: Column) -> Column:
        """Decimals add up alike in any order, so that reruns agree."""
        return F.sum(amount.cast("decimal(38, 12)")).cast("double")

    taken = F.col("words") * _sampling_rate(max_copies)
    growth = F.when(tilt * F.col("size") <= math.log(max_copies), taken * F.col("size"))
    balanced = F.abs(expected - target) <= F.greatest(target * TOLERANCE, F.lit(0.5))
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton = tilt + F.try_divide(
        expected * (F.log(target) - F.log(expected)), F.col("hessian")
    )
    moved = (
        F.when(balanced, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_NEWTON_STEPS):
        by_source = join(lengths, state).groupBy(*state.columns)
        measured = materialize(
            by_source.agg(
                total(taken).alias("expected"), total(growth).alias("hessian")
            )
        )
        if measured.filter(~balanced).isEmpty():
            return measured
        state = measured.withColumns({"tilt": moved, "low": low, "high": high}).select(
            *state.columns
        )
    raise ArithmeticError(
        f"The sources weren't balanced within {MAX_NEWTON_STEPS} steps"
    )


def _with_copy_counts(rated: DataFrame, join: _SourceJoin, seed: int) -> DataFrame:
    """Systematic rounding: a rate goes up where the running total of the fractions passes a whole number.

    In order of size the errors of neighbours cancel, which leaves a source off by at most its longest document.
    Its shortest documents are then rounded the other way for as long as that narrows the gap.
    """
    order = ["size", F.xxhash64("doc_id", F.lit(seed)), "row_hash", "serial"]
    units = f"CAST(round(rate * {_RATE_UNIT}) AS BIGINT)"
    running = with_exclusive_cumsum(
        rated, order, {"carried": F.expr(f"{units} % {_RATE_UNIT}")}, within=["source"]
    )
    copies = F.expr(
        f"((carried + {_RATE_UNIT // 2}) % {_RATE_UNIT} + {units}) div {_RATE_UNIT}"
    )
    rounded = materialize(running.withColumn("copies", copies))

    gaps = materialize(
        rounded.groupBy("source").agg(F.expr("max(target) - sum(size * copies) AS gap"))
    )
    movable = join(rounded, gaps).withColumn(
        "step", F.expr("IF(gap > 0, ceil(rate), floor(rate)) - copies")
    )
    running = with_exclusive_cumsum(
        movable, order, {"moved": F.expr("abs(step) * size")}, within=["source"]
    )
    return running.withColumn(
        "copies", F.expr("int(copies + IF(moved + size / 2 < abs(gap), step, 0))")
    )
