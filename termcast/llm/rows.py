"""Deciding on light stand-ins of documents and fetching the documents afterwards, with built-in operations only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.functions.numbers import quoted
from termcast.session import get_shuffle_partitions
from termcast.sources.scratch import materialize


def row_identity(docs: DataFrame) -> list[Column]:
    """`doc_id`, and a `row_hash` of all columns that tells apart different rows with the same id or none."""
    others = F.struct(
        *(quoted(name) for name in docs.columns if name.lower() != "text")
    )
    row_hash = F.xxhash64("text", F.col("text").isNull(), F.to_json(others))
    return [F.col("doc_id").cast("long").alias("doc_id"), row_hash.alias("row_hash")]


def join_full_rows(
    docs: DataFrame, chosen: DataFrame, adding: Sequence[str] = ()
) -> DataFrame:
    """For each row of `chosen`, the document with its `row_identity`. Columns in `adding` are put on it.

    Repeated rows collapse before the one shuffle of the texts, which the join reuses.
    """

    def identity(*parts: Column | str) -> Column:
        """If the two sides' types differed even in nullability, the join would shuffle the texts again."""
        return (
            F.struct(*parts)
            .cast("struct<doc_id: bigint, row_hash: bigint>")
            .alias("identity")
        )

    keyed = docs.select(identity(*row_identity(docs)), F.struct("*").alias("document"))
    wanted = chosen.select(identity("doc_id", "row_hash"), *adding)
    own = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in adding
    ]
    return (
        keyed.dropDuplicates(["identity"])
        .join(wanted, "identity")
        .select(*own, *adding)
    )


def with_surrogate_key(rows: DataFrame) -> DataFrame:
    """Store the rows with a unique `serial`. Being stored, it stays the same when a lost task is run again."""
    return materialize(rows.withColumn("serial", F.monotonically_increasing_id()))


def salted_join(facts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join `numbered` facts, whose keys may be very hot, to a table of any size with one row per key.

    A key's facts are dealt over as many salts as there are partitions, and its table row is copied only to the
    salts that occur. Null matches null.
    """
    n_salts = get_shuffle_partitions(facts.sparkSession)
    salted = facts.withColumns(
        {"_key": F.struct(key), "_salt": F.pmod(F.xxhash64("serial"), n_salts)}
    )
    keyed = table.withColumn("_key", F.struct(key)).drop(key)
    copies = salted.select("_key", "_salt").distinct().join(keyed, "_key")
    return salted.join(copies, ["_key", "_salt"], "left").drop("_key", "_salt")
