"""Document fingerprints as threshold-scaled sketches, also known as FracMinHash (Irber et al., 2022).

A sketch is the sorted set of a text's shingle hashes below a fixed fraction of the hash range. Its size grows
with the text, and all texts sample the same shingles. This allows estimating containment (e.g. of a paragraph
in a book), and makes the sketch of a collection the union of its documents' sketches.

A text with no hash below the threshold keeps its minimum hash, so that short texts remain distinguishable.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.functions.numbers import ColumnOrName, as_column, fill_null, quoted
from termcast.llm.batches import run_start_mask, map_slices
from termcast.llm.columns import utf8_bytes
from termcast.llm.rows import with_surrogate_key, salted_join
from termcast.llm.words import Words
from termcast.sources.scratch import keeps_only_result

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def scaled_sketch(
    text: ColumnOrName = "text",
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Compute the sketch of a whole text as an array of 63-bit hashes.

    ASCII letters are lowercased, and whitespace only separates words. A text shorter than `shingle_words` is one
    shingle. Null, empty and blank texts produce an empty sketch. Identical texts produce identical sketches.
    """
    max_hash = _hash_threshold(fraction)

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _compute_sketches(
                Words.of([doc.lower() for doc in texts.to_pylist()]),
                shingle_words,
                max_hash,
            )

    return map_slices(utf8_bytes(text), sketch_batches, "array<bigint>")


def merge_sketches(
    left: ColumnOrName, right: ColumnOrName, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    max_hash = _hash_threshold(fraction)
    return F.filter(
        F.sort_array(F.array_union(left, right)),
        lambda value, index: (value <= max_hash) | (index == 0),
    )


def containment(
    query: ColumnOrName, reference: ColumnOrName, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; null if no query hash is below the threshold."""
    has_sampled_hash = F.get(query, 0) <= _hash_threshold(fraction)
    return F.when(
        has_sampled_hash, F.size(F.array_intersect(query, reference)) / F.size(query)
    )


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; 1 if both sketches are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return fill_null(
        F.try_divide(
            intersection_size, F.size(left) + F.size(right) - intersection_size
        ),
        1.0,
    )


def collection_sketch(
    docs: DataFrame, group_cols: Sequence[str] = (), fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return the merged sketch of all texts, optionally grouped by `group_cols`, with one row per `hash`.

    Groups stay distributed. A group's row count divided by `fraction` estimates its distinct shingle count, and the
    distinct union of two results is the sketch of both collections. Only hashes below the threshold are included, so
    a group without any has no rows. Null keys form their own group, and duplicate texts have no effect.
    """
    if "hash" in map(str.lower, group_cols):
        raise ValueError(
            "The result has its own column hash, so rename the one to group by"
        )
    return docs.select(
        *map(quoted, group_cols), F.explode(_sampled_hashes(fraction)).alias("hash")
    ).distinct()


@keeps_only_result
def containment_in(
    docs: DataFrame, collection: DataFrame, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return each document's `doc_id`, `n_hashes` and estimated `containment` in a collection of any size.

    `collection` must come from `collection_sketch` with the same fraction. Containment is null for a text with no
    hash below the threshold. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input returns no rows. The join is salted against skew, since a passage may appear in many of the documents.
    """
    sampled_df = with_surrogate_key(
        docs.select("doc_id", _sampled_hashes(fraction).alias("hashes"))
    )
    lookup_df = collection.select("hash").distinct().withColumn("known", F.lit(True))
    joined_df = salted_join(
        sampled_df.select("serial", F.explode("hashes").alias("hash")),
        lookup_df,
        "hash",
    )
    scores_df = joined_df.groupBy("serial").agg(
        (F.count("known") / F.count("*")).alias("containment")
    )
    return sampled_df.join(scores_df, "serial", "left").select(
        "doc_id", F.size("hashes").alias("n_hashes"), "containment"
    )


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Encode the sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(as_column(sketch), lambda value: F.lpad(F.hex(value), 16, "0")),
            "",
        )
    )


def _sampled_hashes(fraction: float) -> Column:
    """Return a text's sketch without the fallback minimum hash used when none is below the threshold."""
    return F.filter(
        scaled_sketch("text", fraction),
        lambda value: value <= _hash_threshold(fraction),
    )


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return int(fraction * 2**63) - 1


def _compute_sketches(words: Words, shingle_words: int, max_hash: int) -> pa.ListArray:
    text_idx = words.owners
    first_shingle_end = words.offsets[:-1] + np.minimum(words.counts, shingle_words) - 1
    is_complete = np.arange(len(text_idx)) >= first_shingle_end[text_idx]
    hashes = (words.ngrams(shingle_words)[-1][is_complete] >> 1).view(np.int64)
    text_idx = text_idx[is_complete]

    min_hashes = np.full(len(words.counts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_idx, hashes)
    retained = np.flatnonzero(hashes <= np.maximum(min_hashes, max_hash)[text_idx])
    retained = retained[np.lexsort([hashes[retained], text_idx[retained]])]
    retained = retained[
        run_start_mask(hashes[retained]) | run_start_mask(text_idx[retained])
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx[retained], np.arange(len(words.offsets))),
        hashes[retained],
    )
