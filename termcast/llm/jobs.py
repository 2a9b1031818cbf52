"""Corpus jobs. Each applies one operator to a table in a folder and returns a report with one row per input row.

The tables are `documents.parquet` (`doc_id`, `text`, `lang`, `source`), `labels.parquet` (`doc_id`, `quality`) and
`pages.parquet` (`page_id`, `url`, `html`).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.llm.bpe import BpeTokenizer
from termcast.llm.columns import in_fold, utf8_bytes
from termcast.llm.exact_dedup import exact_duplicates
from termcast.llm.html_text import extract_visible_text
from termcast.llm.language_model import (
    NGRAM_ORDER,
    score_documents,
    train_language_model,
)
from termcast.llm.mixing import plan_mix
from termcast.llm.quality import QualityModel, fit_quality_model
from termcast.llm.secret_scan import (
    FALSE_DISCOVERY_RATE,
    PATTERNS,
    RANDOM,
    with_secrets,
)
from termcast.llm.sharding import assign_shards
from termcast.llm.simhash import HAMMING_RADIUS, SHINGLE_WORDS, near_duplicates
from termcast.llm.sketches import SAMPLE_FRACTION, scaled_sketch
from termcast.operators.ordering import with_exclusive_cumsum
from termcast.sources.scratch import keeps_only_result, materialize

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"

# Folds held out from training, so that each model's report includes an out-of-sample evaluation.
QUALITY_HOLDOUT, LANGUAGE_HOLDOUT = 0, 1


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def train_quality_classifier(docs_df: DataFrame, folder: str) -> QualityModel:
    """Train a quality classifier on the documents and the labels in `folder`, excluding the holdout fold."""
    return fit_quality_model(
        docs_df,
        read_table(docs_df.sparkSession, folder, "labels").filter(
            ~in_fold(QUALITY_HOLDOUT)
        ),
    )


def cyclic_source_weights(docs_df: DataFrame) -> DataFrame:
    """Assign repeating weights 1, 2, 3 to the sources, sorted by code point with nulls last."""
    sources_df = materialize(docs_df.select(F.col("source").cast("string")).distinct())
    ranked_df = with_exclusive_cumsum(
        sources_df, [F.asc_nulls_last("source")], {"place": F.lit(1)}
    )
    return ranked_df.selectExpr("source", "place % 3 + 1 AS weight")


def load_tokenizer(spark: SparkSession, path: str | None = None) -> BpeTokenizer:
    """Load the tokenizer from `path`, defaulting to `TOKENIZER_FILE` under $TOKENIZER_DIR."""
    return BpeTokenizer(
        spark, path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep in each group."""
    return exact_duplicates(read_table(spark, folder).select("doc_id", "text")).drop(
        "row_hash"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each web page."""
    texts_df = read_table(spark, folder, "pages").select(
        "page_id", "url", extract_visible_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def simhash_dedup(
    spark: SparkSession,
    folder: str,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicates(
        read_table(spark, folder).select("doc_id", "text"), shingle_words, radius
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("row_hash")


def hilbert_shards(spark: SparkSession, folder: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size.

    `law` names the balancing criterion. Changing the shard count requires full resharding, so `grown_shard`
    is always null. Null text has the same size and checksum as an empty string.
    """
    stats_cols = {
        "size": F.length(utf8_bytes()).cast("long") + 1,
        "text_crc32": F.crc32(utf8_bytes()),
    }
    metadata_df = (
        read_table(spark, folder)
        .withColumns(stats_cols)
        .select("doc_id", *stats_cols, "lang", "source")
    )
    return assign_shards(metadata_df, ["lang", "source", "size"], n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


@keeps_only_result
def lm_scores(spark: SparkSession, folder: str, order: int = NGRAM_ORDER) -> DataFrame:
    """Compute each document's probability and perplexity under an n-gram model trained on 80% of the corpus."""
    docs_df = read_table(spark, folder)
    model = train_language_model(docs_df.filter(~in_fold(LANGUAGE_HOLDOUT)), order)
    return score_documents(docs_df, model).select(
        "doc_id",
        in_fold(LANGUAGE_HOLDOUT).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_sketches(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Compute each document's threshold-scaled sketch."""
    return read_table(spark, folder).select(
        "doc_id", scaled_sketch("text", fraction).alias("sketch")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many times each document is sampled into a corpus-sized mix with cyclic source weights."""
    docs_df = read_table(spark, folder).select("doc_id", "text", "source")
    return plan_mix(docs_df, cyclic_source_weights(docs_df)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Predict each document's probability of being high quality, using a classifier trained on 80% of the labels."""
    docs_df = read_table(spark, folder)
    scored_df = train_quality_classifier(docs_df, folder).with_score(docs_df)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        in_fold(QUALITY_HOLDOUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_scan(
    spark: SparkSession, folder: str, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Report each document's secrets as kind:start:end spans. `base_sha256` hashes only the pattern-matched spans."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_secrets(read_table(spark, folder), "text", false_discovery_rate).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded text."""
    round_trip_col = (
        load_tokenizer(spark, tokenizer_file).encode_and_decode("text").alias("coded")
    )
    encoded_df = read_table(spark, folder).select("doc_id", round_trip_col)
    return encoded_df.select(
        "doc_id",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        F.sha2(
            F.array_join(F.col("coded.token_ids").cast("array<string>"), " "), 256
        ).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
