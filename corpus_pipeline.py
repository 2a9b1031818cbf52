"""Turn raw documents into training tokens: quality filtering, exact and near deduplication, mixing and tokenization.

    spark-submit --py-files termcast.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py FOLDER OUTPUT

Each stage takes a session, the output of the previous stage, and the input table directory. All stages except the
last preserve the input columns, whatever their names. Null text is treated as empty, a null id or source is treated
as a regular value, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.llm import jobs
from termcast.llm.exact_dedup import drop_exact_duplicates
from termcast.llm.mixing import mix_sources
from termcast.llm.simhash import drop_near_duplicates
from termcast.session import build_session
from termcast.sources.scratch import keeps_only_result, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Duplicate rows get the same result; without labels, all rows are kept."""
    return jobs.train_quality_classifier(docs, sf_dir).keep_good(
        docs, jobs.QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash (3-word shingles, Hamming distance <= 2) and keep one row with the smallest id each."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so word counts follow the source weights. Upsampled rows keep their id."""
    return mix_sources(docs, jobs.cyclic_source_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids`, the `decoded` text and `n_tokens` for every row, including duplicates."""
    encoded_df = docs.select(
        "doc_id",
        "source",
        jobs.load_tokenizer(spark).encode_and_decode("text").alias("coded"),
    )
    return encoded_df.select(
        "doc_id",
        "source",
        "coded.*",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", balance_sources),
    ("bpe_encoding", tokenize),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet table for the tokens")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
