"""Corpus pipeline: language filtering, deduplication, decontamination, source mixing and tokenization.

Every stage accepts full texts, null and duplicate values in any column, and empty input, with the results
documented by its operator. All stages but the last return complete rows, including any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptally.llm import decontamination, language, mixing, near_duplicates, queries
from shoptally.storage import materialize, scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the trained languages, such as null texts or texts without letters."""
    return language.filter_by_language_score(docs, queries.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each class of exact and near duplicates."""
    return near_duplicates.deduplicate_by_class(
        docs, near_duplicates.find_duplicate_classes(docs)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    leaks = decontamination.find_leaks(docs, queries.table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source reaches its target share of words."""
    return mixing.apply_mix_plan(docs, queries.build_mix_plan(docs))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write the token `store` and return the start offset, length and checksum of each document copy."""
    return queries.round_trip_token_digests(docs, store)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    Tokens are written to the new folder `store`, which defaults to one under `spark.checkpoint.dir`.
    """
    docs = queries.table(spark, sf_dir, "documents")
    with scratch_folder(spark, "pipeline") as scratch:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        return materialize(STAGES[-1][1](spark, docs, sf_dir, store))
