"""Queries that run the corpus operators on Parquet tables, given a Spark session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    regexp_extract,
    sha2,
    size,
    transform,
)

from shoptally.llm import (
    decontamination,
    language,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    repeated_lines,
    secret_scan,
    token_store,
    url_filter,
)
from shoptally.operators.joins import adaptive_join
from shoptally.storage import scratch_folder, create_work_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set excluded from language model training."""
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train the language identification model on labelled documents outside the holdout set."""
    return language.fit(docs.filter(~is_held_out(docs["doc_id"])))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Build a plan that allocates the total word count across sources, weighted 1, 2, 3, 1, ... in name order."""
    with scratch_folder(docs.sparkSession, "sizes") as scratch:
        sizes = mixing.compute_document_sizes(docs, scratch)
        return mixing.plan_mix(
            sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
        )


def round_trip_token_digests(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back and return each block's start, token count and checksum.

    `path` defaults to a new directory in the shared folder.
    """
    path = path or create_work_folder(docs.sparkSession, "token-store").path
    token_store.write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
    )
    tokens_df = token_store.read_tokens(docs.sparkSession, path)
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through rANS encoding and return each block's start, length and checksum."""
    return round_trip_token_digests(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by cosine similarity, excluding itself."""
    vectors = table(spark, data_dir, "embeddings")
    neighbours_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )
    return neighbours_df.sortWithinPartitions("query_id", "rank")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, identified by its smallest document id."""
    classes_df = near_duplicates.find_duplicate_classes(
        table(spark, data_dir, "documents")
    )
    return classes_df.select(
        "doc_id", "class_id", "class_size", (~col("is_first")).alias("is_duplicate")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and the position of the closest match."""
    docs = table(spark, data_dir, "documents")
    return decontamination.build_leak_report(
        docs, decontamination.find_leaks(docs, table(spark, data_dir, "benchmark"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: a count per base kind, a digest of those spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = table(spark, data_dir, "pages")
    text = main_text.main_text(main_text.fit_weights(pages), pages["html"])
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan_df = build_mix_plan(table(spark, data_dir, "documents"))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    cleaned_df = repeated_lines.remove_repeated_spans(
        table(spark, data_dir, "documents")
    )
    return cleaned_df.selectExpr(
        "*", "aggregate(removed, 0L, (sum, span) -> sum + span.words) AS removed_words"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's fraction of bad pages.

    A page maps to the document whose id ends its URL path. It is bad if that document is labelled toxic
    or low quality.
    """
    pages = table(spark, data_dir, "pages")
    doc_id = regexp_extract(
        url_filter.extract_path(pages["url"]), r"/(\d+)(?:/|\.\w+)?$", 1
    ).try_cast("long")
    page_docs_df = pages.select("url", doc_id.alias("doc_id")).filter(
        "doc_id IS NOT NULL"
    )
    labels_by_doc = table(spark, data_dir, "labels").groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    outcomes_df = adaptive_join(
        page_docs_df,
        labels_by_doc.agg(expr("max(greatest(quality = 0, toxic = 1)) AS bad")),
        ["doc_id"],
    )
    return url_filter.classify_urls(
        pages, url_filter.compute_host_reputation(pages, outcomes_df), URL_RULES
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = table(spark, data_dir, "documents")
    predictions_df = docs.select(
        "doc_id",
        language.predict_language(train_language_model(docs), docs["text"]).alias(
            "found"
        ),
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return predictions_df.select(
        "doc_id", held_out, col("found.lang").alias("lang_pred"), "found.score"
    )
