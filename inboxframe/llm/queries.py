"""Queries that run corpus operators on a data directory and return compact reports.

Reports contain digests instead of texts and ids, so runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
)

from inboxframe.llm import bpe, minhash, mixing, whitening
from inboxframe.llm.corpus import read_corpus
from inboxframe.llm.pii import find_personal_data
from inboxframe.llm.pii_mentions import BASE_KINDS, DISCOVERED, SECRET
from inboxframe.llm.quality_classifier import score_quality
from inboxframe.llm.quality_rules import apply_quality_rules
from inboxframe.llm.simhash import near_duplicate_groups
from inboxframe.llm.suffix_dedup import remove_repeated_passages
from inboxframe.llm.token_store import TokenStore
from inboxframe.sources.tables import resolve_output_folder

END_OF_DOCUMENT_ID = 1
# Embeddings are reported in fixed point so that their sums and deviations are exact.
FIXED_POINT_SCALE = 1024
FIXED_POINT_ZERO = 100_000


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of both results."""
    return bpe.round_trip(_texts(spark, data_dir), tokenizer, packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with the default weights, and report the sampled word count per document."""
    docs = read_corpus(spark, data_dir)
    targets = mixing.with_targets(
        mixing.assign_weights_round_robin(mixing.source_sizes(docs))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    sampled_df = mixing.draw_copies(docs, targets)
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with classifiers co-trained from the ``labels`` table."""
    return score_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII matches by kind, and list its spans as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    base_kinds = [kind.name for kind in BASE_KINDS]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(base_kinds))
    return find_personal_data(_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED),
        count_spans(SECRET.name),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and report removal stats per document."""
    return remove_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality rules."""
    return apply_quality_rules(_texts(spark, data_dir)).drop("text", "clean_text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex-encoded fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write a token store, look up each document by key, and report its offset and checksum."""
    output_dir = resolve_output_folder(spark, output, "stored_tokens")
    store = TokenStore.write(
        _texts(spark, data_dir), output_dir, END_OF_DOCUMENT_ID, tokenizer
    )
    tokens_df = store.lookup(store.keys(), packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def minhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Report each document's shingle count and near-duplicate group."""
    return minhash.near_duplicate_groups(
        _texts(spark, data_dir), minhash.MinHash(shingle_words)
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Whiten all valid embeddings, and report one row per vector and component.

    ``deviation`` is null if it overflows a long, which only happens with millions of vectors.
    ``wide_deviation`` holds the same value as a decimal.
    """
    scaled = whitening.to_fixed_point(
        col("embedding"), FIXED_POINT_SCALE, FIXED_POINT_ZERO
    )
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", scaled.alias("embedding")
    )
    model = whitening.fit_whitening(vectors, components)
    whitened = whitening.whiten(vectors, model)
    deviation = whitening.squared_deviation(col("embedding"), model.moments)
    explained_variance = lit(model.explained.tolist()).cast("array<double>")
    return (
        whitened.withColumn("wide_deviation", deviation)
        .select("vec_id", "wide_deviation", posexplode("whitened"))
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            lit(model.moments.count).cast("long").alias("n"),
            col("wide_deviation").try_cast("long").alias("deviation"),
            col("col").alias("whitened"),
            get(explained_variance, col("pos")).alias("explained"),
            lit(whitening.identity_error(whitened)).alias("identity_error"),
            "wide_deviation",
        )
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")
