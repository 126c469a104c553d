"""From raw documents to token ids: clean, deduplicate, redact, mix and encode.

Each stage writes its output as Parquet and the next stage reads it back, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns,
including extra columns of any name. All stages accept nulls in any column and duplicate rows,
process text without truncation, and return an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from inboxframe.llm import bpe, mixing
from inboxframe.llm.corpus import adds_columns, read_corpus
from inboxframe.llm.pii import find_personal_data, redact_spans
from inboxframe.llm.quality_rules import apply_quality_rules
from inboxframe.llm.simhash import SimHash, drop_near_duplicates
from inboxframe.session import build_session
from inboxframe.sources.tables import resolve_output_folder, write_table


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents.

    Every line is checked regardless of document length. Duplicate rows are treated identically.
    """
    return _clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Fingerprints cover the full text. Null and empty texts form one group, as do duplicate rows.
    """
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=2))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged.

    The full text is scanned regardless of length, and null text stays null.
    """
    return _redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample whole documents to match the default source weights.

    Copies keep their id. A null source is its own group, and null text counts as zero words.
    """
    targets = mixing.with_targets(
        mixing.assign_weights_round_robin(mixing.source_sizes(docs))
    )
    return mixing.mix(docs, targets)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and the text decoded from them.

    Null text is treated as empty. Long texts are not truncated, and duplicate rows are preserved.
    """
    return bpe.round_trip(docs)


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact),
    ("mix_sources", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``output`` under the stage name."""
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


@adds_columns(reads=["text", "n_chars"], writes=[])
def _clean_documents(docs: DataFrame) -> DataFrame:
    return _replace_text(apply_quality_rules(docs).filter("kept"), col("clean_text"))


@adds_columns(reads=["doc_id", "text", "n_chars"], writes=[])
def _redact_documents(docs: DataFrame) -> DataFrame:
    return _replace_text(
        find_personal_data(docs), redact_spans(col("text"), col("spans"))
    )


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text column and recompute ``n_chars`` for rows whose text changed."""
    new_text = col("_new_text")
    n_chars = when(new_text != col("text"), length(new_text)).otherwise(col("n_chars"))
    return docs.withColumn("_new_text", text).withColumns(
        {"text": new_text, "n_chars": n_chars}
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result of every stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)
