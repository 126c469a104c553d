"""Exact substring deduplication: remove long passages that also occur in an earlier document."""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    isnotnull,
    lit,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
)

from inboxframe.distributed.checkpoints import materialize, new_scratch_path
from inboxframe.distributed.joins import lookup
from inboxframe.llm.suffix_arrays import SuffixArrays
from inboxframe.llm.suffix_index import TEXT_BYTES_PER_SHARD, SuffixIndex
from inboxframe.llm.workers import slices, iter_utf8_bytes
from inboxframe.sources.folders import Folder

_KEY = ["doc_id", "variant"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    arrays: SuffixArrays = SuffixArrays(),
    batches: int = 4,
    shard_bytes: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Remove every substring of ``match_bytes`` bytes also found in a document with a smaller id.

    The corpus is added to a ``SuffixIndex`` in ``batches`` id ranges, and only one range is
    shuffled at a time. The number of batches does not affect the result. Each output row has the
    ``doc_id``, the UTF-8 length ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes.
    ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Texts are matched without truncation or normalization, and null text is treated as empty.
    Repeats within a document are retained. Rows with the same id are all returned and are not
    deduplicated against each other. Rows with a null id are returned but excluded from matching.
    Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    all_docs, distinct_docs = _with_variants(
        docs.select(col("doc_id").cast("long"), "text")
    )
    index_path = new_scratch_path(spark, "suffix-index")
    index = SuffixIndex.create(
        distinct_docs, index_path, arrays=arrays, shard_bytes=shard_bytes
    )
    spans = reduce(
        DataFrame.union, map(index.add, _split_by_id_range(distinct_docs, batches))
    )
    Folder(spark, index_path).remove()
    spans_by_text = spans.groupBy(_KEY).agg(
        collect_set(array("start", "end")).alias("spans")
    )
    joined = lookup(all_docs, materialize(spans_by_text, "spans-by-text"), _KEY)
    return joined.withColumn("spans", sort_array("spans")).mapInArrow(
        _remove_spans_from_batches, _RESULT_SCHEMA
    )


def _with_variants(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``variant`` column, and return all rows and the distinct rows with a non-null id.

    The variant is 0 for a unique id, which adds no index overhead, and a text hash otherwise.
    """
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1"), "shared-ids"
    )
    if duplicate_ids.isEmpty():
        all_docs = distinct_docs = docs.withColumn("variant", lit(0).cast("long"))
    else:
        has_dup_id = isnotnull("count")
        variant = when(has_dup_id, xxhash64("text")).otherwise(0)
        all_docs = lookup(docs, duplicate_ids, ["doc_id"]).withColumn(
            "variant", variant
        )
        distinct_docs = all_docs.filter(~has_dup_id).union(
            all_docs.filter(has_dup_id).distinct()
        )
    return all_docs.drop("count"), distinct_docs.filter(isnotnull("doc_id"))


def _split_by_id_range(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the documents into at most ``n_batches`` ascending id ranges of similar size."""
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles = docs.agg(percentile_approx("doc_id", fractions)).first()[0] or []
    doc_id = col("doc_id")
    bounds = sorted(set(quantiles[:-1]))
    is_above = [lit(True), *(doc_id > bound for bound in bounds), lit(False)]
    return [
        docs.filter(above_low & ~above_high)
        for above_low, above_high in pairwise(is_above)
    ]


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = list(iter_utf8_bytes(batch["text"]))
        removed = [
            _merge_sorted_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed, _SPANS_TYPE),
                "kept": pa.array(map(_remove_byte_ranges, texts, removed), pa.binary()),
            }
        )


def _merge_sorted_spans(sorted_spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_byte_ranges(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    padded_runs = [(0, 0), *runs, (len(text), len(text))]
    return b"".join(text[end:start] for (_, end), (start, _) in pairwise(padded_runs))
