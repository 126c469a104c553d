"""Evaluate how well Order MinHash distinguishes a document's revision from a different document."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    length,
    lit,
    min_by,
    sha2,
    struct,
    xxhash64,
)

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.ordered import ascending
from inboxframe.distributed.slicing import SLICE, sort_key, with_slices
from inboxframe.llm.corpus import text_or_empty
from inboxframe.llm.order_minhash import (
    OrderMinHash,
    as_hex,
    signature_similarity,
    with_signatures,
)

_ORDER = ["doc_id", "text_hash"]


def compare_with_next(
    docs: DataFrame,
    edit_fn: Callable[[Column, Column], Column],
    config: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Compare each text's fingerprint with those of ``edit_fn(text, next_text)`` and the next text.

    Each output row has ``doc_id``, ``n_chars``, ``edited_sha256``, the original and edited
    fingerprints, and the original's similarity to the edited text (``near_edited``) and to the
    next text (``near_next``). Documents are ordered by id, nulls last, with ties broken by text
    hash, and the last document wraps around to the first. Text is never truncated, and null text
    is treated as empty. Duplicate rows are preserved, other columns are ignored, and empty input
    gives empty output.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    slice_window = Window.partitionBy(SLICE).orderBy("is_borrowed", *ascending(_ORDER))
    edited_text = edit_fn(col("text"), lead("text").over(slice_window))
    signatures_df = with_signatures(
        _with_successors(texts).withColumn("edited", edited_text),
        {"text": "signature", "edited": "edited_signature"},
        config,
    )
    signature = col("signature")
    edited_signature = col("edited_signature")
    summary_cols = {
        "n_chars": length("text").cast("long"),
        "edited_sha256": sha2("edited", 256),
    }
    return (
        signatures_df.withColumns(summary_cols)
        .withColumn("next_signature", lead(signature).over(slice_window))
        .filter(~col("is_borrowed"))
        .select(
            "doc_id",
            *summary_cols,
            as_hex(signature).alias("fingerprint"),
            as_hex(edited_signature).alias("edited_fingerprint"),
            signature_similarity(signature, edited_signature).alias("near_edited"),
            signature_similarity(signature, col("next_signature")).alias("near_next"),
        )
    )


def _with_successors(docs: DataFrame) -> DataFrame:
    """Range-partition the documents into slices, appending the next slice's first row to each.

    The overlap means the texts are shuffled only once. Only the slice ids, at most ``MAX_SLICES``
    of them, are moved to a single partition and broadcast.
    """
    sliced_df, _ = with_slices(
        docs.withColumn("text_hash", xxhash64("text")), [], _ORDER
    )
    first_row = min_by(struct(*_ORDER, "text"), sort_key(_ORDER)).alias("row")
    first_rows = materialize(sliced_df.groupBy(SLICE).agg(first_row), "first-rows")
    previous_slice = coalesce(
        lag(SLICE).over(Window.orderBy(SLICE)), F.max(SLICE).over(Window.partitionBy())
    )
    slice_map = broadcast(
        first_rows.select(SLICE).withColumn("borrower", previous_slice)
    )
    overlap_df = first_rows.join(slice_map, SLICE).select(
        "row.*", col("borrower").alias(SLICE)
    )
    return sliced_df.withColumn("is_borrowed", lit(False)).unionByName(
        overlap_df.withColumn("is_borrowed", lit(True))
    )
