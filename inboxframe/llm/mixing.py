"""Mix sources to target weights by upsampling and downsampling their documents.

Call ``source_sizes``, assign each source a ``weight``, then call ``with_targets`` and ``mix``. The
sources table stays a DataFrame throughout, so it scales to high-cardinality sources like web hosts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import join_salted
from inboxframe.distributed.ordered import sort_with_position
from inboxframe.llm.corpus import (
    WORD_PATTERN,
    adds_columns,
    count_matches,
    text_or_empty,
    deterministic_uniform,
)

DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)


def source_sizes(docs: DataFrame) -> DataFrame:
    """Count words per ``source`` (including null) as ``source_size``. Null text counts as empty."""
    sizes = (
        docs.select("source", "text")
        .groupBy("source")
        .agg(F.sum(_size()).alias("source_size"))
    )
    return materialize(sizes, "source-sizes")


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    ranked = sort_with_position(sources, [asc_nulls_last("source")]).rows
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked.withColumn("weight", get(lit(list(weights)), weight_index)).drop(
        "position"
    )


def with_targets(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Allocate ``share`` of all words by ``weight``, adding each source's ``target`` and ``rate``.

    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed
    among the other sources until none exceeds its cap. Sources with no words or no positive weight
    get a target of zero. If every source is capped, the mix is smaller than requested.
    """
    if share < 0 or max_repeats < 0:
        raise ValueError("share and max_repeats must not be negative")
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    words_per_weight, sources_at_limit = 0.0, None
    while True:
        is_at_limit = weight * words_per_weight >= size * max_repeats
        stats = sources.agg(
            count_if(is_at_limit).alias("at_limit"),
            F.sum(size).alias("all_words"),
            F.sum(when(is_at_limit, size).otherwise(0)).alias("limited_words"),
            F.sum(when(~is_at_limit, weight)).alias("free_weight"),
        ).first()
        if stats.at_limit == sources_at_limit or not stats.free_weight:
            break
        remaining_budget = stats.all_words * share - stats.limited_words * max_repeats
        words_per_weight = max(words_per_weight, remaining_budget / stats.free_weight)
        sources_at_limit = stats.at_limit
    target = least(size * max_repeats, weight * words_per_weight)
    rate = least(zeroifnull(try_divide(target, size)), lit(max_repeats))
    return materialize(
        sources.withColumns({"target": target, "rate": rate}), "source-targets"
    )


@adds_columns(
    reads=["doc_id", "text", "source"],
    writes=["size", "source_size", "target", "copies"],
)
def draw_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's word count (``size``) and the number of ``copies`` to include in the mix.

    ``copies`` is the source's rate rounded down, plus one with probability equal to the fractional
    part. Sampling uses a hash of the seed, ID and text, any of which may be null. Results are thus
    reproducible under any partitioning, and duplicate rows are each counted and sampled identically.
    Sources missing from ``targets`` get no copies. Text is never truncated, empty input produces an
    empty result, and other columns pass through unless they share a name with an output column.
    """
    rates = targets.select("source", "source_size", "target", "rate")
    rate = zeroifnull("rate")
    has_extra_copy = deterministic_uniform(seed, "doc_id", "text") < rate - floor(rate)
    return join_salted(
        docs.withColumn("size", _size()), rates, ["source"], "left"
    ).withColumn("copies", floor(rate) + has_extra_copy.cast("long"))


@adds_columns(reads=["doc_id", "text", "source"], writes=[])
def mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row by its ``draw_copies`` count, preserving all columns regardless of name."""
    one_per_copy = array_repeat(lit(True), col("copies").cast("int"))
    return draw_copies(docs, targets, seed).withColumn("_copy", explode(one_per_copy))


def _size() -> Column:
    return count_matches(text_or_empty(), WORD_PATTERN)
