"""Point-in-time queries that avoid a cross join between queries and rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from inboxframe.distributed.checkpoints import checkpoint, materialize
from inboxframe.distributed.joins import (
    join_skewed_lookup,
    join_range,
    join_salted,
    lookup,
    filter_non_null_keys,
    prefilter_by_keys,
)
from inboxframe.distributed.ordered import (
    build_ordered_groups,
    previous_value,
    reverse_running_min,
    reverse_running_sum,
    running_count,
    running_sum,
)
from inboxframe.distributed.slicing import long_array

CELLS_PER_PAGE = 16
ROWS_PER_BUNDLE = 512
# Each multiple of this much text counts as one extra row towards the bundle size.
BYTES_PER_ROW = 1024

_BLOCK = ["_width", "_index"]
_SPAN = ["first_step", "last_step"]


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **values: Column,
) -> DataFrame:
    """As-of join: add to each row the minimum ``values`` over its key's events at or after it.

    Both inputs have the ``keys`` and ``order`` columns, and ``values`` are expressions over the
    events. The inputs are unioned into one timeline rather than joined, so the cost is linear.
    Rows with a null key match no event.
    """
    event_rows = filter_non_null_keys(events, keys).select(
        *keys,
        *order,
        lit(True).alias("_is_event"),
        *(value.alias(f"_event_{name}") for name, value in values.items()),
    )
    probes = df.withColumn("_is_event", lit(False))
    timeline = probes.unionByName(event_rows, allowMissingColumns=True)
    measures = {name: reverse_running_min(col(f"_event_{name}")) for name in values}
    joined = (
        build_ordered_groups(timeline, keys, [*order, "_is_event"]).add(**measures).rows
    )
    return joined.filter(~col("_is_event")).select(*df.columns, *values)


def number_with_probes(
    df: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ties: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add a per-key row ``number`` to ``df`` and a running row count ``seen`` to ``probes``.

    ``seen`` counts the rows at or before the probe. Both inputs have the ``keys`` and ``order``
    columns, and ``ties`` lists the tie-breakers for ``df``. Keys without a probe are dropped.
    ``join_range`` can then fetch the rows counted for each probe.
    """
    timeline = df.withColumn("_is_probe", lit(False)).unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    is_data_row = ~col("_is_probe")
    groups = build_ordered_groups(timeline, keys, [*order, "_is_probe", *ties])
    probe_keys = probes.select(*keys).distinct()
    numbered = checkpoint(
        groups.add(only=probe_keys, number=running_count(is_data_row)).rows
    )
    return (
        numbered.filter(is_data_row).select(*df.columns, "number"),
        numbered.filter(~is_data_row).select(
            *probes.columns, col("number").alias("seen")
        ),
    )


def get_last_active_rows(
    spans: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: int,
    projections: dict[str, Column] | None = None,
    above: str | None = None,
) -> DataFrame:
    """For each query, return the last ``limit`` rows of its key that are active at its ``step``.

    Steps run from 1 to ``steps``, with at most one query each, and a span is active from
    ``first_step`` through ``last_step``. The result has the remaining columns of both inputs, plus
    ``recency`` and ``position`` as in ``OrderedGroups.last``. ``projections`` are evaluated once
    per span and replace its columns. If ``above`` names one of them, the output column ``above``
    holds its value from the query's next more recent row.

    The result can be far larger than either input, so it is neither shuffled nor materialized
    here. Spans are sorted once and packed into bundles of adjacent rows. Counts alone determine
    which bundles a query reads and its row offset in each. Bundles are exploded lazily.
    """
    bundle_keys = [*keys, "_bundle"]
    projections = projections or {
        name: col(name) for name in spans.drop(*keys, *_SPAN).columns
    }
    bundles = materialize(_bundle_spans(spans, keys, order, projections), "bundles")
    reads = materialize(
        _plan_bundle_reads(bundles, queries, keys, steps), "bundles-read"
    )
    count = col("_count")
    limit = col("limit")
    step = col("step")
    measures = {"_through": running_sum(count), "_onward": reverse_running_sum(count)}
    arrays = {name: col("_rows")[name] for name in projections}
    if above is not None:
        values = bundles.select(*bundle_keys, arrays[above].alias("_values")).hint(
            "merge"
        )
        bundle_ends = lookup(reads, values, bundle_keys, "inner").withColumn(
            "_end", get("_values", "_end")
        )
        reads = materialize(bundle_ends.drop("_values"), "bundle-ends")
        measures["_above"] = previous_value(col("_end"))
        arrays["above"] = concat(F.array("_above"), arrays[above])
    query_params = queries.drop(*keys)
    ordered_reads = build_ordered_groups(reads, ["step"], ["_bundle"]).add(
        only=query_params.hint("merge"), **measures
    )
    offset = col("_through") - count
    row_index = col("_at")
    required_reads = materialize(
        ordered_reads.rows.filter(offset < limit).drop("_end"), "bundles-wanted"
    )
    active_rows = F.filter(
        "_rows", lambda row: step.between(row["first_step"], row["last_step"])
    )
    zipped = arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    within_limit = F.slice(zipped, 1, least(count, limit - offset).cast("int"))
    # Both sides are small but expensive to expand, so force a shuffle to distribute the work.
    return (
        lookup(required_reads, bundles.hint("merge"), bundle_keys, "inner")
        .withColumn("_rows", active_rows)
        .select("*", posexplode_outer(within_limit).alias("_at", "_row"))
        .select(
            *queries.drop("limit").columns,
            "_row.*",
            (offset + row_index + 1).alias("recency"),
            (least(limit, offset + col("_onward")) - offset - row_index).alias(
                "position"
            ),
        )
    )


def get_max_active_value(
    spans: DataFrame, queries: DataFrame, keys: Sequence[str], value: str, steps: int
) -> DataFrame:
    """For each distinct query, return the maximum ``value`` of its key's spans active at ``step``.

    Steps are grouped into pages of ``CELLS_PER_PAGE`` cells, and each page is one cell at the next
    width. A span decomposes into cells in at most two pages per width, and each page is aggregated
    to one row of maxima, so a query reads only one row per width. Keys are matched null-safely.
    """
    page_keys = [*keys, "_width", "_page"]
    width = col("_width")
    widths = [CELLS_PER_PAGE**level for level in range(max(steps.bit_length(), 1))]
    exploded_widths = explode(long_array([w for w in widths if w <= max(steps, 1)]))
    low = ceil((col("first_step") - 1) / width)
    high = floor(col("last_step") / width) - 1
    boundary_pages = array_distinct(
        F.array(*(floor(cell / CELLS_PER_PAGE) for cell in (low, high)))
    )
    first_cell = col("_page") * CELLS_PER_PAGE
    cell_conditions = (
        lit(i).between(col("_low"), col("_high")) for i in range(CELLS_PER_PAGE)
    )
    maxima = (
        spans.withColumn("_width", exploded_widths)
        .filter(low <= high)
        .withColumn("_page", explode(boundary_pages))
        .withColumns({"_low": low - first_cell, "_high": high - first_cell})
        .groupBy(page_keys)
        .agg(
            F.array(*(F.max(when(cond, col(value))) for cond in cell_conditions)).alias(
                "_maxima"
            )
        )
    )
    cell = floor((col("step") - 1) / width)
    query_pages = queries.withColumn("_width", exploded_widths)
    query_pages = query_pages.withColumn("_page", floor(cell / CELLS_PER_PAGE))
    max_value = F.max(get("_maxima", (cell - first_cell).cast("int"))).alias(value)
    return (
        join_salted(query_pages, maxima, page_keys, "left")
        .groupBy(queries.columns)
        .agg(max_value)
    )


def join_active_spans(spans: DataFrame, queries: DataFrame, steps: int) -> DataFrame:
    """Join each query to the spans active at its ``step``, without generating other pairs."""
    pairs = join_skewed_lookup(
        _explode_span_blocks(spans, steps),
        _explode_query_blocks(queries, steps),
        _BLOCK,
    )
    return pairs.filter(isnotnull("step")).drop(*_BLOCK)


def _bundle_spans(
    spans: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    projections: dict[str, Column],
) -> DataFrame:
    """Pack each key's spans into ``_rows`` arrays, ordering rows and ``_bundle`` last span first."""
    string_columns = (name for name, dtype in spans.dtypes if dtype == "string")
    text_bytes = sum(
        (zeroifnull(octet_length(name)) for name in string_columns), lit(0).cast("long")
    )
    row_weight = 1 + floor(text_bytes / BYTES_PER_ROW)
    ordered_spans = (
        build_ordered_groups(spans, keys, order)
        .add(_place=reverse_running_sum(row_weight))
        .rows
    )
    row = struct(*_SPAN, *(value.alias(name) for name, value in projections.items()))
    sorted_rows = sort_array(collect_list(struct("_place", row.alias("row"))))
    bundle_id = floor((col("_place") - 1) / ROWS_PER_BUNDLE).alias("_bundle")
    return ordered_spans.groupBy(*keys, bundle_id).agg(
        sorted_rows["row"].alias("_rows")
    )


def _plan_bundle_reads(
    bundles: DataFrame, queries: DataFrame, keys: Sequence[str], steps: int
) -> DataFrame:
    """Return the active rows' ``_count`` and last index ``_end`` per ``step`` and ``_bundle``.

    Steps are covered by aligned blocks of every power-of-two width. A span decomposes into at most
    two blocks per width, and a step falls in one block per width. Each block's rows are therefore
    counted by bundle once, and each query only sums the leading bundles of a few blocks.
    Bundles entirely beyond a query's limit may be missing or undercounted.
    """
    block_keys = [*keys, *_BLOCK]
    count = col("_count")
    query_blocks = _explode_query_blocks(
        queries.select(*keys, "step", "limit").filter(col("limit") > 0), steps
    )
    block_limits = materialize(
        query_blocks.groupBy(block_keys).agg(F.max("limit").alias("_depth")), "depths"
    )
    span_bounds = arrays_zip(*(col("_rows")[bound].alias(bound) for bound in _SPAN))
    spans = bundles.select(*keys, "_bundle", posexplode_outer(span_bounds)).select(
        "*", "col.*"
    )
    span_blocks = prefilter_by_keys(
        _explode_span_blocks(spans, steps), block_limits.select(block_keys)
    )
    counts = span_blocks.groupBy(*block_keys, "_bundle").agg(
        F.count("*").alias("_count"), F.max("pos").alias("_end")
    )
    ranked = build_ordered_groups(
        materialize(counts, "block-counts"), block_keys, ["_bundle"]
    ).add(
        only=block_limits.hint("merge"),
        _rank=running_count(),
        _through=running_sum(count),
    )
    leading_bundles = materialize(
        ranked.rows.filter(col("_through") - count < col("_depth")), "heads"
    )
    bounded_queries = _with_search_bounds(
        query_blocks, leading_bundles, block_keys
    ).hint("merge")
    return (
        join_range(
            bounded_queries, leading_bundles, block_keys, "_rank", lit(1), col("_reach")
        )
        .filter(isnull("_ceiling") | (col("_bundle") <= col("_ceiling")))
        .groupBy(*keys, "step", "_bundle")
        .agg(F.sum(count).alias("_count"), F.max("_end").alias("_end"))
    )


def _with_search_bounds(
    query_blocks: DataFrame, leading_bundles: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Add each query's upper bounds: ``_reach`` on rank per block and ``_ceiling`` on bundle ID.

    Each block has a sparse index of its last bundle and the bundles holding rows 1, 2, 4 and so
    on. A block that satisfies a query's limit on its own also bounds the query's other blocks.
    """
    cumulative_count = col("_through")
    offset = cumulative_count - col("_count")
    is_index_entry = (cumulative_count.bitwiseXOR(offset) > offset) | (
        cumulative_count >= col("_depth")
    )
    index_entries = sort_array(
        collect_list(when(is_index_entry, struct("_through", "_rank", "_bundle")))
    )
    sparse_index = leading_bundles.groupBy(block_keys).agg(
        F.max("_rank").alias("_size"), index_entries.alias("_rungs")
    )
    cutoff = get(F.filter("_rungs", lambda entry: entry["_through"] >= col("limit")), 0)
    # Spark estimates ``query_blocks`` at one row per query and would otherwise broadcast it.
    bounded_queries = lookup(
        query_blocks.hint("merge"), sparse_index, block_keys, "inner"
    ).select(
        *block_keys,
        "step",
        coalesce(cutoff["_rank"], "_size").alias("_reach"),
        F.min(cutoff["_bundle"]).over(Window.partitionBy("step")).alias("_ceiling"),
    )
    return materialize(bounded_queries, "reading")


def _widths(steps: int) -> list[int]:
    return [1 << level for level in range(steps.bit_length() + 1)]


def _explode_query_blocks(queries: DataFrame, steps: int) -> DataFrame:
    """Explode each query into one row per aligned block containing its step."""
    query_widths = queries.withColumn("_width", explode(lit(_widths(steps))))
    return query_widths.withColumn("_index", floor((col("step") - 1) / col("_width")))


def _explode_span_blocks(spans: DataFrame, steps: int) -> DataFrame:
    """Explode each span into one row per maximal aligned block it contains."""
    widths = _widths(steps)
    # No query follows the last step, so spans that reach it can extend to the widest block's end.
    end = when(col("last_step") < steps, col("last_step")).otherwise(widths[-1])
    low = ceil((col("first_step") - 1) / col("_width"))
    high = floor(end / col("_width"))
    boundary_blocks = F.array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    return (
        spans.withColumn("_width", explode(lit(widths)))
        .filter(low < high)
        .withColumn("_index", explode(boundary_blocks))
        .filter(isnotnull("_index"))
        .drop("first_step", "last_step")
    )
