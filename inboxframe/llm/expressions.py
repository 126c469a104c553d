"""Helpers that keep SQL expressions over long strings and arrays close to linear time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    substr,
    transform,
    zeroifnull,
)

BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` in ``body`` so Spark evaluates it once, not per reference or array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns without downstream filters re-evaluating it."""
    return df.select("*", inline(F.array(struct)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda total, index: combine(total, zeroifnull(get(acc, index - offset))),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(steps, array, scan_step)

    return let(values, scan)


def text_blocks(text: Column) -> Column:
    """Split text into blocks for ``block_substring``, as a plain substring scans from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)


def block_substring(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)``, using zero-based code point offsets."""
    first_block, last_block = (
        (position / BLOCK_CHARS).cast("int") for position in (start, end)
    )
    block_text = array_join(
        transform(sequence(first_block, last_block), lambda i: get(blocks, i)), ""
    )
    return substr(block_text, start % BLOCK_CHARS + 1, end - start)
