"""Shared helpers for corpus operators: table reads, tokenization, sampling and column handling."""

from collections.abc import Callable, Sequence
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from inboxframe.sources.tables import table_location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

type Operator = Callable[..., DataFrame]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_location(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("long")


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def adds_columns(
    reads: Sequence[str], writes: Sequence[str]
) -> Callable[[Operator], Operator]:
    """Isolate an operator from input columns that are not listed in ``reads``.

    Passthrough columns get temporary aliases so they cannot collide with intermediate columns. The
    output has the input columns followed by ``writes``, which replace inputs of the same name.
    """

    def decorator(operator: Operator) -> Operator:
        @wraps(operator)
        def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
            alias_to_name = {
                name if name in reads else f"_aside_{index}": name
                for index, name in enumerate(df.columns)
            }
            passthrough_cols = (
                col(alias).alias(name)
                for alias, name in alias_to_name.items()
                if name.lower() not in writes
            )
            return operator(df.toDF(*alias_to_name), *args, **kwargs).select(
                *passthrough_cols, *writes
            )

        return wrapper

    return decorator
