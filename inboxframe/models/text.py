"""Text features shared by the models."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all

TERM_BUCKETS = 4096

_TERM_PATTERN = r"\p{L}+|[?!$%]"


def terms(message: Column) -> Column:
    """Tokenize a message into lowercase words and ``?!$%`` symbols. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(message, lit(""))), lit(_TERM_PATTERN), 0)
