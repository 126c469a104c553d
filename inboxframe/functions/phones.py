"""Phone numbers are stored as ``+1`` and ten digits, short codes as five or six bare digits."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    replace,
    substr,
    substring,
    when,
)

COUNTRY_PREFIX = "+1"
MAX_PREFIXED_SHORT_CODE_LENGTH = 8
PUNCTUATION = " -()"


def short_code_key(phone: Column) -> Column:
    """Strip the country prefix from a value of at most short-code length, even if non-numeric."""
    is_short = phone.startswith(COUNTRY_PREFIX) & (
        length(phone) <= MAX_PREFIXED_SHORT_CODE_LENGTH
    )
    return when(is_short, substr(phone, lit(len(COUNTRY_PREFIX) + 1))).otherwise(phone)


def canonical_number(phone: Column) -> Column:
    """Normalize a phone number's punctuation and prefix to the stored format."""
    stripped = reduce(lambda acc, char: replace(acc, lit(char)), PUNCTUATION, phone)
    # Check the length first so that nearly all rows skip the regex.
    needs_prefix = octet_length(stripped).isin(10, 11) & stripped.rlike(
        r"\A1?[0-9]{10}\z"
    )
    prefixed = concat(lit(COUNTRY_PREFIX), substring(stripped, -10, 10))
    return when(needs_prefix, prefixed).otherwise(short_code_key(stripped))


def is_well_formed(phone: Column) -> Column:
    """Check whether the value is exactly a full number or a short code. Never null."""
    return phone.isNotNull() & phone.rlike(r"\A(\+1[0-9]{10}|[0-9]{5,6})\z")
