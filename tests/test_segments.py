"""Tests for SMS segment counts at the GSM-7 and UCS-2 length boundaries."""

from pyspark.sql.functions import col, explode, lit, struct

from inboxframe.functions.segments import is_wide, segment_count

# Message text -> (requires UCS-2, segment count).
EXPECTED = {
    "": (False, 1),
    "a" * 160: (False, 1),
    "é" * 161: (False, 2),
    "\n" * 306: (False, 2),
    "\r" * 307: (False, 3),
    "€" * 80: (False, 1),
    "^{}[]~|\\€\f" * 8 + "a": (False, 2),
    "a" * 152 + "€" + "a" * 152: (False, 3),
    "a" * 151 + "€" + "a" * 153: (False, 2),
    "`": (True, 1),
    "\t" + "€" * 69: (True, 1),
    "ç" * 71: (True, 2),
    "😀" * 35: (True, 1),
    "😀" * 66: (True, 2),
    "😀" * 67: (True, 3),
    "a" + "😀" * 66 + "￿": (True, 2),
}


def test_encoding_and_segment_count_at_boundaries(spark):
    text_col = col("text")
    texts_df = spark.range(1).select(explode(lit(list(EXPECTED))).alias("text"))
    result_df = texts_df.select(
        text_col, struct(is_wide(text_col), segment_count(text_col, is_wide(text_col)))
    )
    assert dict(result_df.collect()) == EXPECTED
