"""Billable SMS segment counts, following 3GPP TS 23.038 and TS 23.040."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_count, regexp_replace, when

# Non-ASCII characters in the GSM-7 alphabet and its extension table.
GSM7_NON_ASCII_CHARS = "£¥èéùìòÇØøÅåΔΦΓΛΩΠΨΣΘΞÆæßÉ¤¡ÄÖÑÜ§¿äöñüà€"

_NON_GSM7_PATTERN = rf"[^\n\r\f\x20-\x5F\x61-\x7E{GSM7_NON_ASCII_CHARS}]"


@dataclass(frozen=True)
class Encoding:
    """Segment capacities of an SMS encoding, in code units.

    ``alone`` is the single-segment capacity and ``chained`` the per-segment capacity of a multipart
    message. ``doubles`` is a regex character set for the characters that take two code units.
    """

    alone: int
    chained: int
    doubles: str

    def segments(self, text: Column) -> Column:
        """Return the minimum number of segments that fit the text without splitting a character.

        Long text is rewritten as one letter per code unit, with ``b`` marking a character's last
        unit. Each greedy match that fits a segment and ends in ``b`` then counts as one segment.
        """
        two_unit_count = regexp_count(text, lit(f"[{self.doubles}]"))
        single_units_masked = regexp_replace(text, f"[^{self.doubles}]", "b")
        unit_mask = regexp_replace(single_units_masked, f"[{self.doubles}]", "ab")
        return (
            when(2 * length(text) <= self.alone, 1)
            .when(length(text) + two_unit_count <= self.alone, 1)
            .otherwise(regexp_count(unit_mask, lit(f".{{0,{self.chained - 1}}}b")))
        )


GSM7 = Encoding(alone=160, chained=153, doubles=r"\f\^{}\[\]~|\\€")
UCS2 = Encoding(alone=70, chained=67, doubles=r"\x{10000}-\x{10FFFF}")


def is_wide(text: Column) -> Column:
    """Check for a non-GSM-7 character, which forces the whole message to be sent as UTF-16."""
    return text.rlike(_NON_GSM7_PATTERN)


def segment_count(text: Column, is_ucs2: Column) -> Column:
    """Count the segments in a text, given its ``is_wide`` result. Empty text takes one segment."""
    return when(is_ucs2, UCS2.segments(text)).otherwise(GSM7.segments(text))
