"""Finding, within one text, the seed entities and the candidates that may be personal data too.

The expressions are possessive and anchored to the start of a run. They find what their plain
forms would, but in linear time and without recursion, however long a run of digits or letters is.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    concat,
    exists,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    printf,
    regexp_extract_all,
    regexp_substr,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from inboxframe.llm.corpus import count_matches
from inboxframe.llm.expressions import block_substring, let, prefix_scan, text_blocks

CONTEXT_CHARS = 48
# Tokens this long, with one of these characters, look like identifiers and become candidates. Every
# seed has such a character too. All other tokens are found by ``claims``. The digits are listed,
# because Java tests a plain set of characters faster than one that includes a range.
MIN_CANDIDATE_CHARS = 6
TELLTALE = "[0123456789@_]"
_TOKEN_START = r"(?<![\p{L}\p{N}_])"
# Groups of digits, the same after a dialling code, or letters and digits joined by single marks.
_TOKEN = (
    r"(?:[0-9]{2,5}+(?: [0-9]{2,5}+){1,4}+(?![\p{L}\p{N}_@/+-]|\.[0-9])"
    r"|\+[0-9]{1,3}+(?:[ .-]?+\(?+[0-9]{1,4}+\)?+){2,5}(?![0-9]|[.-][0-9])"
    r"|[\p{L}\p{N}_]++(?:[.@/+-][\p{L}\p{N}_]++)*+)"
)
_PLAIN_WORD = r"\p{L}++(?![.@/+-]?[\p{L}\p{N}_])"
CANDIDATE = f"{_TOKEN_START}{_TOKEN}"
# Nearly all tokens are mere letters, which need be neither extracted nor given a position.
UNUSUAL_TOKEN = f"{_TOKEN_START}(?!{_PLAIN_WORD}){_TOKEN}"
DISCOVERED = "identifier"
SLOT = "{}"

_GAP = r"[^\p{L}\p{N}]{0,4}"


@dataclass(frozen=True)
class SeedKind:
    """A kind of entity that its form alone gives away. Texts without its ``mark`` have none."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    mark: str = ""


def _has_valid_octets(address: Column) -> Column:
    parts = split(address, r"\.")
    return forall(parts, lambda part: (part.try_cast("int") <= 255).eqNullSafe(True))


def _is_card_number(number: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(place % 2 == 1, doubled).otherwise(digit)

    digits = reverse(regexp_extract_all(number, lit("[0-9]"), 0)).cast("array<int>")
    checksum = aggregate(transform(digits, luhn_value), lit(0), add)
    return count_matches(number, "[0-9]").between(14, 19) & (checksum % 10 == 0)


BASE_KINDS = (
    SeedKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        mark="@",
    ),
    SeedKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    SeedKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SeedKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda number: count_matches(number, "[0-9]").between(10, 15),
        mark="+",
    ),
)
# Keys and tokens: a long unbroken run that mixes letters and digits, as no word or number does.
SECRET = SeedKind(
    "secret",
    r"(?<!\w)\w{32,}+",
    lambda run: count_matches(run, "[0-9][A-Za-z]|[A-Za-z][0-9]") >= 3,
)
SEED_KINDS = (*BASE_KINDS, SECRET)
KINDS = (*(kind.name for kind in SEED_KINDS), DISCOVERED)


def mentions(text: Column) -> Column:
    """The seeds of a text and the candidates that begin outside them, as an array of structs.

    ``start`` and ``end`` count code points, and ``rank`` is the place of the kind in ``KINDS``.
    ``instance`` is a hash of the entity, which itself is stored nowhere. ``cues`` are the lexical
    patterns around it. ``is_certain`` holds for seeds, and for candidates that would be seeds if
    they stood alone, such as a card number right after other digits.
    """
    seeds = (
        when(
            text.contains(kind.mark),
            _find_valid_matches(text, kind.pattern, kind.is_valid, rank),
        ).otherwise(array())
        for rank, kind in enumerate(SEED_KINDS)
    )
    candidates = _find_valid_matches(
        text, UNUSUAL_TOKEN, _is_candidate, KINDS.index(DISCOVERED)
    )
    found = let(sort_array(concat(*seeds, candidates)), _drop_covered_candidates)
    return let(
        text_blocks(text),
        lambda blocks: transform(found, _make_mention_builder(blocks)),
    )


def leading_cues(text: Column) -> Column:
    """For every place between words, the patterns of one and of two words that end there."""

    def with_pairs(units: Column) -> Column:
        pairs = transform(units, lambda unit, at: concat(get(units, at - 1), unit))
        return concat(units, pairs)

    return let(regexp_extract_all(lower(text), lit(rf"\p{{L}}+{_GAP}+"), 0), with_pairs)


def claims(text: Column, cues: Column) -> Column:
    """The tokens right after any of some ``leading_cues`` that are no candidates by their looks."""
    quoted = array_join(transform(cues, lambda cue: printf(lit(r"\Q%s\E"), cue)), "|")
    pattern = concat(lit(r"(?iu)(?<=(?<!\p{L})(?:"), quoted, lit(f")){CANDIDATE}"))
    return _find_valid_matches(
        text, pattern, lambda token: ~_is_candidate(token), KINDS.index(DISCOVERED)
    )


def _is_candidate(token: Column) -> Column:
    return (length(token) >= MIN_CANDIDATE_CHARS) & token.rlike(TELLTALE)


def _is_seed(match: Column) -> Column:
    return match["rank"] < len(SEED_KINDS)


def _find_valid_matches(
    text: Column, pattern: Column | str, is_valid: Callable[[Column], Column], rank: int
) -> Column:
    """The valid ones of the leftmost, non-overlapping matches.

    SQL gives matches but not their positions, so the lengths of gaps and matches are summed up.
    """

    def placed(value: Column, end: Column) -> Column:
        fields = {
            "start": end - length(value),
            "rank": lit(rank),
            "end": end,
            "value": value,
        }
        match = struct(*(field.alias(name) for name, field in fields.items()))
        return when(isnotnull(value) & is_valid(value), match)

    def located(values: Column) -> Column:
        gaps = split(text, pattern)
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        valid = array_compact(zip_with(values, prefix_scan(steps, add), placed))
        return when(exists(values, lambda value: is_valid(value)), valid).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def _drop_covered_candidates(matches: Column) -> Column:
    seed_ends = transform(
        matches, lambda one: when(_is_seed(one), one["end"]).otherwise(0)
    )
    return let(
        prefix_scan(seed_ends, greatest),
        lambda reach: F.filter(
            matches, lambda one, at: _is_seed(one) | (one["start"] >= get(reach, at))
        ),
    )


def _make_mention_builder(blocks: Column) -> Callable[[Column], Column]:
    def described(match: Column) -> Column:
        start = match["start"]
        end = match["end"]
        value = match["value"]
        before = block_substring(blocks, greatest(start - CONTEXT_CHARS, lit(0)), start)
        after = block_substring(blocks, end, end + CONTEXT_CHARS)
        alone = (
            value.rlike(rf"^{kind.pattern}\z") & kind.is_valid(value)
            for kind in SEED_KINDS
        )
        return struct(
            *(match[name].alias(name) for name in ("start", "rank", "end")),
            xxhash64(value).alias("instance"),
            reduce(or_, alone, _is_seed(match)).alias("is_certain"),
            let(array(lower(before), lower(after)), _extract_cues).alias("cues"),
        )

    return described


def _extract_cues(context: Column) -> Column:
    """Patterns such as ``call me at {}``: words before the entity, after it or on both sides."""

    def before(count: int) -> Column:
        pattern = rf"(?<!\p{{L}})(?:\p{{L}}++{_GAP}){{{count}}}\z"
        return regexp_substr(context[0], lit(pattern))

    def after(count: int) -> Column:
        return regexp_substr(context[1], lit(rf"^(?:{_GAP}\p{{L}}++){{{count}}}"))

    slot = lit(SLOT)
    shapes = (
        (before(1), slot),
        (before(2), slot),
        (before(1), slot, after(1)),
        (slot, after(2)),
    )
    return array_compact(array(*(concat(*shape) for shape in shapes)))
