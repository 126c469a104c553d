"""Line-level text cleaning: remove low-quality lines and reject documents that lose too much text.

All rules are row-level SQL expressions, so the corpus is scanned once with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from inboxframe.llm.corpus import (
    WORD_PATTERN,
    adds_columns,
    count_matches,
    text_or_empty,
    words,
)
from inboxframe.llm.expressions import let, with_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_MARK_PATTERN = "[.!?…。！？؟।]"
LINE_ENDING_PATTERN = rf"""(?:{SENTENCE_MARK_PATTERN}|[:;])[\s"')\]»”’」]*+\z"""
NOISE_PATTERN = r"[#*$%&<>^~=]|[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"\||\s[>/›•·]\s"
# Common link and button labels on web pages, in English, German, French and Spanish.
NAVIGATION_LABELS = (
    *("back to top", "click here", "log in", "next page", "previous page", "read more"),
    *("share this", "sign in", "sign up", "skip to content"),
    *("anmelden", "hier klicken", "nach oben", "nächste seite", "weiterlesen"),
    *("cliquez ici", "haut de page", "lire la suite", "page suivante", "se connecter"),
    *(
        "haz clic aquí",
        "iniciar sesión",
        "leer más",
        "página siguiente",
        "volver arriba",
    ),
)
# Common header and footer boilerplate, in the same languages.
BOILERPLATE_PHRASES = (
    *(
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "general public license",
    ),
    *(r"licensed under (?:cc\b|.*licen[cs]e)", "lorem ipsum", "privacy policy"),
    *("subscribe to our newsletter", "terms of (?:service|use)", "uses? cookies"),
    *("alle rechte vorbehalten", "datenschutzerklärung", "verwendet cookies"),
    *("politique de confidentialité", "tous droits réservés", "utilise des cookies"),
    *("política de privacidad", "todos los derechos reservados", "utiliza cookies"),
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Settings for the line-level filters, followed by the document-level thresholds.

    Labels and phrases are lowercase regular expressions. A label must match the whole line.
    """

    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    min_unfinished_line_chars: int = 100
    max_noise_share: float = 0.1
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


@adds_columns(
    reads=["text"],
    writes=[
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "lost_share",
        "clean_text",
    ],
)
def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each ``text`` line by line and flag the documents that pass as ``kept``.

    ``clean_text`` excludes lines that are flagged by ``first_line_violation`` or duplicate an
    earlier line. ``n_removed_lines`` counts them, and ``lost_share`` is the fraction of characters
    removed. Blank lines are preserved. A document is kept unless it exceeds ``max_lost_share`` or
    is ``base_failed``: too short or too repetitive based on these statistics of the original text:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: characters that match ``SYMBOL_PATTERN``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by an n-gram that occurs more than once.

    Null text is treated as empty and rejected as too short. Rows are evaluated independently and
    without truncation, so duplicate rows get the same result and empty input gives empty output.
    Other columns, including nulls, pass through unless their names collide with an output column.
    """
    df = docs.withColumn("_text", text_or_empty())
    df = with_fields(df, _compute_statistics(col("_text"), rules.repeat_window))
    df = with_fields(df, _clean_text(col("_text"), rules))
    n_words = col("n_words")
    length = F.length("_text")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        df.withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)
        .withColumn(
            "lost_share", (length - F.length("clean_text")) / greatest(length, lit(1))
        )
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule that a line violates, or null if there is none.

    - ``navigation``: the line is a list of short menu items or only a link label.
    - ``boilerplate``: the line is a short legal or technical notice.
    - ``punctuation``: the line has too many symbols or runs of ``!`` and ``?``, or lacks terminal
      punctuation. Long lines of truncated prose are exempt from the terminal punctuation check.
    """
    length = F.length(line)
    is_short = length <= rules.max_notice_chars
    min_menu_separators = greatest(lit(2), length / rules.max_menu_item_chars - 1)
    is_menu = count_matches(line, MENU_SEPARATOR_PATTERN) >= min_menu_separators
    is_label = is_short & line.rlike(
        rf"(?iU)^\W*+{_any_of(rules.navigation_labels)}\W*+\z"
    )
    is_notice = is_short & lower(line).rlike(
        rf"(?<![a-z]){_any_of(rules.boilerplate_phrases)}"
    )
    noise_chars = F.length(
        array_join(regexp_extract_all(line, lit(NOISE_PATTERN), 0), "")
    )
    is_noisy = noise_chars > greatest(lit(2), length * rules.max_noise_share)
    is_truncated = (length >= rules.min_unfinished_line_chars) & line.rlike(
        SENTENCE_MARK_PATTERN
    )
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu | is_label, "navigation")
        .when(is_notice, "boilerplate")
        .when(
            is_noisy | ~(is_truncated | line.rlike(LINE_ENDING_PATTERN)), "punctuation"
        )
    )


def _any_of(patterns: Sequence[str]) -> str:
    return f"(?:{'|'.join(patterns) or '(?!)'})"


def _clean_text(text: Column, rules: QualityRules) -> Column:
    def make_dedup_key(line: Column, index: Column) -> Column:
        return when(line.rlike(WORD_PATTERN), line).otherwise(
            concat_ws("\n", line, index)
        )

    def build_result(lines: Column, line_keys: Column) -> Column:
        clean_lines = transform(line_keys, lambda key: substring_index(key, "\n", 1))
        return struct(
            array_join(clean_lines, "\n").alias("clean_text"),
            (size(lines) - size(line_keys)).cast("long").alias("n_removed_lines"),
        )

    def filter_and_deduplicate(lines: Column) -> Column:
        valid_lines = F.filter(
            lines, lambda line: isnull(first_line_violation(line, rules))
        )
        distinct_keys = array_distinct(transform(valid_lines, make_dedup_key))
        return let(distinct_keys, lambda line_keys: build_result(lines, line_keys))

    return let(split(text, "\n"), filter_and_deduplicate)


def _compute_statistics(text: Column, repeat_window: int) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_statistics(all_words: Column) -> Column:
        stats = (
            size(all_words),
            F.length(concat_ws("", all_words)),
            count_matches(text, SYMBOL_PATTERN),
            let(lines, _count_duplicates),
            _count_repeated_words(all_words, repeat_window),
        )
        return struct(
            *(stat.cast("long").alias(name) for stat, name in zip(stats, STATISTICS))
        )

    return let(words(text), build_statistics)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _count_repeated_words(all_words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out most texts, so only the rest need an exact comparison.
    """

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(get(all_words, start + i) for i in range(ngram_size))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, i + j)["words"] for j in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts, lambda start, i: least(lit(ngram_size), get(starts, i + 1) - start)
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    ngrams = transform(sequence(lit(0), size(all_words) - ngram_size), build_ngram)
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    has_duplicate_hashes = (
        let(_window_hashes(all_words, ngram_size), _count_duplicates) > 0
    )
    return when(
        (size(all_words) > ngram_size) & has_duplicate_hashes, exact_count
    ).otherwise(0)


def _window_hashes(all_words: Column, ngram_size: int) -> Column:
    """Hash the n-gram starting at each position by repeatedly combining shorter n-gram hashes."""

    def combine_hashes(hashes: Column, offset: int) -> Column:
        return let(
            hashes,
            lambda arr: transform(arr, lambda x, i: xxhash64(x, get(arr, i + offset))),
        )

    hashes, current_size = transform(all_words, lambda word: xxhash64(word)), 1
    while current_size < ngram_size:
        offset = min(current_size, ngram_size - current_size)
        hashes, current_size = combine_hashes(hashes, offset), current_size + offset
    return hashes
