"""Quality rules filter lines, then documents by the remaining text. All samples are synthetic."""

import random

from pyspark.sql.functions import col

from inboxframe.llm.quality_rules import (
    STATISTICS,
    QualityRules,
    apply_quality_rules,
    first_line_violation,
)
from tests.llm import brute_force
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    prose,
    uses_python_udf,
    documents_from_texts,
)
from tests.support import collect_column


def test_each_rule_flags_matching_lines(spark):
    expected = {
        "Home | News | About us.": "navigation",
        "Shop > Shoes > Boots": "navigation",
        "» Read more...": "navigation",
        "This site uses cookies.": "boilerplate",
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "Alle Rechte vorbehalten.": "boilerplate",
        "TOUS DROITS RÉSERVÉS.": "boilerplate",
        "Licensed under the MIT License.": "boilerplate",
        "The doctor is licensed under state law.": None,
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "one### two$$$ three%%%.": "punctuation",
        "A heading": "punctuation",
        "keyword " * 30: "punctuation",
        "No.": None,
        "Sales rose by 5%.": None,
        'She said: "Go!" \r': None,
        "これは文です。": None,
        "It was cut off. " * 10 + "In the middle of": None,
        "A long essay may well discuss a privacy policy. " * 6: None,
        " ": None,
    }
    violations_df = documents_from_texts(spark, *expected).select(
        "text", first_line_violation(col("text"))
    )
    assert dict(violations_df.collect()) == expected


def test_custom_phrases_override_defaults(spark):
    rules = QualityRules(navigation_labels=(), boilerplate_phrases=["tutti i diritti"])
    lines_df = documents_from_texts(
        spark, "Tutti i diritti riservati.", "All rights reserved.", "Read more."
    )
    violations_df = lines_df.select(
        first_line_violation(col("text"), rules).alias("fault")
    )
    assert collect_column(violations_df, "fault") == ["boilerplate", None, None]


def test_cleaning_and_filtering_match_reference(spark):
    valid_lines, invalid_lines = [prose(seed, words=10) for seed in range(12)], [
        "A heading",
        "A | B | C.",
        "#" * 90,
    ]
    rng = random.Random(1)
    samples = [
        rng.choices([*valid_lines, *invalid_lines * 2, "", " "], k=1 + size % 12)
        for size in range(400)
    ]
    rows = apply_quality_rules(
        documents_from_texts(spark, *map("\n".join, samples))
    ).collect()
    for lines, row in zip(samples, rows, strict=True):
        clean_lines = []
        for line in lines:
            if not line.strip() or line not in [*invalid_lines, *clean_lines]:
                clean_lines.append(line)
        n_words, *_, n_repeated = brute_force.text_statistics(row.text)
        passes_word_checks = n_words >= 20 and 100 * n_repeated <= 30 * n_words
        assert (row.clean_text, row.n_removed_lines) == (
            "\n".join(clean_lines),
            len(lines) - len(clean_lines),
        )
        assert row.kept == (
            passes_word_checks and 2 * len(row.clean_text) >= len(row.text)
        )


def test_removes_invalid_and_duplicate_lines_but_keeps_blank_lines(spark):
    first = prose(1, words=30)
    second = prose(2, words=30)
    text = f"Home | News | About\n{first}\n\nThanks.\n\n{second}\nThanks."
    row = apply_quality_rules(documents_from_texts(spark, text)).first()
    assert row.clean_text == f"{first}\n\nThanks.\n\n{second}"
    assert (row.n_removed_lines, row.kept) == (2, True)


def test_removed_fraction_length_and_repetition_thresholds(spark):
    valid_text = prose(1, words=30)
    words = [f"w{i}" for i in range(100)]
    expected = {
        f"{valid_text}\n{'#' * (len(valid_text) - 1)}": True,
        f"{valid_text}\n{'#' * len(valid_text)}": False,
        " ".join(words[:20]) + ".": True,
        " ".join(words[:19]) + ".": False,
        " ".join(words[:15] + words[:85]) + ".": True,
        " ".join(words[:15] + words[:84]) + ".": False,
    }
    assert collect_column(
        apply_quality_rules(documents_from_texts(spark, *expected)), "kept"
    ) == list(expected.values())


def test_statistics_match_brute_force(spark):
    rng, fragments = random.Random(0), ["a "] * 12 + [
        "é\n",
        "a\n",
        "#\t",
        "\n",
        "\x0b",
        "😀\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=length % 60)) for length in range(1500)]
    result = apply_quality_rules(documents_from_texts(spark, *texts))
    assert result.select(*STATISTICS).collect() == list(
        map(brute_force.text_statistics, texts)
    )
    assert not uses_python_udf(result)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    for row, (_, text, *_) in zip(
        apply_quality_rules(odd_docs).collect(), EDGE_CASE_ROWS, strict=True
    ):
        assert tuple(row[name] for name in STATISTICS) == brute_force.text_statistics(
            text
        )
        assert (row.text, row.kept, row.size) == (text, row.n_words >= 20, "mine")
    assert apply_quality_rules(no_docs).isEmpty()
