"""Seed detection matches reference regexes, and bootstrapping finds more. All PII is synthetic."""

import random
import re
from dataclasses import astuple

import pytest
from pyspark.sql.functions import col, inline, raise_error, to_json, when

from inboxframe.llm import pii, pii_mentions
from inboxframe.llm.pii import (
    BootstrapConfig,
    discover_pii,
    find_personal_data,
    redact_spans,
)
from inboxframe.llm.pii_mentions import DISCOVERED, leading_cues, mentions
from inboxframe.session import settings
from tests.llm import brute_force
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    uses_python_udf,
    documents_from_texts,
)
from tests.support import LARGE_DATA_CONFIG, to_multiset

FRAGMENTS = [
    *" .-@+()_%a9😀é\n",
    *(
        "0255",
        "256",
        "1.2.3",
        "10.0.0.1",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
    ),
]
SEEDS_ONLY = BootstrapConfig(iterations=0)


def collect_redactions(docs, config):
    pii_df = find_personal_data(docs, config)
    return dict(
        pii_df.select("text", redact_spans(col("text"), col("spans"))).collect()
    )


def make_two_hop_corpus():
    """Build a corpus where seeds support one pattern, whose matches then support a second."""
    email_seeds = [f"Reach me at user{i}@example.org" for i in range(30)]
    handles = [f"Reach me at handle_{i} after hours" for i in range(20)]
    ip_seeds = [f"Reach me at 10.0.0.{i}" for i in range(150)]
    part_codes = [f"We ship part_{i} today" for i in range(20)]
    return [*email_seeds, *handles, *ip_seeds, *part_codes, "Try nick_77 after hours"]


def make_addresses_after_cues(*cues):
    """Build six email seeds per cue, so it stays reliable with up to two other occurrences."""
    return [f"{cue}user{i}@example.org" for cue in cues for i in range(6)]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=length % 30)) for length in range(3000)]
    pii_df = find_personal_data(documents_from_texts(spark, *texts), SEEDS_ONLY)
    for text, spans in pii_df.select("text", "spans").collect():
        assert [
            span for span in spans if span.kind != DISCOVERED
        ] == brute_force.find_seed_spans(text)
    assert not uses_python_udf(pii_df)


def test_prefilter_skips_plain_words_without_changing_mentions(spark, monkeypatch):
    def collect_mentions():
        return to_multiset(docs.select("doc_id", to_json(mentions(col("text")))))

    def fail_on_plain_word(token):
        return when(token == "word", raise_error("plain word")).otherwise(
            is_candidate(token)
        )

    rng = random.Random(1)
    is_candidate = pii_mentions._is_candidate
    fragments = [
        *FRAGMENTS,
        *"/²𝐀İ",
        "word",
        " word ",
        "well-known",
        "12 34",
        "nick_77",
    ]
    texts = ["".join(rng.choices(fragments, k=length % 30)) for length in range(3000)]
    docs = documents_from_texts(spark, None, *texts)
    with monkeypatch.context() as patch:
        patch.setattr(pii_mentions, "_is_candidate", fail_on_plain_word)
        prefiltered_mentions = collect_mentions()
    monkeypatch.setattr(pii_mentions, "UNUSUAL_TOKEN", pii_mentions.CANDIDATE)
    assert prefiltered_mentions == collect_mentions()


def test_discovered_instances_bootstrap_new_patterns(spark):
    docs = documents_from_texts(spark, *make_two_hop_corpus())
    one_iteration = collect_redactions(docs, BootstrapConfig(iterations=1))
    assert (
        one_iteration["Reach me at handle_3 after hours"]
        == "Reach me at [IDENTIFIER] after hours"
    )
    assert one_iteration["Try nick_77 after hours"] == "Try nick_77 after hours"
    with settings(spark, LARGE_DATA_CONFIG):
        two_iterations = collect_redactions(docs, BootstrapConfig(iterations=2))
    assert two_iterations["Try nick_77 after hours"] == "Try [IDENTIFIER] after hours"
    assert two_iterations["We ship part_3 today"] == "We ship part_3 today"


def test_duplicates_or_single_incidental_context_do_not_trigger_redaction(spark):
    duplicates = ["Ping ada@example.org"] * 50 + ["Ping server_01"]
    non_pii_texts = [
        f"{prefix} ISO-8601" for prefix in ("Reach me at", "Dates follow", "See")
    ]
    result = collect_redactions(
        documents_from_texts(
            spark, *make_two_hop_corpus(), *duplicates, *non_pii_texts
        ),
        BootstrapConfig(),
    )
    assert all(result[text] == text for text in [*non_pii_texts, "Ping server_01"])


def test_handles_overlaps_long_tokens_and_many_spans(spark):
    expected = {
        "😀 +30569309025904, 10.0.0.1@b.example": "😀 [PHONE], [EMAIL]",
        "10.0.0.1 4111111111111111": "[IP] [IDENTIFIER]",
        "7" * 300_000: "7" * 300_000,
        "a" * 300_000 + " @": "a" * 300_000 + " @",
        "x@" + "b." * 100_000 + "c": "[EMAIL]",
        "é 10.0.0.1\n" * 20_000: "é [IP]\n" * 20_000,
    }
    assert (
        collect_redactions(documents_from_texts(spark, *expected), SEEDS_ONLY)
        == expected
    )


def test_redacts_phone_number_followed_by_digits(spark):
    expected = {
        "+1 (202) 555-0100 4111111111111111": "[IDENTIFIER] [IDENTIFIER]",
        "Call +1 (202) 555-0100 192.168.10.20.": "Call [IDENTIFIER] [IP].",
        "Call +1 (202) 555-0100.": "Call [PHONE].",
        "It rose by +12 345 678.": "It rose by +12 345 678.",
    }
    assert (
        collect_redactions(documents_from_texts(spark, *expected), SEEDS_ONLY)
        == expected
    )


def test_cue_learned_from_secret_key_seeds_redacts_short_and_plain_values(spark):
    keys = [f'token = "{brute_force.sha256(str(i))[:40]}" set' for i in range(20)]
    emails = [
        f"Ask the user{i}@example.org and the rest of the team" for i in range(20)
    ]
    expected = {
        **dict.fromkeys(keys, 'token = "[SECRET]" set'),
        'É TOKEN = "4711", token = "sesame"': 'É TOKEN = "[IDENTIFIER]", token = "[IDENTIFIER]"',
        'Use token = "swordfish".': 'Use token = "[IDENTIFIER]".',
        'A token of thanks, mytoken = "x"': 'A token of thanks, mytoken = "x"',
        **dict.fromkeys(emails, "Ask the [EMAIL] and the rest of the team"),
    }
    assert (
        collect_redactions(documents_from_texts(spark, *expected), BootstrapConfig())
        == expected
    )


def test_skips_tokenization_when_cue_is_already_too_frequent(spark, monkeypatch):
    def fail_on_plain_text(text):
        return when(text == plain_text, raise_error("cut into words")).otherwise(
            leading_cues(text)
        )

    plain_text = "All of the rest"
    monkeypatch.setattr(pii, "leading_cues", fail_on_plain_text)
    frequent_cue_text = "In 2020 the cat, the dog and the hen met"
    docs = documents_from_texts(
        spark,
        *make_addresses_after_cues("the ", "login: "),
        frequent_cue_text,
        plain_text,
        "Login: ada",
    )
    result = collect_redactions(docs, BootstrapConfig())
    assert (result[plain_text], result["Login: ada"]) == (
        plain_text,
        "Login: [IDENTIFIER]",
    )


def test_cue_counts_are_summed_across_text_types(spark, monkeypatch):
    monkeypatch.setattr(pii, "FEW_CUES", 4)
    frequent_cue_texts = [
        "In 2020 the cat, the dog and the hen met",
        "1 name, a name or name of name is",
    ]
    unchanged = [
        *("1 pin: a", "pin: b", "PIN: c"),
        *("code: a", "code: b", "co²de: c"),
        *("my name a", "my name b", "my name c"),
        *(None, "", *frequent_cue_texts),
    ]
    expected = {text: text for text in unchanged}
    expected |= {
        "1 login: a": "1 login: [IDENTIFIER]",
        "login: b": "login: [IDENTIFIER]",
    }
    seeds = make_addresses_after_cues("the ", "pin: ", "code: ", "my name ", "login: ")
    result = collect_redactions(
        documents_from_texts(spark, *seeds, *expected), BootstrapConfig()
    )
    assert {text: result[text] for text in expected} == expected


def test_cues_are_counted_and_applied_with_null_or_duplicate_ids(spark):
    seeds = make_addresses_after_cues("login: ")
    expected = {
        **dict.fromkeys(seeds, [("email", 7, 24)]),
        "login: ada, 10.0.0.1": [(DISCOVERED, 7, 10), ("ip", 12, 20)],
        "Login: eve": [(DISCOVERED, 7, 10)],
        **dict.fromkeys([None, ""], []),
    }
    rows = [make_document(doc_id, text) for doc_id in (None, 1, 1) for text in expected]
    with settings(spark, LARGE_DATA_CONFIG):
        result = find_personal_data(documents(spark, rows)).collect()
    assert to_multiset(
        [(row.doc_id, row.text, *row.spans) for row in result]
    ) == to_multiset([(*row[:2], *expected[row[1]]) for row in rows])


def test_redacts_all_generated_keys_and_preserves_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    result = collect_redactions(docs, BootstrapConfig())
    assert any('token = "' in text for text in result)
    assert not any(re.search("[0-9a-fA-F]{40}", text) for text in result.values())
    assert all(result[text] == text for text in result if not re.search("[0-9]", text))


def test_bootstrap_scores_match_reference(spark):
    docs = documents_from_texts(spark, *make_two_hop_corpus())
    config = BootstrapConfig()
    mentions_df = docs.select(inline(mentions(col("text")))).checkpoint()
    contexts = {
        (row.instance, row.is_certain, tuple(row.cues)) for row in mentions_df.collect()
    }
    expected = brute_force.run_bootstrap(contexts, *astuple(config))
    for scores_df, expected_scores in zip(discover_pii(mentions_df, config), expected):
        assert dict(row[:2] for row in scores_df.collect()) == pytest.approx(
            expected_scores, abs=1e-5
        )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = find_personal_data(odd_docs).collect()
    assert to_multiset(
        [(*row[:5], *row.spans, row.text_hash) for row in rows]
    ) == to_multiset(
        [(*row, *brute_force.find_seed_spans(row[1]), "mine") for row in EDGE_CASE_ROWS]
    )
    assert find_personal_data(no_docs).isEmpty()
