"""URL filter rule precedence and model generalization. All URLs are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest

from inboxframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlFilterRule,
    evaluate_on_holdout,
    judge_urls,
    create_rules_table,
    train_url_model,
)
from inboxframe.session import settings
from tests.llm.odd_corpus import with_conflicting_columns
from tests.support import LARGE_DATA_CONFIG, collect_column

TOPICS = {
    "casino": True,
    "pills": True,
    "library": False,
    "garden": False,
    "recipes": False,
}


def examples(templates):
    return [
        (template % topic, blocked)
        for template, (topic, blocked) in product(templates, TOPICS.items())
    ]


def table(spark, rows):
    row_type = pa.struct({"url": pa.string(), "blocked": pa.bool_()})
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, row_type))
    ).coalesce(1)


@pytest.fixture(scope="module")
def judge(spark):
    templates = (
        "https://%s.example/a",
        "http://my-%s.example/",
        "https://site.example/%s/1",
    )
    model = train_url_model(
        table(spark, [*examples(templates), (None, True), ("http://a", None)])
    )

    def classify_urls(urls, rules=()):
        urls_df = with_conflicting_columns(table(spark, [(url, None) for url in urls]))
        return judge_urls(urls_df, model, create_rules_table(spark, rules))

    return classify_urls


def test_model_generalizes_to_unseen_hosts_and_paths(judge):
    templates = (
        "https://www.top%s24.example/b?x=1",
        "http://other.example/new/%s.html",
    )
    urls, labels = zip(*examples(templates))
    assert collect_column(judge(urls), "verdict") == [
        BLOCK if blocked else ALLOW for blocked in labels
    ]


def test_longest_matching_rule_overrides_model(judge):
    rules = [
        UrlFilterRule(ALLOW, "example"),
        UrlFilterRule(BLOCK, "garden.example", "/es/"),
    ]
    expected = {
        "https://casino.example/": ("example/", ALLOW),
        "https://garden.example/es/": ("garden.example/es/", BLOCK),
        "https://a.b.GARDEN.example/es/1": ("garden.example/es/", BLOCK),
        "https://mygarden.example/es/": ("example/", ALLOW),
        "https://garden.example/ES/": ("example/", ALLOW),
        "https://casino.example": (None, BLOCK),
        "https://casino.example:80/": (None, BLOCK),
    }
    assert judge(expected, rules).select("rule", "verdict").collect() == list(
        expected.values()
    )


def test_large_rules_table_matches_brute_force(spark, judge):
    rng = random.Random(2)

    def sample_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randrange(5)))

    rules = [
        UrlFilterRule(rng.choice([ALLOW, BLOCK]), *sample_host_and_path())
        for _ in range(400)
    ]
    with settings(spark, LARGE_DATA_CONFIG):
        rows = judge(
            ["x://" + "".join(sample_host_and_path()) for _ in range(500)], rules
        ).collect()
    for row in rows:
        matches = [
            (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
            for rule in rules
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        assert (row.verdict, row.rule) == max(matches, default=(0, row.verdict, None))[
            1:
        ]
    assert len(rows) == 500


def test_classifies_holdout_hosts_by_path_alone(spark):
    templates = [f"https://site{i}.example/{i % 7}/%s" for i in range(60)]
    assert evaluate_on_holdout(table(spark, examples(templates))) == (1.0, 1.0)


def test_edge_case_urls_are_parsed_and_classified(judge):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "a.example/b": ("", ""),
        "://": ("", ""),
        "HTTP://ÄB.Example?x=/y": ("Äb.example", ""),
        "x://u@h:1/P://q\n#f?g": ("u@h:1", "/P://q\n"),
        "x://h/" + "é" * 200_000: ("h", "/" + "é" * 200_000),
    }
    rows = judge([*expected, *expected]).collect()
    assert [(row.host, row.path) for row in rows] == [*expected.values()] * 2
    assert all(row.verdict in (ALLOW, BLOCK) and row.features == "mine" for row in rows)
    assert judge([]).isEmpty()


@pytest.mark.parametrize("rows", [[], [("http://a.example/", True)]])
def test_training_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both"):
        train_url_model(table(spark, rows))
