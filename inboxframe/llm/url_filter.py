"""Allow or block URLs using explicit rules, falling back to a trained classifier."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    from_json,
    inline,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import lookup
from inboxframe.llm.corpus import (
    adds_columns,
    ascii_lower,
    count_matches,
    deterministic_uniform,
)

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
HASHED_FEATURES = 1 << 16

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_URL_PARTS = ["host", "path"]


@dataclass(frozen=True)
class UrlFilterRule:
    """An allow or block rule for a host and its subdomains, matching paths prefixed by ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


def create_rules_table(
    spark: SparkSession, rules: Sequence[UrlFilterRule]
) -> DataFrame:
    """Convert rules to the DataFrame that ``judge_urls`` expects."""
    rules_json = lit(json.dumps([asdict(rule) for rule in rules]))
    parsed = from_json(
        rules_json, "array<struct<verdict:string,host:string,path:string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def train_url_model(
    labelled: DataFrame, regularization: float = 0.001
) -> LogisticRegressionModel:
    """Fit a logistic regression on hashed character n-grams of host and path.

    ``labelled`` needs a ``url`` column and a ``blocked`` label. Rows with a null in either are
    dropped, and duplicates are kept. Raises ``ValueError`` unless both classes remain.
    """
    examples = labelled.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    if tuple(examples.agg(F.min("label"), F.max("label")).first()) != (0.0, 1.0):
        raise ValueError("A URL model needs examples of both blocked and allowed URLs")
    estimator = LogisticRegression(
        regParam=regularization, standardization=False, maxIter=30
    )
    return estimator.fit(_with_features(_with_url_parts(examples)))


@adds_columns(
    reads=["url"], writes=["host", "path", "rule", "verdict", "block_probability"]
)
def judge_urls(
    pages: DataFrame,
    model: LogisticRegressionModel,
    rules: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Assign each ``url`` a ``verdict`` from ``UrlFilterRule`` rows, falling back to the model.

    The ``host`` follows the first ``://`` and is ASCII-lowercased, and the ``path`` runs from there
    to the query or fragment. Both are empty if the URL is null or has no ``://``. The longest
    matching ``rule`` takes precedence, with ties going to block rules. If no rule matches, the URL
    is blocked when its ``block_probability`` exceeds the threshold. Rules with a null field or an
    unknown verdict are ignored. Each row is classified independently and without truncation, so
    duplicates are preserved and empty input gives empty output. Other columns pass through unless
    they share a name with an output column.
    """
    pages = _with_url_parts(pages)
    rules = create_rules_table(pages.sparkSession, []) if rules is None else rules
    pages_with_rules = lookup(pages, _match_rules(pages, rules), _URL_PARTS)
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        model.transform(_with_features(pages_with_rules))
        .withColumn("block_probability", vector_to_array(col("probability"))[1])
        .withColumn("verdict", coalesce("verdict", model_verdict))
    )


def evaluate_on_holdout(
    labelled: DataFrame, holdout_fraction: float = 0.25, seed: int = 0
) -> Row:
    """Compute ``recall`` and ``precision`` for the blocked class on hosts held out from training."""
    is_held_out = deterministic_uniform(seed, "host") < holdout_fraction
    examples = _with_url_parts(labelled.select("url", "blocked").dropna())
    model = train_url_model(examples.filter(~is_held_out))
    predicted_block = col("verdict") == BLOCK
    actual_block = col("blocked")
    true_positives = count_if(predicted_block & actual_block)
    recall = try_divide(true_positives, count_if(actual_block)).alias("recall")
    precision = try_divide(true_positives, count_if(predicted_block)).alias("precision")
    return (
        judge_urls(examples.filter(is_held_out), model).agg(recall, precision).first()
    )


def _match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` per matched host and path, using only equi-joins.

    Each host suffix is joined to the path prefix lengths of its rules, and the path is then looked
    up at those lengths only, so the work per URL does not grow with the number of rules.
    """
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        ascii_lower(col("host")).alias("suffix"), col("path").alias("prefix"), "verdict"
    )
    rules = (
        valid_rules.dropna()
        .groupBy("suffix", "prefix")
        .agg(F.max("verdict").alias("verdict"))
    )
    rules = materialize(rules, "url-rules")
    max_depth = rules.agg(F.max(count_matches(col("suffix"), r"\."))).first()[0] or 0
    prefix_lengths = rules.groupBy("suffix").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    label_counts = sequence(lit(1), lit(max_depth + 1))
    suffixes = transform(
        label_counts, lambda num_labels: _host_suffix(col("host"), num_labels)
    )
    host_candidates = pages.select(
        *_URL_PARTS, explode(array_distinct(suffixes)).alias("suffix")
    )
    prefixes = transform("lengths", lambda length: left("path", length))
    host_matches = lookup(host_candidates, prefix_lengths, ["suffix"], "inner")
    path_candidates = host_matches.select(
        *_URL_PARTS, "suffix", explode(array_distinct(prefixes)).alias("prefix")
    )
    rule = concat("suffix", "prefix").alias("rule")
    best_matches = (
        lookup(path_candidates, rules, ["suffix", "prefix"], "inner")
        .groupBy(_URL_PARTS)
        .agg(
            F.max(struct(F.length(rule).alias("length"), "verdict", rule)).alias("best")
        )
    )
    return materialize(
        best_matches.select(*_URL_PARTS, "best.rule", "best.verdict"), "ruled-urls"
    )


def _host_suffix(host: Column, num_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -num_labels)


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return df.withColumns({"host": ascii_lower(host), "path": path})


def _with_features(df: DataFrame) -> DataFrame:
    ngrams = (_ngrams(part, length) for part in _URL_PARTS for length in NGRAM_LENGTHS)
    hashing_tf = HashingTF(
        inputCol="ngrams",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("ngrams", concat(*ngrams)))


def _ngrams(part: str, length: int) -> Column:
    """Extract n-grams from a URL part with boundary markers, prefixing each with the part's name."""
    padded = concat(lit("^"), lower(part), lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return transform(ngrams, lambda ngram: concat(lit(f"{part}:"), ngram))
