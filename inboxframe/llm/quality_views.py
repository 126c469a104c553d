"""Content and metadata feature views used to train the quality classifier."""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_insert,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    log,
    pmod,
    regexp_extract_all,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from inboxframe.llm.corpus import count_matches, text_or_empty
from inboxframe.llm.expressions import let, with_fields

VIEWS = ("content", "metadata")
CONTENT_FEATURES = 1 << 12
CATEGORY_FEATURES = 32
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
# Placeholder for a token in a repeating run. The space prevents collisions with real tokens.
REPEAT_MARKER = "once more"


def with_views(docs: DataFrame) -> DataFrame:
    """Add a feature vector for each of the ``VIEWS``.

    ``content`` holds the normalized, hashed term frequencies of the text. ``metadata`` holds crawl
    metadata (source, language, sizes and layout metrics) and has no token features.
    """
    text = col("text")
    terms = let(regexp_extract_all(text, lit(TOKEN_PATTERN), 0), _tokens_to_terms)
    features = struct(terms.alias("terms"), _layout_features(text).alias("layout"))
    df = with_fields(docs.withColumn("text", text_or_empty()), features)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=CONTENT_FEATURES
    )
    normalizer = Normalizer(inputCol="counts", outputCol="content")
    metadata = concat("layout", _one_hot("source"), _one_hot("lang"))
    df = df.withColumn("metadata", array_to_vector(metadata))
    return normalizer.transform(hashing_tf.transform(df))


def _tokens_to_terms(tokens: Column) -> Column:
    def mask_repeat(token: Column, i: Column) -> Column:
        is_repeat = (token == get(tokens, i - 2)) & (token == get(tokens, i - 4))
        return when(is_repeat, REPEAT_MARKER).otherwise(token)

    return transform(tokens, mask_repeat)


def _layout_features(text: Column) -> Column:
    """Build similarly scaled features: base-1000 logs of sizes and square roots of ratios."""
    length = F.length(text)
    n_lines = count_matches(text, "\n") + 1
    sizes = (greatest(coalesce("n_chars", length), lit(0)), n_lines, length / n_lines)
    ratios = (
        (F.size(array_distinct(split(text, "\n"))), n_lines),
        (count_matches(text, r"\p{Lu}{2}"), length),
        (count_matches(text, r"[!#$%&*<=>?@^|~]"), length),
        (count_matches(text, r"[.!?](?:\n|\z)"), n_lines),
    )
    return array(
        *(log(1000.0, size.cast("double") + 1) for size in sizes),
        *(sqrt(count / greatest(total, lit(1))) for count, total in ratios),
    )


def _one_hot(category_col: str) -> Column:
    index = pmod(xxhash64(category_col), CATEGORY_FEATURES).cast("int")
    return array_insert(array_repeat(lit(0.0), CATEGORY_FEATURES - 1), index + 1, 1.0)
