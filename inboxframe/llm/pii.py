"""PII detection and redaction using bootstrapped contextual extraction.

Seed entities (email and IP addresses, card and phone numbers, secret keys) are detected by format.
Their surrounding words become context patterns, which form a bipartite graph with the entities. A
pattern is trusted if the entities in its slot are mostly PII, and an unknown identifier is PII if
it mostly appears in trusted patterns. New entities support further patterns in the next iteration.

Finally, if a trusted pattern's leading words (its cue) are almost always followed by PII, any token
after them is flagged. This catches PINs and plain words, which cannot be detected by format.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import punctuation, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import join_salted, lookup, filter_by_keys
from inboxframe.llm.corpus import adds_columns, text_or_empty
from inboxframe.llm.expressions import block_substring, let, prefix_scan, text_blocks
from inboxframe.llm.pii_mentions import (
    KINDS,
    SLOT,
    TELLTALE,
    claims,
    leading_cues,
    mentions,
)

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
# Maximum number of cues for the substring prefilter, which cheaply rules out most documents.
FEW_CUES = 16

_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. A trusted pattern needs ``min_support`` distinct known entities."""

    iterations: int = 3
    min_confidence: float = 0.75
    min_support: int = 5


@adds_columns(reads=["doc_id", "text"], writes=["spans"])
def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of the PII in ``text``.

    Offsets are zero-based, in code points and end-exclusive. Spans are sorted by start and then
    by ``KINDS`` order, and spans of different kinds may overlap. The full text is searched, and
    null or empty text has no spans. All rows are returned, even with a null or duplicate
    ``doc_id``, and empty input gives empty output. Duplicate texts do not inflate pattern scores,
    since the graph counts distinct entities. Other columns pass through, unless named ``spans``.
    """
    may_have_mentions = text_or_empty().rlike(TELLTALE)
    mentions_df = _with_text_hash(docs.filter(may_have_mentions)).select(
        *_ROW_KEY, inline(mentions(col("text")))
    )
    mentions_df = materialize(mentions_df, "mentions")
    entities, patterns = discover_pii(mentions_df, bootstrap)
    candidates = lookup(mentions_df.filter(~col("is_certain")), entities, ["instance"])
    accepted = mentions_df.filter("is_certain").unionByName(
        candidates.filter(isnotnull("confidence")).select(mentions_df.columns)
    )
    pattern_spans, may_have_cues = _find_pattern_spans(
        docs, accepted, patterns, bootstrap
    )
    sorted_spans = sort_array(collect_set(struct("start", "rank", "end")))
    all_spans = accepted.select(pattern_spans.columns).union(pattern_spans)
    spans = all_spans.groupBy(_ROW_KEY).agg(
        transform(sorted_spans, _named).alias("spans")
    )
    # Documents that cannot contain a span bypass the join to avoid being shuffled.
    may_have_pii = may_have_mentions | may_have_cues
    spans = materialize(spans, "spans")
    return (
        join_salted(
            _with_text_hash(docs.filter(may_have_pii)),
            spans,
            _ROW_KEY,
            "left",
            like=mentions_df,
        )
        .unionByName(docs.filter(~may_have_pii), allowMissingColumns=True)
        .withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))
    )


def discover_pii(
    mentions_df: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate entities classified as PII, and the trusted patterns.

    Entities have ``instance`` and ``confidence`` columns; patterns have ``pattern`` and
    ``precision``. Confidence never decreases, so iteration stops early once the total is unchanged.
    """
    contexts = materialize(
        mentions_df.select("instance", "is_certain", "cues").distinct(), "contexts"
    )
    uses = contexts.withColumn("pattern", explode_outer("cues"))
    edges = materialize(
        uses.drop("cues").filter(isnotnull("pattern")).distinct(), "edges"
    )
    entities = contexts.select("instance", lit(0.0).alias("confidence")).limit(0)
    patterns = edges.select("pattern", lit(0.0).alias("precision")).limit(0)
    total = 0.0
    for _ in range(bootstrap.iterations):
        patterns = materialize(
            _trusted_patterns(edges, entities, bootstrap), "patterns"
        )
        entities = materialize(_score_entities(uses, patterns, bootstrap), "instances")
        prev_total = total
        total = entities.agg(zeroifnull(F.sum("confidence"))).first()[0]
        if round(total - prev_total, 6) == 0:
            break
    return entities, patterns


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span or group of overlapping spans with a placeholder such as ``[EMAIL]``."""

    def redact(blocks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = block_substring(blocks, prev_end, span["start"])
            return when(span["start"] >= prev_end, concat(prefix, placeholder))

        suffix = substr(text, array_max(max_ends) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    ends = prefix_scan(spans["end"], greatest)
    redacted = let(
        text_blocks(text),
        lambda blocks: let(ends, lambda max_ends: redact(blocks, max_ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", xxhash64("text"))


def _find_pattern_spans(
    docs: DataFrame,
    accepted: DataFrame,
    patterns: DataFrame,
    bootstrap: BootstrapConfig,
) -> tuple[DataFrame, Column]:
    """Return the spans after high-precision cues, and a predicate all their documents satisfy."""
    cues = _find_high_precision_cues(docs, accepted, patterns, bootstrap)
    # A two-word cue is redundant if its second word is also a high-precision cue.
    cues_with_suffix = cues.withColumn(
        "rest", regexp_replace("cue", r"^\p{L}++\P{L}*+", "")
    )
    cues = join_salted(cues_with_suffix, cues.toDF("rest"), ["rest"], "left_anti").drop(
        "rest"
    )
    texts = _with_text_hash(
        docs.filter(prefilter := _may_contain_cues(cues)).select("doc_id", "text")
    )
    doc_cues = filter_by_keys(texts.select(*_ROW_KEY, _explode_cues()), cues).groupBy(
        _ROW_KEY
    )
    doc_cues = materialize(doc_cues.agg(collect_set("cue").alias("cues")), "cued")
    spans = inline(claims(col("text"), col("cues")))
    pattern_spans = join_salted(texts, doc_cues, _ROW_KEY, "inner").select(
        *_ROW_KEY, spans
    )
    return pattern_spans.drop("value"), prefilter


def _find_high_precision_cues(
    docs: DataFrame,
    accepted: DataFrame,
    patterns: DataFrame,
    bootstrap: BootstrapConfig,
) -> DataFrame:
    """Return the cues of trusted patterns that are almost always followed by PII.

    Measured on identifiers alone, even a pattern like ``the {}`` may be trusted, so each cue's
    corpus-wide count is compared with the number of accepted mentions that follow it. Texts that
    may contain mentions are scanned first. Counts only increase, so a cue that is already too
    common can be pruned before scanning the remaining texts, few of which then need tokenizing.
    """

    def to_cues(df: DataFrame) -> DataFrame:
        leading = df.filter(col("pattern").endswith(SLOT))
        return leading.select(
            left("pattern", length("pattern") - len(SLOT)).alias("cue")
        )

    def count_and_prune(
        counts: DataFrame, active_cues: DataFrame, texts: DataFrame
    ) -> DataFrame:
        uses = filter_by_keys(
            texts.filter(prefilter).select(_explode_cues()), active_cues
        )
        counts = (
            counts.unionByName(uses.withColumns({"hits": lit(0), "uses": lit(1)}))
            .groupBy("cue")
            .agg(F.sum("hits").alias("hits"), F.sum("uses").alias("uses"))
        )
        is_high_precision = col("hits") >= bootstrap.min_confidence * col("uses")
        return materialize(counts.filter(is_high_precision), "telling-cues")

    cues = to_cues(patterns)
    prefilter = _may_contain_cues(cues)
    hits = filter_by_keys(
        to_cues(accepted.select(explode("cues").alias("pattern"))), cues
    )
    counts = hits.withColumns({"hits": lit(1), "uses": lit(0)})
    # Two-word cues can skip over numerals in any script. Texts without numerals contain a cue's last word verbatim.
    in_first_pass = text_or_empty().rlike(rf"[\p{{N}}{TELLTALE}]")
    counts = count_and_prune(counts, cues, docs.filter(in_first_pass))
    last_word = regexp_substr("cue", lit(r"\p{L}+\P{L}*\z")).alias("cue")
    remaining_docs = docs.filter(
        _may_contain_cues(counts.select(last_word).distinct()) & ~in_first_pass
    )
    counts = count_and_prune(counts, counts.select("cue"), remaining_docs)
    return counts.filter("hits > 0 AND uses > 0").select("cue")


def _explode_cues() -> Column:
    return explode(leading_cues(col("text"))).alias("cue")


def _may_contain_cues(cues: DataFrame) -> Column:
    values = [row.cue for row in cues.take(FEW_CUES + 1)]
    if len(values) > FEW_CUES or not values:
        return lit(bool(values))
    # Trailing punctuation and whitespace have no case, so check them before lowercasing the text.
    suffixes = sorted(
        {cue.removeprefix(cue.rstrip(punctuation + whitespace)) for cue in values}
    )
    has_cue = let(
        lower(text_or_empty()), lambda text: reduce(or_, map(text.contains, values))
    )
    return reduce(or_, map(text_or_empty().contains, suffixes)) & has_cue


def _trusted_patterns(
    edges: DataFrame, entities: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Filter patterns by support and precision (mean entity confidence, smoothed by one miss)."""
    confidence = when(col("is_certain"), 1.0).otherwise(col("confidence"))
    precision = F.round(F.sum(confidence) / (count("*") + 1), 6)
    return (
        lookup(edges, entities, ["instance"])
        .groupBy("pattern")
        .agg(precision.alias("precision"), count(confidence).alias("support"))
        .filter(col("support") >= bootstrap.min_support)
        .filter(col("precision") >= bootstrap.min_confidence)
    )


def _score_entities(
    uses: DataFrame, patterns: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Score each entity by averaging the best pattern precision in each of its contexts.

    Averaging prevents a common term from being flagged everywhere because of one PII context.
    """
    return (
        lookup(uses.filter(~col("is_certain")), patterns, ["pattern"])
        .groupBy("instance", "cues")
        .agg(zeroifnull(F.max("precision")).alias("best"))
        .groupBy("instance")
        .agg(F.round(avg("best"), 6).alias("confidence"))
        .filter(col("confidence") >= bootstrap.min_confidence)
    )


def _named(span: Column) -> Column:
    kind = get(lit(list(KINDS)), span["rank"])
    return struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )
