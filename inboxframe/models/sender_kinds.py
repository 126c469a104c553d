"""Sender classification trained on manually labelled phone numbers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count_if,
    explode_outer,
    get,
    length,
    lit,
    log10,
    pmod,
    substring,
    when,
)

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.functions.messages import (
    direction_counts,
    has_phone,
    is_incoming,
    is_unread_incoming,
)
from inboxframe.functions.phones import MAX_PREFIXED_SHORT_CODE_LENGTH
from inboxframe.models.text import TERM_BUCKETS, terms

HOLDOUT_SUFFIXES = ("0", "1", "2")


def classify_senders(messages: DataFrame, sender_labels: DataFrame) -> DataFrame:
    """Return each sender with its ``label`` (null if labels conflict) and a ``predicted_kind``.

    Trains a logistic regression on the text and engagement features of the labelled senders.
    Labelled numbers ending in one of ``HOLDOUT_SUFFIXES`` are ``held_out`` for evaluation.
    """
    unanimous_kind = when(F.min("kind") == F.max("kind"), F.min("kind"))
    labels = sender_labels.groupBy("phone_number").agg(unanimous_kind.alias("label"))
    is_labelled = col("label").isNotNull()
    is_held_out = is_labelled & substring("phone_number", -1, 1).isin(*HOLDOUT_SUFFIXES)
    profiles = _build_sender_profiles(messages).join(labels, "phone_number", "left")
    senders = _with_features(checkpoint(profiles.withColumn("held_out", is_held_out)))
    training = senders.filter(is_labelled & ~col("held_out"))
    training_labels = training.select("label").distinct().orderBy("label")
    # Collecting the kinds is safe, since the model holds a row of coefficients for each anyway.
    kinds = [row.label for row in training_labels.collect()]
    known_kinds = lit(kinds).cast("array<string>")
    if len(kinds) > 1:
        kind_index = array_position(known_kinds, col("label")) - 1
        classifier = LogisticRegression(
            labelCol="kind", regParam=0.002, standardization=False, maxIter=30, tol=1e-4
        )
        senders = classifier.fit(training.withColumn("kind", kind_index)).transform(
            senders
        )
    else:
        senders = senders.withColumn("prediction", lit(0))
    predicted = get(known_kinds, col("prediction").cast("int"))
    return senders.select(
        "phone_number", "label", "held_out", predicted.alias("predicted_kind")
    )


def _build_sender_profiles(messages: DataFrame) -> DataFrame:
    """Return each sender's message counts and distinct hashed terms (at most ``TERM_BUCKETS``)."""
    messages_with_phone = messages.filter(has_phone())
    counts = messages_with_phone.groupBy("phone_number").agg(
        *direction_counts(), count_if(is_unread_incoming()).alias("unread_count")
    )
    vocabularies = (
        messages_with_phone.filter(is_incoming())
        .select("phone_number", explode_outer(terms(col("message"))).alias("term"))
        .withColumn("term", pmod(F.hash("term"), TERM_BUCKETS))
        .distinct()
        .groupBy("phone_number")
        .agg(collect_list("term").alias("terms"))
    )
    return vocabularies.join(counts, "phone_number")


def _with_features(profiles: DataFrame) -> DataFrame:
    incoming = col("incoming_count")
    outgoing = col("outgoing_count")
    features = {
        "volume": log10(incoming),
        "outgoing_share": outgoing / (incoming + outgoing),
        "unread_share": col("unread_count") / incoming,
        "is_short_code": length("phone_number") <= MAX_PREFIXED_SHORT_CODE_LENGTH,
    }
    hasher = HashingTF(
        numFeatures=TERM_BUCKETS, binary=True, inputCol="terms", outputCol="used"
    )
    normalizer = Normalizer(inputCol="used", outputCol="text")
    assembler = VectorAssembler(inputCols=[*features, "text"], outputCol="features")
    return assembler.transform(
        normalizer.transform(hasher.transform(profiles.withColumns(features)))
    )
