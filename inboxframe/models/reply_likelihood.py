"""Predict the probability that an incoming message gets a reply within 24 hours."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    log1p,
    when,
    zeroifnull,
)

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.distributed.ordered import (
    build_ordered_groups,
    reverse_running_min,
    running_count,
    running_max,
)
from inboxframe.functions.messages import is_incoming, is_outgoing
from inboxframe.functions.phones import MAX_PREFIXED_SHORT_CODE_LENGTH
from inboxframe.functions.times import seconds_between, timestamp_literal
from inboxframe.models.text import TERM_BUCKETS, terms
from inboxframe.operators.conversations import filter_valid_messages

SAMPLE_COLUMNS = ("phone_number", "received_at", "message")
REPLY_WINDOW = timedelta(hours=24)


def predict_reply_likelihood(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Score the distinct incoming messages in ``[start, end)``, alongside their actual outcomes.

    A logistic regression is trained on messages whose reply window closed before ``start``.
    Features use the message text and the conversation's earlier traffic, never the read state, so
    no future information can leak into a message's ``probability``.
    """
    received_at = col("received_at")
    samples = checkpoint(_with_features(_build_samples(messages, end)))
    training_df = samples.filter(received_at < timestamp_literal(start - REPLY_WINDOW))
    scoring_df = samples.filter(received_at >= timestamp_literal(start))
    num_training, num_replied = training_df.agg(count("*"), count_if("replied")).first()
    if 0 < num_replied < num_training:
        estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
        model = estimator.fit(
            training_df.withColumn("label", col("replied").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((num_replied + 1) / (num_training + 2))
    return scoring_df.select(
        *SAMPLE_COLUMNS, "replied", probability.alias("probability")
    )


def _build_samples(messages: DataFrame, end: datetime) -> DataFrame:
    """Build labelled samples with conversation statistics from strictly earlier messages.

    Each incoming row appears in the timeline twice: as a sample, which sorts before history rows
    with the same timestamp, and as history for later samples.
    """
    received_at = col("received_at")
    is_history = col("is_history")
    history_flags = when(is_incoming(), lit([False, True])).otherwise(lit([True]))
    timeline = (
        filter_valid_messages(messages)
        .filter(received_at <= timestamp_literal(end + REPLY_WINDOW))
        .select(
            *SAMPLE_COLUMNS, "direction", explode(history_flags).alias("is_history")
        )
        .withColumn("message", when(~is_history, col("message")))
    )
    is_received = is_history & is_incoming()
    is_sent = is_outgoing()
    running_stats = build_ordered_groups(
        timeline, ["phone_number"], ["received_at", "is_history"]
    ).add(
        heard=running_count(is_received),
        sent=running_count(is_sent),
        last_heard_at=running_max(when(is_received, received_at)),
        last_sent_at=running_max(when(is_sent, received_at)),
        replied_at=reverse_running_min(when(is_sent, received_at)),
    )
    replied = (col("replied_at") <= received_at + lit(REPLY_WINDOW)).eqNullSafe(True)
    return (
        running_stats.rows.filter(~is_history & (received_at < timestamp_literal(end)))
        .withColumn("replied", replied)
        .drop("direction", "is_history", "replied_at")
        .distinct()
    )


def _with_features(samples: DataFrame) -> DataFrame:
    def compute_recency(timestamp_column: str) -> Column:
        hours = seconds_between(col(timestamp_column), col("received_at")) / 3600
        return zeroifnull(1 / (1 + log1p(hours)))

    num_received = col("heard")
    num_sent = col("sent")
    feature_columns = {
        "log_heard": log1p(num_received),
        "log_sent": log1p(num_sent),
        "sent_share": (num_sent + 0.5) / (num_received + num_sent + 2),
        "never_heard": num_received == 0,
        "never_sent": num_sent == 0,
        "heard_recency": compute_recency("last_heard_at"),
        "sent_recency": compute_recency("last_sent_at"),
        "is_short_code": length("phone_number") <= MAX_PREFIXED_SHORT_CODE_LENGTH,
    }
    hashing_tf = HashingTF(
        numFeatures=TERM_BUCKETS, binary=True, inputCol="terms", outputCol="text"
    )
    assembler = VectorAssembler(
        inputCols=[*feature_columns, "text"], outputCol="features"
    )
    features_df = samples.withColumns(
        feature_columns | {"terms": terms(col("message"))}
    )
    assembled_df = assembler.transform(hashing_tf.transform(features_df))
    return assembled_df.select(*SAMPLE_COLUMNS, "replied", "features")
