"""Jobs that train models on the log and generate predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from inboxframe.models import forecast, segments
from inboxframe.models import reply_likelihood as reply_model
from inboxframe.models import sender_kinds as kinds_model
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.message_log import read_messages


def reply_likelihood(
    spark: SparkSession, data_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Predict the reply likelihood of each incoming message in the given period."""
    return reply_model.predict_reply_likelihood(
        read_messages(spark, data_dir), start, end
    )


def sender_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all senders (e.g. person, service or spam) using manually labeled examples."""
    return kinds_model.classify_senders(
        *read_inputs(spark, data_dir, "messages", "sender_labels")
    )


def traffic_forecast(spark: SparkSession, data_dir: str, cutoff: datetime) -> DataFrame:
    """Forecast hourly incoming message counts for one week and compare them with actuals."""
    return forecast.forecast_traffic(read_messages(spark, data_dir), cutoff)


def conversation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster conversations to distinguish close contacts from ignored senders."""
    return segments.cluster_conversations(read_messages(spark, data_dir))
