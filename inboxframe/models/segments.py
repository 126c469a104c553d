"""K-means clustering of conversations by message count, outgoing share and unread share."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_if, lit, log, stddev_pop, struct

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.functions.messages import has_phone, is_outgoing, is_unread

DEFAULT_SEGMENTS = 4
MAX_INITIALIZATIONS = 6
# Stop reinitializing once a model leaves at most this fraction of the variance unexplained.
UNEXPLAINED_VARIANCE_THRESHOLD = 0.45

_FEATURE_COLUMNS = ("message_count", "outgoing_share", "unread_share")


def cluster_conversations(
    messages: DataFrame, num_segments: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Return each conversation with its metrics and its k-means ``segment``.

    Most conversations are short and many have identical features, so the model is fitted on the
    distinct points, each weighted by its conversation count.
    """
    row_count = F.count("*")
    conversations = checkpoint(
        messages.filter(has_phone())
        .groupBy("phone_number")
        .agg(
            row_count.alias("message_count"),
            (count_if(is_outgoing()) / row_count).alias("outgoing_share"),
            (count_if(is_unread()) / row_count).alias("unread_share"),
        )
    )
    features, total_sum_squares = _standardize_features(conversations)
    if total_sum_squares == 0:
        return conversations.withColumn("segment", lit(0))
    points = conversations.groupBy(*_FEATURE_COLUMNS).agg(row_count.alias("weight"))
    model = _fit_best_model(
        checkpoint(points.withColumn("features", features)),
        num_segments,
        total_sum_squares,
    )
    return model.transform(conversations.withColumn("features", features)).drop(
        "features"
    )


def _standardize_features(conversations: DataFrame) -> tuple[Column, float]:
    """Return the standardized vector of non-constant features and its total sum of squares."""
    features = [log("message_count"), F.col("outgoing_share"), F.col("unread_share")]
    stat_exprs = (struct(avg(col), stddev_pop(col)) for col in features)
    count, *stats = conversations.agg(F.count("*"), *stat_exprs).first()
    scaled = [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
    return array_to_vector(array(*scaled)), count * len(scaled)


def _fit_best_model(points: DataFrame, k: int, total_sum_squares: float) -> KMeansModel:
    """Return the best k-means fit, using random restarts after a poor fit or an empty cluster."""

    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return k - non_empty_clusters, model.summary.trainingCost / total_sum_squares

    kmeans = KMeans(
        k=k, weightCol="weight", predictionCol="segment", maxIter=100, tol=1e-3
    )
    models = []
    for seed in range(MAX_INITIALIZATIONS):
        kmeans.setParams(seed=seed, initMode="random" if seed else "k-means||")
        models.append(kmeans.fit(points))
        if compute_loss(models[-1]) <= (0, UNEXPLAINED_VARIANCE_THRESHOLD):
            break
    return min(models, key=compute_loss)
