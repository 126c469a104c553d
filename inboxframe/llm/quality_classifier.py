"""A semi-supervised quality classifier that learns from few labels by co-training.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (COLT 1998). One
logistic regression uses content features and another uses metadata. In each round both score all
unlabelled documents, and each model's confident predictions become pseudo-labels for the other.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    signum,
)

from inboxframe.distributed.checkpoints import materialize, scratch_scope
from inboxframe.distributed.concurrency import run_concurrently
from inboxframe.llm.corpus import deterministic_uniform
from inboxframe.llm.quality_views import VIEWS, with_views

ROWS_PER_TRAINING_TASK = 10_000
# Log-odds are clipped to this limit and rounded to 0.1 for calibration, bounding its input size.
MAX_LOG_ODDS = 30.0
CALIBRATION_REGULARIZATION = 0.1


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Each view is fitted on a random sample of at most ``max_labelled`` labelled documents, minus the
    held-out ``calibration_share``, plus at most ``max_pseudo_labelled`` pseudo-labelled documents.
    """

    exchanges: int = 2
    confidence: float = 0.9
    max_labelled: int = 20_000
    max_pseudo_labelled: int = 20_000
    calibration_share: float = 0.25
    regularization: float = 0.001
    iterations: int = 20
    threshold: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class _Classifier:
    """The model for one view, with a linear mapping from its margin to calibrated log-odds."""

    view: str
    model: LogisticRegressionModel
    slope: float = 1.0
    intercept: float = 0.0

    def scored(self, df: DataFrame) -> DataFrame:
        margin = vector_to_array(col("rawPrediction"))[1] * self.slope + self.intercept
        clipped = greatest(least(margin, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
        scored = self.model.transform(df).withColumn(_log_odds(self.view), clipped)
        return scored.drop("rawPrediction")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    plan: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score every document, given binary ``labels`` for a subset of ``doc_id`` values.

    Returns each row's ``doc_id``, a ``kept`` flag and positive-class probabilities: the combined
    ``score`` and the per-view ``content_score`` and ``metadata_score``. The views are assumed to be
    conditionally independent, so their calibrated log-odds are summed, minus the prior log-odds.

    Texts are read once, in full. Null text is treated as empty, a null source or language as its
    own category, and null ``n_chars`` as the text length. Duplicate rows are all scored. Other
    columns are ignored, as are labels that are null, have no ID or conflict. Without examples of
    both classes, every score falls back to the smoothed fraction of positive labels.
    Empty ``docs`` gives an empty result.
    """
    features = with_views(docs.select("doc_id", "text", "lang", "source", "n_chars"))
    draw = deterministic_uniform(plan.seed, "doc_id", "text").alias("draw")
    # Safe to broadcast: at most ``max_labelled`` rows.
    sampled_labels = broadcast(_sample_labels(labels, label_col, plan))
    features = features.select("doc_id", draw, *VIEWS)
    df = materialize(features.join(sampled_labels, "doc_id", "left"), "views")
    labelled = materialize(df.filter(isnotnull("label")), "labelled")
    counts = {
        row[:2]: row[2]
        for row in labelled.groupBy("label", "held_out").count().collect()
    }
    n_pos, n_neg = (
        counts.get((value, False), 0) + counts.get((value, True), 0) for value in (1, 0)
    )
    prior = math.log((n_pos + 1) / (n_neg + 1))
    if (0, False) in counts and (1, False) in counts:
        df = _apply_classifiers(
            df, _co_train(labelled, df.filter(isnull("label")), plan)
        )
    else:
        df = df.withColumns({_log_odds(view): lit(prior) for view in VIEWS})
    score = _sigmoid(sum(col(_log_odds(view)) for view in VIEWS) - prior)
    return df.select(
        "doc_id",
        (score >= plan.threshold).alias("kept"),
        score.alias("score"),
        *(_sigmoid(col(_log_odds(view))).alias(f"{view}_score") for view in VIEWS),
    )


def _sample_labels(
    labels: DataFrame, label_col: str, plan: CoTrainingConfig
) -> DataFrame:
    value = col(label_col).cast("double")
    consistent_labels = (
        labels.filter(isnotnull("doc_id") & value.isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(avg(value).alias("label"))
        .filter(col("label").isin(0.0, 1.0))
        .withColumn("draw", deterministic_uniform(plan.seed + 1, "doc_id"))
    )
    held_out = deterministic_uniform(plan.seed + 2, "doc_id") < plan.calibration_share
    sample = _sample(consistent_labels, labels.count(), plan.max_labelled)
    return sample.select("doc_id", "label", held_out.alias("held_out"))


def _sample(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, prefiltering on ``draw`` to keep the sort cheap."""
    return (
        df.filter(col("draw") < max_rows / max(row_count, 1))
        .orderBy("draw")
        .limit(max_rows)
    )


def _co_train(
    labelled: DataFrame, unlabelled: DataFrame, plan: CoTrainingConfig
) -> list[_Classifier]:
    spark = labelled.sparkSession
    train = labelled.filter(~col("held_out"))
    held_out = labelled.filter("held_out")
    pseudo_labelled = dict.fromkeys(VIEWS, train.limit(0))

    def fit_view(view: str) -> _Classifier:
        examples = train.select(view, "label").union(
            pseudo_labelled[view].select(view, "label")
        )
        return _calibrate_classifier(_fit_classifier(view, examples, plan), held_out)

    classifiers = run_concurrently(spark, fit_view, VIEWS)
    for _ in range(plan.exchanges):
        pseudo_labelled = _pseudo_labels(
            _apply_classifiers(unlabelled, classifiers), plan
        )
        classifiers = run_concurrently(spark, fit_view, VIEWS)
    return classifiers


def _pseudo_labels(scored: DataFrame, plan: CoTrainingConfig) -> dict[str, DataFrame]:
    """For each view, sample the other's confident predictions, unless it confidently disagrees."""
    cutoff = math.log(plan.confidence / (1 - plan.confidence))
    labels, is_eligible = {}, {}
    for student, teacher in (VIEWS, reversed(VIEWS)):
        teacher_logit = col(_log_odds(teacher))
        student_logit = col(_log_odds(student))
        labels[student] = (teacher_logit > 0).cast("double")
        is_eligible[student] = (F.abs(teacher_logit) >= cutoff) & (
            signum(teacher_logit) * student_logit > -cutoff
        )
    counts = scored.agg(
        *(count_if(is_eligible[view]).alias(view) for view in VIEWS)
    ).first()
    return {
        view: _sample(
            scored.filter(is_eligible[view]).select(
                view, "draw", labels[view].alias("label")
            ),
            counts[view],
            plan.max_pseudo_labelled,
        )
        for view in VIEWS
    }


def _fit_classifier(
    view: str, examples: DataFrame, plan: CoTrainingConfig
) -> _Classifier:
    estimator = LogisticRegression(
        featuresCol=view,
        regParam=plan.regularization,
        standardization=False,
        maxIter=plan.iterations,
    )
    num_partitions = math.ceil(
        (plan.max_labelled + plan.max_pseudo_labelled) / ROWS_PER_TRAINING_TASK
    )
    with scratch_scope(examples.sparkSession):
        model = estimator.fit(
            materialize(examples, "examples").coalesce(num_partitions)
        )
    return _Classifier(view, model.setProbabilityCol("").setPredictionCol(""))


def _calibrate_classifier(classifier: _Classifier, held_out: DataFrame) -> _Classifier:
    """Fit Platt scaling, weakly regularized towards identity to stay defined with few labels."""
    margin = F.round(_log_odds(classifier.view), 1)
    histogram = classifier.scored(held_out).groupBy(margin, "label").count().collect()
    margins, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    design = np.column_stack([margins, np.ones_like(margins)])
    identity = np.array([1.0, 0.0])

    def loss(coef: np.ndarray) -> float:
        log_loss = np.logaddexp(0, design @ coef) - labels * (design @ coef)
        return (
            counts @ log_loss
            + CALIBRATION_REGULARIZATION * np.sum((coef - identity) ** 2) / 2
        )

    coef = identity
    for _ in range(50):
        predicted = (1 + np.tanh(design @ coef / 2)) / 2
        penalty_gradient = CALIBRATION_REGULARIZATION * (coef - identity)
        gradient = design.T @ (counts * (predicted - labels)) + penalty_gradient
        hessian = design.T * (counts * predicted * (1 - predicted)) @ design
        step = np.linalg.solve(
            hessian + CALIBRATION_REGULARIZATION * np.eye(2), gradient
        )
        coef = min((coef - step / 2**halvings for halvings in range(12)), key=loss)
    return _Classifier(classifier.view, classifier.model, *coef.tolist())


def _apply_classifiers(df: DataFrame, classifiers: list[_Classifier]) -> DataFrame:
    return reduce(lambda acc, classifier: classifier.scored(acc), classifiers, df)


def _log_odds(view: str) -> str:
    return f"{view}_log_odds"


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
