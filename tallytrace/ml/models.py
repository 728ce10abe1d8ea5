"""Fitting, scoring and saving fraud models."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallytrace.config import SEED
from tallytrace.distributed.concurrency import run_concurrently
from tallytrace.distributed.filesystem import get_safe_output_path
from tallytrace.ml.adaboost import StumpEnsemble
from tallytrace.ml.learners import Learner
from tallytrace.ml.matrix import Scaling, with_folds
from tallytrace.ml.training_set import SharedPassLearner, TrainingSet, training_set
from tallytrace.ml.tree_passes import share_quantiles
from tallytrace.operators.features import MODEL_FEATURES

ALERT_THRESHOLD = 0.5
IMPORTANCE_SCHEMA = "feature string, rank int, importance double"


@dataclass(frozen=True)
class FraudModel:
    """A fitted classifier and the feature scaling fitted on its training data."""

    scaling: Scaling
    classifier: Transformer

    @classmethod
    def train(
        cls, matrix: DataFrame, learner: Learner, seed: int = SEED
    ) -> "FraudModel":
        """Oversample and scale ``matrix``, then fit ``learner`` to it."""
        with training_set(matrix, seed) as training:
            return cls.fit(training, learner)

    @classmethod
    def fit(cls, training: TrainingSet, learner: Learner) -> "FraudModel":
        """Fit ``learner``. If only one class is present, return a constant model that predicts that class."""
        if training.has_both_classes:
            return cls(training.scaling, learner(training))
        return cls(
            training.scaling, StumpEnsemble.certain_of(int(training.n_fraud > 0))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FraudModel":
        """Load a model written by ``save``."""
        return cls(
            Scaling.load(spark, model_dir),
            PipelineModel.load(f"{model_dir}/classifier").stages[0],
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write ``scaling`` and ``classifier`` to ``model_dir``, overwriting any existing versions."""
        self.scaling.save(spark, model_dir)
        PipelineModel([self.classifier]).write().overwrite().save(
            get_safe_output_path(spark, model_dir, "classifier")
        )

    def score(self, matrix: DataFrame) -> DataFrame:
        """Replace the unscaled ``features`` with a ``score`` from 0 to 1 and a 0/1 ``prediction``."""
        scaled = self.scaling.apply(matrix).withColumn(
            "features", array_to_vector("features")
        )
        passthrough_cols = [name for name in matrix.columns if name != "features"]
        scored = self.classifier.transform(scaled).select(
            *passthrough_cols, vector_to_array("probability")[1].alias("score")
        )
        return scored.withColumn(
            "prediction", (col("score") > ALERT_THRESHOLD).cast("int")
        )


def with_holdout(matrix: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``held_out`` flag that marks the first stratified fold."""
    return (
        with_folds(matrix, seed=seed)
        .withColumn("held_out", col("fold") == 1)
        .drop("fold")
    )


class TrainingJob(NamedTuple):
    """A learner to train on ``matrix``, and a ``use`` callback that receives the fitted model."""

    matrix: DataFrame
    learner: Learner
    use: Callable[[FraudModel], object]


def train_all(jobs: Sequence[TrainingJob], seed: int = SEED) -> None:
    """Train each job's model as ``FraudModel.train`` would, sharing computation across jobs.

    Jobs on the same DataFrame share its oversampling and scaling, and jobs with the same ``SharedPassLearner`` type
    share passes over the data. These take longest and start first; the others use idle cluster capacity between
    their short Spark jobs. Each finished model's callback runs in its own thread to avoid blocking remaining passes.
    """
    if not jobs:
        return
    spark = jobs[0].matrix.sparkSession
    matrices = list(dict.fromkeys(job.matrix for job in jobs))

    def fit_standalone(job: TrainingJob) -> None:
        job.use(FraudModel.fit(training_sets[job.matrix], job.learner))

    def run_callback(job: TrainingJob, classifier: Transformer) -> None:
        job.use(FraudModel(training_sets[job.matrix].scaling, classifier))

    def fit_group(
        learner_cls: type[SharedPassLearner], group: list[TrainingJob]
    ) -> None:
        with closing(
            learner_cls.fit_together(
                [(job.learner, training_sets[job.matrix]) for job in group]
            )
        ) as fitted:
            run_concurrently(
                spark,
                (
                    partial(run_callback, group[index], classifier)
                    for index, classifier in fitted
                ),
            )

    with ExitStack() as stack:
        setup_tasks = [
            partial(stack.enter_context, training_set(matrix, seed))
            for matrix in matrices
        ]
        training_sets = dict(zip(matrices, run_concurrently(spark, setup_tasks)))
        groups = defaultdict(list)
        standalone_jobs = []
        for training in training_sets.values():
            share_quantiles(training.rows)
        for job in jobs:
            can_share_passes = (
                isinstance(job.learner, SharedPassLearner)
                and training_sets[job.matrix].has_both_classes
            )
            (groups[type(job.learner)] if can_share_passes else standalone_jobs).append(
                job
            )
        group_tasks = [partial(fit_group, *group) for group in groups.items()]
        run_concurrently(
            spark,
            [*group_tasks, *(partial(fit_standalone, job) for job in standalone_jobs)],
        )


def build_importance_table(
    spark: SparkSession,
    model: Transformer,
    feature_cols: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Rank features by their fraction of a tree model's total split gain, breaking ties by name.

    A model trained on a single class has no splits, so all its importances are 0.
    """
    importances = (
        model.featureImportances.toArray().tolist()
        if hasattr(model, "featureImportances")
        else [0.0] * len(feature_cols)
    )
    ranked = sorted(
        zip(feature_cols, importances), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        (name, rank, importance)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA).coalesce(1)
