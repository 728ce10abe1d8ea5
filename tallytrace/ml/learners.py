"""The eight classifiers under comparison and their hyperparameters.

A learner turns a ``TrainingSet`` into a transformer that reads ``features`` and adds ``probability``.
Any MLlib classifier fits this interface, so other models can be compared by passing other learners.
"""

from collections.abc import Callable
from dataclasses import replace
from inspect import isfunction

from pyspark.ml import Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression

from tallytrace.ml.adaboost import AdaBoost
from tallytrace.ml.boosting import GradientBoosting
from tallytrace.ml.forest import RandomForest
from tallytrace.ml.perceptron import fit_perceptron
from tallytrace.ml.training_set import TrainingSet

Learner = Callable[[TrainingSet], Transformer]

# The cost of a false negative (missed fraud) relative to a false positive.
MISSED_FRAUD_COST = 1220.0

random_forest = RandomForest(n_trees=200, depth=15, min_rows=3)
gradient_boosting = GradientBoosting(n_trees=200, depth=5)
# The primary model, which penalises false negatives far more than false positives.
cost_sensitive_boosting = GradientBoosting(
    n_trees=300, depth=6, fraud_weight=MISSED_FRAUD_COST
)
balanced_boosting = replace(cost_sensitive_boosting, fraud_weight=None)
# Used to refit the primary model on all documents, where only oversampling balances the classes.
unweighted_boosting = replace(cost_sensitive_boosting, fraud_weight=1.0)
adaboost = AdaBoost(n_stumps=200, rate=0.1)


def logistic_regression(training: TrainingSet) -> Transformer:
    """Fit the linear baseline, minimising the total log loss plus half the squared L2 norm of the coefficients."""
    # MLlib divides the loss by the total weight, and balanced weights sum to the row count.
    estimator = LogisticRegression(
        maxIter=1000,
        regParam=1 / training.n_rows,
        standardization=False,
        weightCol="weight",
    )
    return estimator.fit(training.with_balanced_weights())


def decision_tree(training: TrainingSet) -> Transformer:
    """Fit a single, interpretable decision tree."""
    estimator = DecisionTreeClassifier(
        maxDepth=10, minInstancesPerNode=5, weightCol="weight", seed=training.seed
    )
    return estimator.fit(training.with_balanced_weights())


def mlp(
    training: TrainingSet,
    max_iterations: int = 500,
    patience: int = 10,
    tolerance: float = 1e-4,
) -> Transformer:
    """Fit a perceptron with hidden layers of 64 and 32 units, using a 10% validation split for early stopping."""
    return fit_perceptron(training, (64, 32), max_iterations, patience, tolerance)


LEARNERS: dict[str, Learner] = {
    "logistic_regression": logistic_regression,
    "decision_tree": decision_tree,
    "random_forest": random_forest,
    "gradient_boosting": gradient_boosting,
    "cost_sensitive_boosting": cost_sensitive_boosting,
    "balanced_boosting": balanced_boosting,
    "adaboost": adaboost,
    "mlp": mlp,
}


def describe_learner(learner: Learner) -> str:
    """Return a string that identifies a learner across runs: a function's qualified name or an object's ``repr``."""
    return (
        f"{learner.__module__}.{learner.__qualname__}"
        if isfunction(learner)
        else repr(learner)
    )
