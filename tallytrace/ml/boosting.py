"""Gradient-boosted trees with log loss and Newton-step leaf values (Friedman, Hastie and Tibshirani, 2000).

MLlib's implementation runs one job per level, tree and model. Here all models share each pass over the data, and
tree construction is pipelined: each tree starts as soon as the previous one has its root. A tree's upper splits
therefore use gradients that are stale by a few trees. Its final split and leaf values account for all earlier
trees, as in standard boosting.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, exp

from tallytrace.kernels.trees import sum_leaf_values
from tallytrace.kernels.vectors import as_matrix
from tallytrace.ml.training_set import SharedPassLearner, TrainingSet
from tallytrace.ml.tree_passes import Binning, Fit, Splits, Tree, grow_together


class TreeEnsemble(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted tree ensemble. Like an MLlib classifier, it reads ``features`` and adds ``probability``."""

    features = Param(
        Params._dummy(), "features", "per tree and node, the feature that is tested"
    )
    thresholds = Param(
        Params._dummy(),
        "thresholds",
        "per tree and node, the value above which a row goes right",
    )
    leaves = Param(
        Params._dummy(),
        "leaves",
        "per tree and leaf, what is added to the log-odds of fraud",
    )
    gains = Param(
        Params._dummy(), "gains", "per feature, the loss that its splits saved"
    )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total split gain, or all zeros if there are no splits."""
        gains = np.array(self.getOrDefault(self.gains))
        return DenseVector(gains / (gains.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = (self.features, self.thresholds, self.leaves)
        return with_probability(
            dataset, *(np.array(self.getOrDefault(param)) for param in params)
        )


def with_probability(
    df: DataFrame, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> DataFrame:
    """Add the ``probability`` of both classes, given stacked trees whose leaf values sum to the log-odds of fraud."""

    @arrow_udf("double")
    def log_odds(values: pa.Array) -> pa.Array:
        return pa.array(
            sum_leaf_values(as_matrix(values).T.copy(), features, thresholds, leaves)
        )

    scored = df.withColumn(
        "probability", 1 / (1 + exp(-log_odds(vector_to_array("features"))))
    )
    return scored.withColumn(
        "probability", array_to_vector(array(1 - col("probability"), "probability"))
    )


@dataclass(frozen=True)
class GradientBoosting(SharedPassLearner):
    """A gradient-boosted tree learner.

    Attributes:
        fraud_weight: the weight of a fraud row relative to a clean row. None uses the clean-to-fraud ratio.
        penalty: the L2 penalty on leaf values. Also the minimum Hessian sum required in each child of a split.
        overlap: whether to pipeline tree construction. Sequential construction takes ``depth`` times as many passes.
    """

    n_trees: int
    depth: int
    fraud_weight: float | None = 1.0
    rate: float = 0.1
    penalty: float = 1.0
    n_bins: int = 32
    overlap: bool = True

    @classmethod
    def fit_together(
        cls, jobs: Sequence[tuple["GradientBoosting", TrainingSet]]
    ) -> Iterator[tuple[int, TreeEnsemble]]:
        """Fit all jobs in shared passes, using only as many passes as the longest job needs."""

        def compute_residuals_and_hessians(
            labels: np.ndarray, margins: np.ndarray
        ) -> list[np.ndarray]:
            probabilities = (1 + np.tanh(margins / 2)) / 2
            return [labels - probabilities, probabilities * (1 - probabilities)]

        binnings = Binning.of_all(
            [(training.rows, learner.n_bins) for learner, training in jobs]
        )
        fits = [
            _GradientBoostingFit(
                learner,
                binning,
                learner.fraud_weight or training.n_clean / training.n_fraud,
            )
            for (learner, training), binning in zip(jobs, binnings)
        ]
        for index in grow_together(fits, compute_residuals_and_hessians):
            yield index, fits[index].ensemble()


class _GradientBoostingFit(Fit):
    def __init__(
        self, settings: GradientBoosting, binning: Binning, fraud_weight: float
    ) -> None:
        super().__init__(binning, [1.0, fraud_weight])
        self._settings = settings
        self._penalty = settings.penalty * self.weights[0]
        self._gains = np.zeros(len(binning.limits))

    def advance(self, splits: list[Splits]) -> None:
        updated_trees = list(map(self._deepened, self.growing, splits))
        self.trees += [
            tree
            for tree in updated_trees
            if len(tree.leaves) == 1 << self._settings.depth
        ]
        self.growing = [
            tree
            for tree in updated_trees
            if len(tree.leaves) < 1 << self._settings.depth
        ]
        can_start_tree = self._settings.overlap or not self.growing
        if (
            can_start_tree
            and len(self.trees) + len(self.growing) < self._settings.n_trees
        ):
            self.growing.append(Tree())

    def ensemble(self) -> TreeEnsemble:
        features, split_bins, leaves = map(np.stack, zip(*self.trees))
        params = {
            "features": features,
            "thresholds": self.binning.limits[features, split_bins],
            "leaves": leaves,
        }
        return TreeEnsemble()._set(
            gains=self._gains.tolist(),
            **{name: arr.tolist() for name, arr in params.items()}
        )

    def _deepened(self, tree: Tree, splits: Splits) -> Tree:
        """Apply each leaf's highest-gain split. A leaf with no positive-gain split routes all its rows left."""
        leaf, feature, split_bin, left_sums, right_sums = splits
        gains = (
            self._saving(left_sums)
            + self._saving(right_sums)
            - self._saving(left_sums + right_sums)
        )
        gains[np.minimum(left_sums[:, 1], right_sums[:, 1]) < self._penalty] = 0
        leaf_offsets = np.flatnonzero(np.diff(leaf, prepend=-1))
        best = leaf_offsets + [
            leaf_gains.argmax() for leaf_gains in np.split(gains, leaf_offsets[1:])
        ]
        accepted = best[gains[best] > 0]
        np.add.at(self._gains, feature[accepted], gains[accepted] / self.weights[0])

        split_rules = np.tile([0, self._settings.n_bins - 1], (len(tree.leaves), 1))
        split_rules[leaf[accepted]] = np.stack(
            [feature[accepted], split_bin[accepted]], axis=1
        )
        child_sums = np.zeros((len(tree.leaves), 2, 2))
        child_sums[leaf[best], 0] = left_sums[best] + right_sums[best]
        child_sums[leaf[accepted]] = np.stack(
            [left_sums[accepted], right_sums[accepted]], axis=1
        )
        return tree.deepened(
            *split_rules.T,
            self._settings.rate
            * child_sums[..., 0]
            / (child_sums[..., 1] + self._penalty)
        )

    def _saving(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, 0] ** 2 / (sums[:, 1] + self._penalty) / 2
