"""AdaBoost over decision stumps, which MLlib lacks (SAMME; Zhu et al., 2009).

Each boosting round is a single ``tree_passes`` pass shared by all fits, which sums the sample weights by fit,
feature, bin and class. These small histograms determine each fit's next stump and its weight.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tallytrace.ml.boosting import with_probability
from tallytrace.ml.training_set import SharedPassLearner, TrainingSet
from tallytrace.ml.tree_passes import Binning, Fit, Splits, Tree, grow_together


class Stump(NamedTuple):
    """Adds ``above`` to the log-odds of fraud where a feature exceeds ``threshold``, and ``below`` elsewhere."""

    feature: int
    threshold: float
    below: float
    above: float


class StumpEnsemble(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """An ensemble of fitted stumps. Like an MLlib classifier, it reads ``features`` and adds ``probability``."""

    stumps = Param(
        Params._dummy(), "stumps", "the feature, threshold and two votes of each stump"
    )

    @classmethod
    def of(cls, stumps: Sequence[Stump]) -> "StumpEnsemble":
        """Create an ensemble from fitted stumps."""
        return cls()._set(stumps=[list(stump) for stump in stumps])

    @classmethod
    def certain_of(cls, label: int) -> "StumpEnsemble":
        """Create a constant model whose score is exactly ``label``."""
        log_odds = 1000.0 if label else -1000.0
        return cls.of([Stump(0, 0.0, log_odds, log_odds)])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stumps = np.array(self.getOrDefault(self.stumps), float).reshape(
            -1, len(Stump._fields)
        )
        return with_probability(
            dataset, stumps[:, [0, 0]].astype(int), stumps[:, [1, 1]], stumps[:, 2:]
        )


@dataclass(frozen=True)
class AdaBoost(SharedPassLearner):
    """Fits up to ``n_stumps`` stumps, each split at one of a feature's ``n_bins`` quantiles by Gini impurity.

    Training stops early if a stump is perfect or no better than chance.
    """

    n_stumps: int = 200
    rate: float = 0.1
    n_bins: int = 64

    @classmethod
    def fit_together(
        cls, jobs: Sequence[tuple["AdaBoost", TrainingSet]]
    ) -> Iterator[tuple[int, StumpEnsemble]]:
        """Fit all jobs in shared passes over the data, using only as many passes as the longest fit needs."""

        def compute_weights_by_class(
            labels: np.ndarray, margins: np.ndarray
        ) -> list[np.ndarray]:
            sample_weights = np.exp((0.5 - labels) * margins)
            return [sample_weights * (labels == label) for label in (0, 1)]

        binnings = Binning.of_all(
            [(training_set.rows, learner.n_bins) for learner, training_set in jobs]
        )
        fits = [
            _AdaBoostFit(learner, binning)
            for (learner, _), binning in zip(jobs, binnings)
        ]
        for index in grow_together(fits, compute_weights_by_class):
            yield index, fits[index].ensemble()


class _AdaBoostFit(Fit):
    def __init__(self, settings: AdaBoost, binning: Binning) -> None:
        super().__init__(binning)
        self._settings = settings

    def advance(self, splits: list[Splits]) -> None:
        ((_, feature, last_bin, below, above),) = splits
        total_weight = (below[0] + above[0]).sum()
        leaf_weights = np.stack([below, above], axis=1) / total_weight
        best_split = (
            (leaf_weights.prod(axis=2) / leaf_weights.sum(axis=2).clip(min=1e-300))
            .sum(axis=1)
            .round(12)
            .argmin()
        )
        error = round(float(leaf_weights[best_split].min(axis=1).sum()), 12)
        if error < 0.5:
            stump_weight = (
                self._settings.rate * log((1 - error) / error) if error else 1.0
            )
            leaf_values = np.where(
                leaf_weights[best_split, :, 1] > leaf_weights[best_split, :, 0],
                stump_weight,
                -stump_weight,
            )
            self.trees.append(
                Tree().deepened(feature[best_split], last_bin[best_split], leaf_values)
            )
        if not 0 < error < 0.5 or len(self.trees) == self._settings.n_stumps:
            self.growing = []
        else:
            # The stump scales the total weight by a known factor. Renormalize to keep the sums precise.
            self.weights *= (
                self.capacity
                / total_weight
                / (
                    (1 - error) * np.exp(-stump_weight / 2)
                    + error * np.exp(stump_weight / 2)
                )
            )

    def ensemble(self) -> StumpEnsemble:
        splits = [(int(tree.features[1]), tree.thresholds[1]) for tree in self.trees]
        leaf_values = (tree.leaves.tolist() for tree in self.trees)
        return StumpEnsemble.of(
            [
                Stump(split[0], float(self.binning.limits[split]), *values)
                for split, values in zip(splits, leaf_values)
            ]
        )
