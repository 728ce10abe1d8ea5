"""Configurable thresholds for the fraud detectors."""

from dataclasses import dataclass
from fractions import Fraction

SEED = 42


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging suspicious activity.

    Attributes:
        window_seconds: maximum time span of a circular payment or a lapping pair.
        lapping_ratio: two totals form a lapping pair if they differ by less than this fraction of
            their mean. Stored as a ``Fraction`` so the comparison can use exact arithmetic.
        density_lookahead: number of subsequent documents included in the density metrics.
        dense_documents: minimum number of documents for a minute to count as dense.
        rapid_gap_seconds: a gap between consecutive documents is rapid if it is below this value.
        min_chain_length: minimum number of rapid gaps in a chain.
        max_chain_length: maximum number of rapid gaps in a chain.
        extreme_zscore: z-score beyond which an amount is an outlier.
        burst_seconds: length of the window used to count each vendor's documents.
        burst_documents: minimum number of documents in that window to count as a burst.
    """

    window_seconds: int = 300
    lapping_ratio: Fraction = Fraction("0.2")
    density_lookahead: int = 20
    dense_documents: int = 15
    rapid_gap_seconds: int = 5
    min_chain_length: int = 3
    max_chain_length: int = 8
    extreme_zscore: float = 3.0
    burst_seconds: int = 60
    burst_documents: int = 50

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value <= 0:
                raise ValueError(f"{name} must be positive, got {value}")
        if not isinstance(self.lapping_ratio, Fraction) or self.lapping_ratio > 1:
            raise ValueError(
                "lapping_ratio must be a Fraction of at most 1, such as Fraction('0.2')"
            )
        if self.min_chain_length > self.max_chain_length:
            raise ValueError("min_chain_length must not exceed max_chain_length")


DEFAULTS = Thresholds()
