"""Probability calibration for log-likelihood ratios."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Log ratios beyond this scale are compressed so that a few outliers cannot flatten the curve.
_RATIO_SCALE = 0.05


class Calibration(NamedTuple):
    """A logistic curve that maps log ratios to probabilities."""

    slope: float
    intercept: float

    def __call__(self, ratios: np.ndarray) -> np.ndarray:
        logits = self.slope * np.arcsinh(ratios / _RATIO_SCALE) + self.intercept
        return np.exp(-np.logaddexp(0, -logits))

    def probability(self, ratio: Column) -> Column:
        """Return the calibrated probability as a column expression."""
        return 1 / (
            1 + F.exp(-self.slope * F.asinh(ratio / _RATIO_SCALE) - self.intercept)
        )

    @classmethod
    def fit(cls, ratios: np.ndarray, is_toxic: np.ndarray) -> "Calibration":
        """Fit Platt scaling with the damped Newton method.

        Soft targets keep the parameters finite when the classes are separable.
        """
        positives = is_toxic.sum()
        negatives = (~is_toxic).sum()
        targets = np.where(
            is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        features = np.stack([np.arcsinh(ratios / _RATIO_SCALE), np.ones_like(ratios)])
        init_params = params = np.array(
            [_RATIO_SCALE, np.log((positives + 1) / (negatives + 1))]
        )

        def loss(candidate: np.ndarray) -> float:
            logits = candidate @ features
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        for _ in range(100):
            probs = cls(*params)(ratios)
            hessian = (features * probs * (1 - probs)) @ features.T + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, features @ (probs - targets))
            while loss(params - step) > loss(params):
                step /= 2
            params = params - step
            if np.abs(step).max() < 1e-7:
                break
        return cls(*(params if params[0] > 0 else init_params).tolist())
