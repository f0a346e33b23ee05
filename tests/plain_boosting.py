"""Single-machine reference implementation of gradient boosting.

It shares no code with the learner and uses different binning and random sampling.
"""

import numpy as np
import pandas as pd

from thresher.operators.dictionary import Features
from thresher.settings import LearnerSettings

BINS = 64


def reference_boosting(
    train: pd.DataFrame,
    valid: pd.DataFrame,
    features: Features,
    target: str,
    settings: LearnerSettings,
) -> np.ndarray:
    """Fit on ``train`` and return the predicted log-odds for ``valid``.

    Missing numerical values go in the lowest bin, and categorical features are one-hot encoded.
    """
    combined = pd.concat([train, valid])
    labels = train[target].to_numpy()
    rng = np.random.default_rng(0)
    binned = (
        combined[list(features.numerical)]
        .rank(pct=True)
        .mul(BINS - 2)
        .add(1)
        .fillna(0)
        .to_numpy(np.uint8)
    )
    one_hot = pd.get_dummies(combined[list(features.categorical)], dummy_na=True)
    codes = np.hstack([binned, one_hot.loc[:, one_hot.sum() >= 100].to_numpy(np.uint8)])
    margins = np.zeros(len(combined))

    def grow_tree(rows: np.ndarray, depth: int) -> None:
        sampled_rows = rows[sample_mask[rows]]
        gradient = residuals[sampled_rows].sum()
        hessian = hessians[sampled_rows].sum()
        if depth < settings.max_depth:
            n_columns = sampled_codes.shape[1]
            bin_indices = (
                sampled_codes[sampled_rows] + np.arange(n_columns) * BINS
            ).reshape(-1)
            g, h = (
                np.bincount(
                    bin_indices,
                    weights[sampled_rows].repeat(n_columns),
                    n_columns * BINS,
                )
                .reshape(n_columns, BINS)
                .cumsum(axis=1)
                for weights in (residuals, hessians)
            )
            split_scores = g**2 / (h + 1) + (gradient - g) ** 2 / (hessian - h + 1)
            split_scores[np.minimum(h, hessian - h) < 1] = 0
            column, threshold = divmod(split_scores.argmax(), BINS)
            if split_scores.max() > gradient**2 / (hessian + 1):
                grow_tree(rows[sampled_codes[rows, column] <= threshold], depth + 1)
                grow_tree(rows[sampled_codes[rows, column] > threshold], depth + 1)
                return
        margins[rows] += settings.learn_rate * gradient / (hessian + 1)

    for _ in range(settings.ntrees):
        probabilities = 1 / (1 + np.exp(-margins[: len(train)]))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sample_mask = (rng.random(len(combined)) < settings.subsample) & (
            np.arange(len(combined)) < len(train)
        )
        sampled_codes = codes[
            :, rng.random(codes.shape[1]) < settings.col_sample_rate_per_tree
        ].copy()
        grow_tree(np.arange(len(combined)), 0)
    return margins[len(train) :]
