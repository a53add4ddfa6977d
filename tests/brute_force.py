"""Brute-force reference implementations of the statistics and models, used to verify the operators."""

import numpy as np


def finite_values(values) -> np.ndarray:
    values = np.array(values, float)
    return values[np.isfinite(values)]


def distances(baseline, current) -> dict[str, float | None]:
    baseline, current = finite_values(baseline), finite_values(current)
    if not (len(baseline) and len(current)):
        return dict.fromkeys(["ks", "wasserstein", "jensen_shannon"])
    support = np.union1d(baseline, current)
    p, q = ((sample[:, None] == support).mean(axis=0) for sample in (baseline, current))
    cdf_diffs = np.abs(np.cumsum(p - q))
    divergence = (
        sum(np.sum(s[s > 0] * np.log(2 * s[s > 0] / (p + q)[s > 0])) for s in (p, q))
        / 2
    )
    return {
        "ks": cdf_diffs.max(),
        "wasserstein": cdf_diffs[:-1] @ np.diff(support),
        "jensen_shannon": np.sqrt(divergence),
    }


def auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """Compute ROC-AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression at each distinct score, using the max-min formula over all intervals containing it."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cum_counts, cum_positives = (
        np.append(0, np.cumsum(np.bincount(inverse, weights)))
        for weights in (None, labels)
    )
    fitted = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return unique_scores, fitted


class Logistic:
    """Class-balanced, L2-regularized logistic regression on standardized features, fitted with Newton's method."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.center = features.mean(axis=0)
        self.spread = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1.0)
        design = self._design(features)
        weights = (
            len(labels) / (2 * np.bincount(labels.astype(int)))[labels.astype(int)]
        )
        penalty = np.diag([1.0] * features.shape[1] + [0.0])
        self.coefficients = np.zeros(design.shape[1])
        for _ in range(50):
            probs = self.predict(features)
            gradient = (
                design.T @ (weights * (probs - labels)) + penalty @ self.coefficients
            )
            hessian = (design.T * weights * probs * (1 - probs)) @ design + penalty
            self.coefficients -= np.linalg.solve(hessian, gradient)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(features), -700, 700)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (self._design(features) * self.coefficients).sum(axis=1)

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self.center) / self.spread, np.ones(len(features))]
        )


class Pca:
    """SVD-based PCA of the mean-imputed, standardized baseline, retaining over 65% of the variance."""

    def __init__(self, baseline: np.ndarray):
        self.center = np.array(
            [
                finite_values(column).mean() if len(finite_values(column)) else np.nan
                for column in baseline.T
            ]
        )
        imputed = np.where(np.isfinite(baseline), baseline, self.center)
        has_variance = np.array(
            [len(np.unique(finite_values(column))) > 1 for column in baseline.T]
        )
        self.spread = np.where(has_variance, imputed.std(axis=0), 1.0)
        _, singular_values, components = np.linalg.svd(
            self._standardize(baseline), full_matrices=False
        )
        cum_variance_ratio = np.cumsum(singular_values**2) / np.sum(singular_values**2)
        n_components = int(np.argmax(cum_variance_ratio > 0.65)) + 1
        self.components = components[:n_components]
        self.explained_share = cum_variance_ratio[n_components - 1]

    def residuals(self, features: np.ndarray) -> np.ndarray:
        z = self._standardize(features)
        return z - z @ self.components.T @ self.components

    def _standardize(self, features: np.ndarray) -> np.ndarray:
        return np.nan_to_num(
            (np.where(np.isfinite(features), features, self.center) - self.center)
            / self.spread
        )


def split_into_chunks(rows: np.ndarray, chunk_size: int = 200) -> list[np.ndarray]:
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
