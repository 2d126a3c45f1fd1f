"""Linear SVM training on a bounded sample, and probability calibration of its margins."""

import numpy as np


def fit_linear_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a primal SVM using Newton's method (Chapelle, 2007), with the bias fixed at -1."""
    penalty = np.full(features.shape[1], 0.5 / cost)

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ np.float32(weights) - 1), 0)

    def loss(weights: np.ndarray) -> float:
        return penalty @ weights**2 + (slack(weights) ** 2).sum()

    def newton_step(weights: np.ndarray) -> np.ndarray:
        is_support = slack(weights) > 0
        support_vectors = features[is_support]
        hessian = support_vectors.T @ support_vectors + np.diag(penalty)
        return (
            np.linalg.solve(
                hessian, np.float32(labels[is_support] + 1) @ support_vectors
            )
            - weights
        )

    return _minimise(loss, newton_step, np.zeros(features.shape[1]))


def calibrate(margins: np.ndarray, is_positive: np.ndarray) -> list[float]:
    """Return the slope and intercept of a sigmoid from margin to probability (Platt, 1999)."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((1 - is_positive).sum() + 2)
    )
    # Clip to match the SVM loss, which ignores how far beyond the margin a sentence lies.
    design_matrix = np.column_stack([margins.clip(-1, 1), np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, design_matrix @ params) - targets * (design_matrix @ params)
        ).sum()

    def newton_step(params: np.ndarray) -> np.ndarray:
        probs = sigmoid(design_matrix @ params)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        return np.linalg.solve(hessian, (targets - probs) @ design_matrix)

    return _minimise(loss, newton_step, np.zeros(2)).tolist()


def _minimise(loss, newton_step, params: np.ndarray) -> np.ndarray:
    for _ in range(50):
        step, current_loss = newton_step(params), loss(params)
        candidates = (params + step / 2**halvings for halvings in range(12))
        next_params = next(
            (p for p in candidates if loss(p) < current_loss * (1 - 1e-5)), None
        )
        if next_params is None:
            break
        params = next_params
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
