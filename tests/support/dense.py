"""Textbook reference implementations on dense matrices, suitable only for small inputs."""

import numpy as np
import pandas as pd


def design(df, predictors):
    return np.column_stack([np.ones(len(df)), df[list(predictors)].to_numpy(float)])


def z_scores(df, reference_df=None):
    reference_df = df if reference_df is None else reference_df
    return ((df - reference_df.mean()) / reference_df.std(ddof=0)).fillna(0)


def fit_least_squares(x, y):
    """Return the OLS coefficients, their standard errors and the residual sum of squares."""
    coef = np.linalg.lstsq(x, y)[0]
    rss = float(((y - x @ coef) ** 2).sum())
    return (
        coef,
        np.sqrt(np.linalg.inv(x.T @ x).diagonal() * rss / (len(y) - x.shape[1])),
        rss,
    )


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def fit_logistic(x, y, penalty=0.0, weight=1.0):
    """Return coefficients, standard errors and log-likelihood. The intercept is not penalised."""
    y = np.asarray(y)
    ridge = np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    coef = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(x @ coef)
        information = x.T * (weight * p * (1 - p)) @ x + ridge
        coef += np.linalg.solve(information, x.T @ (weight * (y - p)) - ridge @ coef)
    log_likelihood = np.log(np.where(y == 1, p, 1 - p)).sum()
    return coef, np.sqrt(np.linalg.inv(information).diagonal()), log_likelihood


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = labels.sum()
    return (ranks[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def best_threshold_accuracy(df, feature_cols, label_col):
    """Return the accuracy of the best single-feature threshold rule (decision stump)."""
    labels = df[label_col].to_numpy()
    accuracies = (
        ((values > np.unique(values)[:, None]) == labels).mean(axis=1)
        for values in df[list(feature_cols)].to_numpy(float).T
    )
    return max(np.maximum(accuracy, 1 - accuracy).max() for accuracy in accuracies)


class MixedModel:
    """Linear mixed model with random intercepts and slopes, using each group's full covariance."""

    def __init__(self, df, group, x, y):
        self.groups = {
            name: (design(rows, [x]), rows[y].to_numpy())
            for name, rows in df.groupby(group)
        }

    def at(self, intercept_var, covariance, slope_var, residual_var):
        """Return the REML deviance, fixed effects, their standard errors and random effects."""
        g = np.array([[intercept_var, covariance], [covariance, slope_var]])
        blocks = {
            name: (x, y, np.linalg.inv(x @ g @ x.T + residual_var * np.eye(len(y))))
            for name, (x, y) in self.groups.items()
        }
        information = sum(x.T @ w @ x for x, _, w in blocks.values())
        coef = np.linalg.solve(
            information, sum(x.T @ w @ y for x, y, w in blocks.values())
        )
        deviance = np.linalg.slogdet(information)[1] + sum(
            (y - x @ coef) @ w @ (y - x @ coef) - np.linalg.slogdet(w)[1]
            for x, y, w in blocks.values()
        )
        random_effects = {
            name: g @ x.T @ w @ (y - x @ coef) for name, (x, y, w) in blocks.items()
        }
        return (
            deviance,
            coef,
            np.sqrt(np.linalg.inv(information).diagonal()),
            random_effects,
        )

    def is_best_at(self, variances, random_slope):
        """Return True if no sampled valid perturbation of the variances lowers REML deviance."""
        a, b, c, residual_var = variances
        eigenvalues, eigenvectors = np.linalg.eigh([[a, b], [b, c]])
        cov_factor = eigenvectors * np.sqrt(eigenvalues.clip(0))
        deviance = self.at(*variances)[0]
        rng = np.random.default_rng(0)
        for perturbation in rng.normal(scale=0.002, size=(4, 5)):
            for step in (perturbation, -perturbation):
                shift = (
                    np.sqrt(residual_var)
                    * step[:4].reshape(2, 2)
                    * [[1], [random_slope]]
                )
                g = (cov_factor + shift) @ (cov_factor + shift).T
                if (
                    self.at(g[0, 0], g[0, 1], g[1, 1], residual_var * (1 + step[4]))[0]
                    < deviance - 1e-7
                ):
                    return False
        return True
