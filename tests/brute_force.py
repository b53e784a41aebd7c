"""Brute-force pandas reference implementations of the models and splits."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd

KEYS = ["item_id", "user_id", "year_idx", "month_idx"]


def predict(
    train: pd.DataFrame,
    holdout: pd.DataFrame,
    n_effects: int,
    shrinkage: float,
    mu=None,
    unseen=np.nan,
) -> pd.Series:
    mu = train.rating.mean() if mu is None else mu
    residuals = train.rating - mu
    prediction = pd.Series(mu, holdout.index)
    for key in KEYS[:n_effects]:
        groups = residuals.groupby(train[key])
        effect = groups.sum() / (groups.size() + shrinkage)
        residuals = residuals - train[key].map(effect)
        prediction = prediction + holdout[key].map(effect).fillna(unseen)
    return prediction


def rmse(
    train: pd.DataFrame,
    holdout: pd.DataFrame,
    n_effects: int,
    shrinkage: float,
    mu=None,
) -> float:
    return math.sqrt(
        (
            (predict(train, holdout, n_effects, shrinkage, mu) - holdout.rating) ** 2
        ).mean(skipna=False)
    )


def assign_strata(ratings: pd.Series) -> pd.Series:
    boundaries = sorted(set(ratings.quantile([0, 0.25, 0.5, 0.75, 1])))[1:-1]
    return ratings.map(lambda rating: sum(boundary < rating for boundary in boundaries))


def assert_exact_stratified_sample(
    df: pd.DataFrame, is_sampled: pd.Series, fraction: Fraction
) -> None:
    for _, flags in is_sampled.groupby(assign_strata(df.rating)):
        assert flags.sum() == math.ceil(len(flags) * fraction)


def is_holdout_eligible(
    df: pd.DataFrame, is_sampled: pd.Series, keys: list[str]
) -> pd.Series:
    return is_sampled & np.logical_and.reduce(
        [df[key].isin(df[key][~is_sampled]) for key in keys]
    )
