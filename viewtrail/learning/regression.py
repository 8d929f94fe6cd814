"""Linear regression fitted in a single aggregation and returned as a column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def fit_linear(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Return the least-squares prediction of ``label`` from the non-null ``features`` columns.

    Only the sums of pairwise products are collected to the driver. Constant or duplicate features
    get minimum-norm weights, and an empty training set yields a prediction of 0.
    """
    terms = ["1", *features]
    products = [
        f"sum(double({a}) * double({b}))" for a in terms for b in [*terms, label]
    ]
    sums = np.array(train_df.selectExpr(*products).first(), dtype=float)
    moments = np.nan_to_num(sums).reshape(len(terms), -1)
    weights = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-10)[0]
    return sum(
        expr(f"double({term})") * weight
        for term, weight in zip(terms, weights.tolist())
    )
