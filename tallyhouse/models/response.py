"""Model the response of daily downloads to each paid channel's spend using ridge regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators.overview import sum_on_date_spine
from tallyhouse.operators.paid import pivot_spend_by_channel
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.sources.ad_networks import CHANNELS

BASELINE = "baseline"

_COLUMN_TYPES = {"term": "string", "weight": "double", "attributed_downloads": "double"}


def download_response(
    store: DataFrame, paid: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Estimate downloads per unit of spend by channel, a daily baseline, and the downloads attributed to each.

    Each date in ``store`` is one observation. The fit minimises the sum of squared errors plus ``penalty``
    times the sum of squared channel weights. Spark aggregates the observations into sums and covariances,
    and centring removes the unpenalised intercept (the baseline) from the normal equations.
    """
    daily_df = sum_on_date_spine(
        [store.select("date", "downloads")], [pivot_spend_by_channel(paid)]
    )
    terms = (*CHANNELS, "downloads")
    moments = daily_df.agg(
        *aliased_columns(
            days="count(*)",
            sums=f"array({', '.join(f'double(sum({term}))' for term in terms)})",
            covariances=f"array({', '.join(f'covar_pop({a}, {b})' for a in CHANNELS for b in terms)})",
        )
    ).first()
    if not moments.days:
        return create_literal_df(store.sparkSession, _COLUMN_TYPES, [])

    scatter_matrix = moments.days * np.reshape(
        moments.covariances, (len(CHANNELS), len(terms))
    )
    weights = np.linalg.solve(
        scatter_matrix[:, :-1] + penalty * np.eye(len(CHANNELS)), scatter_matrix[:, -1]
    )
    *spend, downloads = moments.sums
    attributed = weights * spend
    organic = downloads - float(attributed.sum())
    rows = [
        *zip(CHANNELS, weights.tolist(), attributed.tolist()),
        (BASELINE, organic / moments.days, organic),
    ]
    return create_literal_df(store.sparkSession, _COLUMN_TYPES, rows)
