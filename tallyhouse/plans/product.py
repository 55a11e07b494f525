"""Run the five user analyses together and build the feature adoption report from their stored results."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.sql import literal, aliased_columns, explode_rows
from tallyhouse.models.churn import HORIZON_DAYS
from tallyhouse.operators.behavior import APP_EVENTS
from tallyhouse.plans import loads
from tallyhouse.plans.analyses import ANALYSES
from tallyhouse.session import run_in_parallel
from tallyhouse.settings import Run
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse import catalog
from tallyhouse.warehouse.spec import TableSpec
from tallyhouse.warehouse.table import Warehouse


def analyse_product(landing: Landing, warehouse: Warehouse, run: Run) -> DataFrame:
    """Write profiles, funnel, activation probabilities, segments and churn scores; return :func:`feature_adoption`.

    All five analyses use the run's ``event_pattern``. Churn is scored as of the latest date with a known outcome.
    """

    def write_analysis(spec: TableSpec) -> None:
        offset_days = HORIZON_DAYS if spec is catalog.CHURN_PREDICTION else 0
        as_of_run = replace(
            run, target_date=run.target_date - timedelta(days=offset_days)
        )
        warehouse[spec].replace(
            ANALYSES[spec.name](landing, warehouse, as_of_run), run.started_at
        )

    profile_job = partial(loads.user_behavior, landing, warehouse, run)
    run_in_parallel(
        warehouse.spark,
        [profile_job, *(partial(write_analysis, s) for s in catalog.ANALYSIS_RESULTS)],
    )
    return feature_adoption(warehouse, run.event_pattern)


def feature_adoption(warehouse: Warehouse, event_pattern: str = "{}") -> DataFrame:
    """Return usage counts, adoption rate, funnel users and activation probability for each milestone and feature."""
    agg_exprs = {"profiles": "count(*)"}
    for counter in APP_EVENTS:
        agg_exprs |= {
            f"users_{counter}": f"count_if({counter} > 0)",
            counter: f"coalesce(sum({counter}), 0)",
        }
    rows = (
        {
            "event_name": literal(name),
            "spelled_name": literal(event_pattern.format(name)),
            "users": f"users_{counter}",
            "event_count": counter,
            "adoption": ratio(f"users_{counter}", "profiles"),
        }
        for counter, name in APP_EVENTS.items()
    )
    usage_df = (
        warehouse[catalog.USER_BEHAVIOR]
        .read()
        .agg(*aliased_columns(**agg_exprs))
        .select(explode_rows(rows))
    )
    funnel_df = (
        warehouse[catalog.ACTIVATION_FUNNEL]
        .read()
        .selectExpr("event_name", "users AS funnel_users")
    )
    probabilities_df = (
        warehouse[catalog.ACTIVATION_PROBABILITY]
        .read()
        .select("event_name", "probability")
    )
    return usage_df.join(funnel_df, "event_name", "left").join(
        probabilities_df, "event_name", "left"
    )
