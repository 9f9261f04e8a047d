"""Data marts: reports and predictions computed from a run date's silver tables and written to the gold layer.

Marts are optional. A deployment selects them by name and can define custom marts in SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from orecart.analytics import activity, amounts, customers, orders, sales, sketches
from orecart.errors import ConfigError
from orecart.history import changes, snapshots
from orecart.learning.buyers import future_spend, repeat_purchase
from orecart.learning.cancellation import predict_cancellation_risk
from orecart.learning.clusters import customer_clusters
from orecart.learning.forecast import forecast_revenue
from orecart.models.catalog import MODELS
from orecart.models.gold import customer_spend
from orecart.plans.layers import CHECK_RESULTS
from orecart.quality import accounts, diagnostics
from orecart.schemas import SNAPSHOT_DATE
from orecart.session import map_concurrently
from orecart.sources.lake import Lake, lineage_metadata


@dataclass(frozen=True)
class SilverView:
    """Mart inputs: the staging tables for a run date, plus earlier snapshots for comparisons."""

    lake: Lake
    day: date

    @property
    def users(self) -> DataFrame:
        return self.lake.silver("stg_users").read(self.day)

    @property
    def orders(self) -> DataFrame:
        return self.lake.silver("stg_orders").read(self.day)

    @property
    def days(self) -> list[date]:
        """The dates through the run date for which both tables are staged, in ascending order."""
        staged_dates = [
            set(self.lake.silver(name).dates(end=self.day))
            for name in ("stg_users", "stg_orders")
        ]
        return sorted(set.intersection(*staged_dates))

    @property
    def last_two(self) -> list[date]:
        """The previous staged date, if any, and the run date."""
        return self.days[-2:]

    def users_on(self, run_dates: Sequence[date]) -> DataFrame:
        return self.lake.silver("stg_users").read_dates(run_dates)

    def orders_on(self, run_dates: Sequence[date]) -> DataFrame:
        return self.lake.silver("stg_orders").read_dates(run_dates)


Mart = Callable[[SilverView], DataFrame]


def _segment_migration(view: SilverView) -> DataFrame:
    run_dates = view.last_two
    return changes.segment_migration(
        view.users_on(run_dates), view.orders_on(run_dates), run_dates
    )


def _orders_with_segment(view: SilverView) -> DataFrame:
    run_dates = view.days
    return snapshots.with_segment_as_of(
        view.orders,
        customer_spend(view.users_on(run_dates), view.orders_on(run_dates)),
        run_dates,
    )


MARTS: dict[str, Mart] = {
    # Sales
    "sales_rollup": lambda view: sales.rollup(view.orders),
    "sales_trend": lambda view: sales.revenue_trend(view.orders),
    "revenue_anomalies": lambda view: sales.detect_revenue_anomalies(view.orders),
    "segment_monthly_sales": lambda view: sales.monthly_by_segment(
        view.orders, view.users
    ),
    "order_value_percentiles": lambda view: amounts.value_percentiles(view.orders),
    "daily_sales_sketches": lambda view: sketches.build_daily_sketches(view.orders),
    "approx_order_value_quantiles": lambda view: sketches.value_quantiles(view.orders),
    # Customers
    "rolling_active_buyers": lambda view: activity.rolling_buyers(view.orders),
    "buyer_growth_accounting": lambda view: activity.growth_accounting(view.orders),
    "cohort_retention": lambda view: activity.cohort_retention(view.orders, view.users),
    "signup_conversion": lambda view: activity.signup_conversion(
        view.orders, view.users
    ),
    "top_customers_by_month": lambda view: customers.top_by_month(
        view.orders, view.users
    ),
    "revenue_concentration": lambda view: customers.concentration(view.orders),
    "rfm_scores": lambda view: customers.rfm_scores(view.orders, view.day),
    "order_running_spend": lambda view: orders.running_spend(view.orders),
    "approx_heavy_buyers": lambda view: sketches.find_heavy_hitter_buyers(view.orders),
    # Data quality
    "user_profile": lambda view: diagnostics.profile_columns(view.users),
    "order_profile": lambda view: diagnostics.profile_columns(view.orders),
    "repeated_user_ids": lambda view: diagnostics.repeated_keys(view.users, "user_id"),
    "repeated_order_ids": lambda view: diagnostics.repeated_keys(
        view.orders, "order_id"
    ),
    "orphan_orders": lambda view: diagnostics.orphan_orders(
        view.orders, view.users, view.users_on(view.days)
    ),
    "reconcile_gold_revenue": lambda view: diagnostics.revenue_bridge(
        view.orders, view.users
    ),
    "double_submitted_orders": lambda view: orders.find_duplicate_submissions(
        view.orders
    ),
    "order_amount_outliers": lambda view: amounts.compute_inlier_ranges(view.orders),
    "similar_user_accounts": lambda view: accounts.find_similar_accounts(view.users),
    "user_identity_groups": lambda view: accounts.resolve_identities(
        view.users_on(view.days)
    ),
    # Comparisons with earlier run dates
    "status_transitions": lambda view: changes.status_transitions(
        view.orders_on(view.last_two), view.last_two
    ),
    "sales_restatements": lambda view: changes.sales_restatements(
        view.orders_on(view.last_two), view.last_two
    ),
    "segment_migration": _segment_migration,
    "pending_order_aging": lambda view: snapshots.pending_aging(
        view.orders_on([view.day])
    ),
    "orders_with_segment_as_of": _orders_with_segment,
    # Predictions as of the run date; outcome columns are dropped because actuals are not yet known
    "predict_repeat_purchase": lambda view: repeat_purchase(view.orders, view.day).drop(
        "reordered"
    ),
    "predict_customer_spend": lambda view: future_spend(view.orders, view.day).drop(
        "actual_spend"
    ),
    "forecast_daily_revenue": lambda view: forecast_revenue(view.orders, view.day).drop(
        "actual_revenue"
    ),
    "score_pending_orders": lambda view: predict_cancellation_risk(view.orders),
    "cluster_customers": lambda view: customer_clusters(view.orders, view.day),
}


def sql_mart(query: str) -> Mart:
    """Create a mart from Spark SQL. Placeholders such as ``{stg_orders}`` resolve to that model's rows for the run date."""

    def build(view: SilverView) -> DataFrame:
        referenced_models = [model for model in MODELS if f"{{{model.name}}}" in query]
        tables = {
            model.name: view.lake.table(model.layer, model.name).read(view.day)
            for model in referenced_models
        }
        return view.lake.spark.sql(query, **tables)

    return build


def select_marts(
    names: Sequence[str], queries: Mapping[str, str] | None = None
) -> dict[str, Mart]:
    """Look up ``names`` among the built-in marts and the custom marts defined by SQL ``queries``."""
    available = MARTS | {
        name: sql_mart(query) for name, query in (queries or {}).items()
    }
    if conflicts := available.keys() & {
        CHECK_RESULTS,
        *(model.name for model in MODELS),
    }:
        raise ConfigError(
            f"a mart cannot be called {', '.join(sorted(conflicts))}: the pipeline writes that table"
        )
    if unknown := [name for name in names if name not in available]:
        raise ConfigError(
            f"unknown mart(s) {', '.join(unknown)}; the marts are {', '.join(available)}"
        )
    return {name: available[name] for name in names}


def build_marts(lake: Lake, run_date: date, marts: Mapping[str, Mart]) -> None:
    """Overwrite the ``run_date`` partition of each mart's gold table. A failed mart does not block the others."""
    view = SilverView(lake, run_date)
    lineage = lineage_metadata(
        run_date, lake.silver("stg_users"), lake.silver("stg_orders")
    )

    def write_mart(name: str) -> None:
        lake.gold(name).write(run_date, marts[name](view).drop(SNAPSHOT_DATE), lineage)

    map_concurrently(lake.spark, write_mart, marts)
