"""Historical snapshots of the two products, computed in one pass rather than once per date.

A customer's history is modeled as a few intervals. Daily counts are a running sum of +1 at each interval's start
and -1 after its end, so customer rows are never replicated per date. Rows are aggregated to one per customer and
day before any window function, so the number of days bounds each window partition, even for the guest account.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    make_date,
    max_by,
    sequence,
    struct,
    when,
    year,
)

from vitrine.defaults import PUBLISH_TIME, WINDOW_DAYS
from vitrine.functions.utc import explode_date_range, utc_date, utc_instant
from vitrine.operators.curation import filter_keyed_deliveries, landed_before_run
from vitrine.operators.frames import date_spine, single_row, union_by_name, sum_or_zero
from vitrine.operators.products import in_window
from vitrine.sources.feeds import CUSTOMERS


def _day_before_next(date_col: str, window: WindowSpec, last_date: date) -> Column:
    return coalesce(date_sub(lead(date_col).over(window), 1), lit(last_date))


def _count_open_intervals_per_day(
    intervals: DataFrame, group_cols: list[str], first_date: date, last_date: date
) -> DataFrame:
    """Count the [``since``, ``until``] intervals covering each ``day`` per group, as ``n_open``.

    Days with no open interval are omitted. The running sum processes at most one row per group and day.
    """

    def build_delta(day: Column, delta: int) -> Column:
        return struct(
            greatest(day, lit(first_date)).alias("step_day"), lit(delta).alias("step")
        )

    deltas = (
        intervals.select(
            *group_cols,
            inline(
                array(
                    build_delta(col("since"), 1), build_delta(date_add("until", 1), -1)
                )
            ),
        )
        .where(col("step_day") <= last_date)
        .groupBy(*group_cols, "step_day")
        .agg(F.sum("step").alias("step"))
    )
    running_window = Window.partitionBy(*group_cols).orderBy("step_day")
    running_totals = deltas.withColumns(
        {
            "n_open": F.sum("step").over(running_window),
            "until": _day_before_next("step_day", running_window, last_date),
        }
    )
    return running_totals.where(col("n_open") > 0).select(
        *group_cols,
        explode_date_range(col("step_day"), col("until")).alias("day"),
        "n_open",
    )


def _build_state_intervals(
    deliveries: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Build validity intervals (``since`` to ``until``) of each customer's state as seen by the daily runs.

    Each run with a new delivery for the customer starts an interval, even if the state is unchanged.
    """
    first_seen = greatest(
        date_add(utc_date("landed_at", day_starts=PUBLISH_TIME), 1), lit(first_date)
    )
    per_day = (
        filter_keyed_deliveries(
            CUSTOMERS, deliveries.where(landed_before_run(last_date))
        )
        .groupBy("customer_id", first_seen.alias("since"))
        .agg(
            max_by("customer_state", "landing_seq").alias("state"),
            F.max("landing_seq").alias("landing_seq"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    return per_day.select(
        "customer_id",
        max_by("state", "landing_seq").over(customer_window).alias("customer_state"),
        "since",
        _day_before_next("since", customer_window, last_date).alias("until"),
    )


def customers_by_state_history(
    deliveries: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Rebuild the customers-by-state product for each date, as of that date's daily run."""
    intervals = _build_state_intervals(deliveries, first_date, last_date)
    return _count_open_intervals_per_day(
        intervals, ["customer_state"], first_date, last_date
    ).select(
        "customer_state",
        col("n_open").alias("total_clientes"),
        col("day").alias("data_referencia"),
    )


def state_flows(deliveries: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Break down each state's day-over-day change into new, moved-in and moved-out customers."""

    def build_flow(state_col: str, flow_type: str) -> Column:
        return struct(
            col(state_col).alias("customer_state"), lit(flow_type).alias("flow")
        )

    current_state = "customer_state"
    previous_state = "previous.customer_state"
    move_flows = array(
        build_flow(current_state, "moved_in"), build_flow(previous_state, "moved_out")
    )
    flows = when(isnull("previous"), array(build_flow(current_state, "new"))).when(
        ~equal_null(current_state, previous_state), move_flows
    )
    return (
        _build_state_intervals(deliveries, first_date - timedelta(1), last_date)
        .withColumn(
            "previous",
            lag(struct(current_state)).over(
                Window.partitionBy("customer_id").orderBy("since")
            ),
        )
        .where(col("since") >= first_date)
        .select(col("since").alias("data_referencia"), inline(flows))
        .groupBy("data_referencia", "customer_state")
        .agg(
            *(
                count_if(col("flow") == flow_type).alias(f"n_{flow_type}")
                for flow_type in ("new", "moved_in", "moved_out")
            )
        )
    )


def build_activity_intervals(
    customers: DataFrame,
    orders: DataFrame,
    last_date: date,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Build each customer's intervals of consecutive active days from purchases through ``last_date``."""
    purchase_days = (
        orders.where(
            col("order_purchase_timestamp") < utc_instant(last_date + timedelta(1))
        )
        .groupBy("customer_id", utc_date("order_purchase_timestamp").alias("day"))
        .count()
        .join(customers.select("customer_id"), "customer_id")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    follows_gap = datediff("day", lag("day").over(customer_window)) > window_days + 1
    return (
        purchase_days.withColumn("follows_gap", follows_gap)
        .withColumn("spell", count_if("follows_gap").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("day").alias("active_from"),
            date_add(F.max("day"), window_days).alias("active_until"),
            F.sum("count").alias("n_orders"),
        )
        .drop("spell")
    )


def active_totals_history(
    customers: DataFrame,
    orders: DataFrame,
    first_date: date,
    last_date: date,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count active customers as of each date, ignoring purchases made after that date."""
    orders_in_window = orders.where(
        in_window(col("order_purchase_timestamp"), first_date, window_days)
    )
    activity_intervals = build_activity_intervals(
        customers, orders_in_window, last_date, window_days
    )
    intervals = activity_intervals.withColumnsRenamed(
        {"active_from": "since", "active_until": "until"}
    )
    all_dates = date_spine(orders.sparkSession, first_date, last_date, "day")
    return (
        union_by_name(
            all_dates,
            _count_open_intervals_per_day(intervals, [], first_date, last_date),
        )
        .groupBy(col("day").alias("data_referencia"))
        .agg(sum_or_zero("n_open").alias("total_ativos"))
    )


def _month_number(day: Column) -> Column:
    return year(day) * 12 + F.month(day) - 1


def _month_end(month_number: Column) -> Column:
    return last_day(
        make_date(floor(month_number / 12).cast("int"), month_number % 12 + 1, lit(1))
    )


def _summarize_intervals_by_month(intervals: DataFrame) -> DataFrame:
    """Count activity intervals by the ``first`` and ``last`` month end they cover, ``entry`` and ``lapses``.

    ``entry`` is the customer's flow type in the first month, and ``lapses`` is whether they churn after the last.
    With a short window, an interval may cover no month end, and the gap between two may fall within one month.
    """
    first, last = col("first"), col("last")
    customer_window = Window.partitionBy("customer_id").orderBy("active_from")
    month_intervals = (
        intervals.withColumn("first", _month_number(col("active_from")))
        .withColumn("last", _month_number(date_add("active_until", 1)) - 1)
        .withColumn("is_debut", first == F.min(first).over(customer_window))
        .where(first <= last)
    )
    entry_flow = when(col("is_debut"), "new").when(
        lag(last).over(customer_window) == first - 1, "retained"
    )
    lapses = ~lead(first).over(customer_window).eqNullSafe(last + 1)
    classified = month_intervals.select(
        first,
        last,
        entry_flow.otherwise("returned").alias("entry"),
        lapses.alias("lapses"),
    )
    return classified.groupBy(*classified.columns).count()


def monthly_flows(
    customers: DataFrame,
    orders: DataFrame,
    last_month_end: date,
    months: int,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count active, new, retained, returned and lapsed customers at each of the last ``months`` month ends."""
    first = col("first")
    last = col("last")
    month = col("month")
    end_month = _month_number(lit(last_month_end))
    start_month = end_month - months + 1
    flow = (
        when(month == first, col("entry"))
        .when(month <= last, "retained")
        .when(col("lapses"), "lapsed")
    )
    flows = (
        _summarize_intervals_by_month(
            build_activity_intervals(customers, orders, last_month_end, window_days)
        )
        .withColumn("month", explode(sequence(first, last + 1)))
        .where(month.between(start_month, end_month))
        .select("month", flow.alias("flow"), "count")
    )
    all_months = single_row(
        orders.sparkSession, explode(sequence(start_month, end_month)).alias("month")
    )

    def count_customers(*flow_types: str) -> Column:
        return sum_or_zero(when(col("flow").isin(*flow_types), col("count")))

    return (
        union_by_name(all_months, flows)
        .groupBy(_month_end(month).alias("month_end"))
        .agg(
            count_customers("new", "retained", "returned").alias("n_active"),
            *(
                count_customers(flow_type).alias(f"n_{flow_type}")
                for flow_type in ("new", "retained", "returned", "lapsed")
            ),
        )
    )
