"""Weekly unit sales for each product, forecast from its own history and tested on the last four weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.sequence import materialize

HORIZON = 4
# Weeks of history that a forecast may look back on, and the windows that decide which forecast to trust.
LOOKBACKS = (4, 8, 13, 26, 52)
TRIALS = 4
_WEEKS = HORIZON * (TRIALS + 1) + max(LOOKBACKS)


def weekly_units(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """``product_id, week, units`` of dated orders' lines. Week -1 ends with the day of the latest order."""
    dated = order_headers.where("order_date is not null").select("order_id", F.to_date("order_date").alias("day"))
    end = dated.agg(F.date_add(F.max("day"), 1)).scalar()
    weeks = dated.select("order_id", F.floor(F.date_diff("day", end) / 7).cast("int").alias("week"))
    return (order_details.where("quantity is not null").select("order_id", "product_id", "quantity").join(weeks, "order_id")
            .groupBy("product_id", "week").agg(F.sum("quantity").alias("units")))


def _typical_weeks(origin: int) -> dict[str, Column]:
    """Candidate forecasts for the weeks from ``origin`` on, each from the weeks before it only."""
    found = {}
    for weeks in LOOKBACKS:
        past = F.slice("series", _WEEKS + origin - weeks + 1, weeks)
        total = F.aggregate(past, F.lit(0.0), lambda a, x: a + x)
        found[f"mean of {weeks}"] = total / weeks
        ordered = F.array_sort(past)
        found[f"median of {weeks}"] = (F.element_at(ordered, (weeks + 1) // 2) + F.element_at(ordered, weeks // 2 + 1)) / 2
    return {name: F.greatest(value, F.lit(0.0)) for name, value in found.items()}


def _error(origin: int, forecast: Column) -> Column:
    """Absolute error over the four weeks from ``origin`` on."""
    actual = F.slice("series", _WEEKS + origin + 1, HORIZON)
    return F.aggregate(actual, F.lit(0.0), lambda a, x: a + F.abs(x - forecast))


def product_demand_forecast(products: DataFrame, order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """``product_id, week_start, actual_units, forecast_units`` for the last four and the next four weeks.

    The current week ends with the day of the latest order. A forecast is the mean or median of a product's weekly
    units over some number of past weeks, the same for all products. Which one is used is decided by the smallest
    total error over the four spans of four weeks before the forecast span, each forecast from what came before it.
    The last four weeks are so forecast as if they hadn't happened yet. Most products sell in few weeks, where a
    median, often 0, is closer than a mean.

    ``actual_units`` adds up the known quantities of all order lines, whatever the order's status, and is NULL for
    coming weeks. Lines of unknown or undated orders don't count. Without any dated order there are no rows.

    Sales are summed by product and week before anything else, so a best-seller costs one row a week.
    """
    sales = weekly_units(order_headers, order_details).where(F.col("week") >= -_WEEKS)
    by_week = sales.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("weeks"))
    units = F.transform(F.sequence(F.lit(-_WEEKS), F.lit(-1)), lambda week: F.coalesce(F.col("weeks")[week], F.lit(0)))
    series = materialize(products.select("product_id").join(by_week, "product_id", "left")
                         .select("product_id", F.coalesce(units, F.array_repeat(F.lit(0), _WEEKS)).cast("array<bigint>")
                                 .alias("series")), "weekly_sales")

    starts = (-HORIZON, 0)
    trials = {(start, name): sum(_error(origin, _typical_weeks(origin)[name])
                                 for origin in range(start - HORIZON * TRIALS, start, HORIZON))
              for start in starts for name in _typical_weeks(start)}
    errors = series.agg(*[F.sum(error) for error in trials.values()]).first()
    best = {start: min((error or 0.0, place, name) for place, ((s, name), error) in enumerate(zip(trials, errors))
                       if s == start)[2] for start in starts}

    end = order_headers.agg(F.date_add(F.to_date(F.max("order_date")), 1)).scalar()
    weeks = F.array(*[F.struct(
        F.lit(start + week).alias("week"),
        (F.col("series")[_WEEKS + start + week] if start < 0 else F.lit(None).cast("bigint")).alias("actual_units"),
        _typical_weeks(start)[best[start]].alias("forecast_units")) for start in starts for week in range(HORIZON)])
    return (series.select("product_id", F.explode(weeks).alias("w"), end.alias("end")).where("end is not null")
            .select("product_id", F.date_add("end", F.col("w.week") * 7).alias("week_start"), "w.actual_units",
                    "w.forecast_units"))
