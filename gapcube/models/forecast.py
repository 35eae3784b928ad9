"""Linear forecasts of the number of people per project and gender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.fills import Fill

DAYS_PER_YEAR = 365

# Treat smaller magnitudes as floating-point noise, which would otherwise yield large shares of a near-zero total.
EPSILON = 1e-6


def linear_forecast(
    counts: DataFrame, fills: Sequence[Fill], days_ahead: int = DAYS_PER_YEAR
) -> DataFrame:
    """Return ``people_per_year``, ``forecast_total`` and ``forecast_share`` from counts per fill, project and gender.

    All (project, gender) pairs share the same dates and a missing count is treated as zero, so each
    least-squares fit needs only two sums. Returns no rows if there are fewer than two distinct dates.
    """
    day_offsets = {
        fill.fill_id: (fill.dump_date - fills[-1].dump_date).days for fill in fills
    }
    n = len(day_offsets)
    sum_x = sum(day_offsets.values())
    denominator = n * sum(x * x for x in day_offsets.values()) - sum_x**2
    x_expr = f"CAST(map({', '.join(f'{fill_id}, {offset}' for fill_id, offset in day_offsets.items())}) AS map<bigint, double>)[fill_id]"
    return (
        counts.filter(F.lit(denominator > 0))
        .groupBy("sitelink", "gender")
        .agg(
            F.expr("double(sum(total)) AS sum_y"),
            F.expr(f"sum({x_expr} * total) AS sum_xy"),
        )
        .selectExpr(
            "*",
            f"try_divide({n} * sum_xy - ({sum_x}) * sum_y, {denominator}D) AS slope",
        )
        .selectExpr(
            "sitelink",
            "gender",
            f"slope * {DAYS_PER_YEAR} AS yearly",
            f"try_divide(sum_y - slope * ({sum_x}), {n}) + slope * {days_ahead:d} AS ahead",
        )
        .selectExpr(
            "sitelink",
            "gender",
            f"IF(abs(yearly) < {EPSILON}, 0, yearly) AS people_per_year",
            f"IF(ahead < {EPSILON}, 0, ahead) AS forecast_total",
        )
        .selectExpr(
            "*",
            "try_divide(forecast_total, sum(forecast_total) OVER (PARTITION BY sitelink)) AS forecast_share",
        )
    )
