"""The one model of :mod:`gapcube.queries.models` that SQL can state."""

from gapcube.queries.reports_sql import GENDER_SHARE_TREND

FORECAST_GENDER_SHARE = f"""
WITH point AS (SELECT *, dump_date - max(dump_date) OVER () AS day FROM ({GENDER_SHARE_TREND})),
line AS (
    SELECT sitelink, gender, 365 * regr_slope(total, day) AS yearly, regr_intercept(total, day) + yearly AS ahead
    FROM point GROUP BY sitelink, gender HAVING count(DISTINCT day) > 1)
SELECT sitelink, gender, if(abs(yearly) < 1e-6, 0, yearly) AS people_per_year,
       if(ahead < 1e-6, 0, ahead) AS forecast_total,
       forecast_total / nullif(sum(forecast_total) OVER (PARTITION BY sitelink), 0) AS forecast_share
FROM line"""
