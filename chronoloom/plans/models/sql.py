"""DuckDB reference SQL for the status forecast. The classifiers are tested on held-out outcomes instead."""

from chronoloom.plans.products.sql import DAILY_STATES

_STATUSES = "['ordered', 'in stock', 'reserved', 'out of stock', 'expired', 'stopped']"

STATUS_FORECAST = f"""
    WITH RECURSIVE names AS (SELECT unnest({_STATUSES} || ['other', 'deleted']) AS state),
    product_days AS (
        SELECT state, lead(state) OVER (PARTITION BY id ORDER BY date_actual) AS next_state
        FROM (SELECT *, CASE WHEN operation_type = 'D' THEN 'deleted' WHEN status_nm IN {_STATUSES} THEN status_nm
                             ELSE 'other' END AS state
              FROM {DAILY_STATES})),
    chances AS (
        SELECT a.state, b.state AS next_state,
               coalesce((SELECT avg((next_state = b.state)::INT) FROM product_days WHERE state = a.state),
                        (a.state = b.state)::INT) AS chance
        FROM names a, names b),
    projection AS (
        SELECT 0 AS days_ahead, state,
               (SELECT count(*) FROM product_days WHERE state = names.state AND next_state IS NULL)::DOUBLE
                   AS expected_products
        FROM names
        UNION ALL
        SELECT days_ahead + 1, next_state, sum(expected_products * chance)
        FROM projection JOIN chances USING (state) WHERE days_ahead < 30 GROUP BY ALL)
    FROM projection"""
