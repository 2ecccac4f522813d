"""SQL text of the published views.

Views are stored as text so that each read resolves the table's current
files; the report mirrors ``operators.retention.customer_retention``.
"""

from __future__ import annotations


def retention_view_sql(fact_path: str, compat: bool = False) -> str:
    """The weekly retention report over the sales fact stored at ``fact_path``."""
    new_rev = "sum(CASE WHEN n = 1 THEN revenue END)"
    ret_rev = "sum(CASE WHEN n > 1 THEN revenue END)"
    if compat:
        new_rev += " * greatest(count_if(n > 1), 1)"
        ret_rev += " * greatest(count_if(n = 1), 1)"
    return f"""
WITH per_customer AS (
    SELECT trunc(date_from_unix_date(CAST(floor(date_id / 86400) AS INT)), 'week') AS period_id,
           customer_id,
           count(1) AS n,
           sum(payment_amount) AS revenue,
           count_if(payment_amount < 0) AS refund_rows
    FROM parquet.`{fact_path}`
    GROUP BY 1, 2
)
SELECT 'weekly' AS period_name,
       period_id,
       CAST(count_if(n = 1) AS BIGINT) AS new_customers_count,
       CAST({new_rev} AS DECIMAL(38,2)) AS new_customers_revenue,
       CAST(count_if(n > 1) AS BIGINT) AS returning_customers_count,
       CAST({ret_rev} AS DECIMAL(38,2)) AS returning_customers_revenue,
       CAST(nullif(count_if(refund_rows > 0), 0) AS BIGINT) AS refunded_customer_count,
       CAST(nullif(sum(refund_rows), 0) AS BIGINT) AS customers_refunded
FROM per_customer
GROUP BY period_id"""
