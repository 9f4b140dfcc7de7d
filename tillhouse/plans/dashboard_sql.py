"""DuckDB SQL reference queries for `dashboard`."""

from tillhouse.plans import reports_sql as reports

DASHBOARD_REFRESH = f"""
SELECT 'kpi' AS panel, 'all' AS label, NULL::TEXT AS detail,
       total_revenue AS revenue, total_profit AS profit, total_orders AS tally
FROM ({reports.HEADLINE_KPIS})
UNION ALL SELECT 'region', region_name, NULL, total_revenue, NULL, NULL FROM ({reports.REVENUE_BY_REGION})
UNION ALL SELECT 'period', period, NULL, revenue, NULL, NULL FROM ({reports.REVENUE_BY_PERIOD})
UNION ALL SELECT 'day_type', day_type, NULL, revenue, NULL, num_orders FROM ({reports.DAY_TYPE_SHARE})
UNION ALL SELECT 'category', category, NULL, revenue, profit, NULL FROM ({reports.CATEGORY_PERFORMANCE})
UNION ALL SELECT 'segment', segment, NULL, total_revenue, NULL, num_customers FROM ({reports.SEGMENT_PERFORMANCE})
UNION ALL SELECT 'product', product_name, category, revenue, NULL, units_sold FROM ({reports.TOP_PRODUCTS})
"""
