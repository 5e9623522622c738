"""DuckDB SQL stating what the order-line and part jobs return."""

from strata.jobs.gold_sql import _share

LINEITEM_FLAG_COVERAGE_SQL = f"""
WITH counts AS (SELECT l_returnflag, l_linestatus, count(*) AS n FROM lineitem GROUP BY 1, 2)
SELECT l_returnflag, l_linestatus, CAST(n AS BIGINT) AS lines,
       {_share("n", "(SELECT sum(n) FROM counts)")} AS coverage_percentage
FROM counts
"""

ORDER_LINE_RANK_SQL = """
WITH counts AS (SELECT l_orderkey, count(*) AS n FROM lineitem GROUP BY l_orderkey)
SELECT l_orderkey, CAST(n AS BIGINT) AS lines, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM counts
"""

PART_TYPE_OVERVIEW_SQL = f"""
WITH profile AS (
  SELECT p_type, count(*) AS n, avg(p_retailprice) AS avg_retailprice, avg(p_size) AS avg_size
  FROM part GROUP BY p_type
),
shares AS (SELECT *, {_share("n", "(SELECT sum(n) FROM profile)")} AS coverage_percentage FROM profile)
SELECT p_type, CAST(n AS BIGINT) AS parts, avg_retailprice, avg_size, n < 30 AS low_data_flag,
       coverage_percentage, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank,
       coverage_percentage >= 40 AS dominant_category_flag
FROM shares
"""

PART_BRAND_MODE_BY_SIZE_SQL = """
WITH pairs AS (SELECT p_size, p_brand, count(*) AS n FROM part GROUP BY p_size, p_brand),
modes AS (
  SELECT *, row_number() OVER (PARTITION BY p_size ORDER BY n DESC, p_brand ASC NULLS LAST) AS rn FROM pairs
)
SELECT p_size, p_brand AS mode_brand, CAST(n AS BIGINT) AS mode_frequency, n >= 3 AS mode_reliable_flag
FROM modes WHERE rn = 1
"""

LINEITEM_QUANTITY_PERCENTILES_SQL = """
WITH cum AS (
  SELECT l_returnflag, l_quantity AS v,
         count(*) OVER (PARTITION BY l_returnflag ORDER BY l_quantity
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         count(*) OVER (PARTITION BY l_returnflag) AS n
  FROM lineitem WHERE l_quantity IS NOT NULL
)
SELECT l_returnflag, min(v) FILTER (WHERE c >= 0.25 * n) AS p25_quantity,
       min(v) FILTER (WHERE c >= 0.5 * n) AS median_quantity, min(v) FILTER (WHERE c >= 0.75 * n) AS p75_quantity
FROM cum GROUP BY l_returnflag
"""
