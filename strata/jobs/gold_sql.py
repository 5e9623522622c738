"""DuckDB SQL stating what the gold jobs return (run-time columns left out).

Shares round the double's text half up, which is how Spark rounds doubles; quantiles
take the smallest value with at least p*n values at or below it.
"""

from strata.jobs.silver_sql import SILVER_CHAIN

SEGMENT = "CASE WHEN length < 50 THEN 'short' WHEN length < 100 THEN 'medium' ELSE 'long' END"


def _share(n: str, total: str) -> str:
    return f"CAST(round(CAST(CAST({n} / {total} * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


def _quartiles(value: str, names: tuple[str, str, str], group: str | None, source: str, extra: str = "") -> str:
    part = f"PARTITION BY {group}" if group else ""
    keys = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    picks = ",\n       ".join(
        f"min(v) FILTER (WHERE c >= {p} * n) AS {name}" for p, name in zip((0.25, 0.5, 0.75), names)
    )
    return f"""cum AS (
  SELECT {keys}{value} AS v,
         count(*) OVER ({part} ORDER BY {value} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         count(*) OVER ({part}) AS n
  FROM {source} WHERE {value} IS NOT NULL
)
SELECT {keys}{picks}{extra}
FROM cum {by}"""


FILM_LENGTH_METRICS_SQL = f"""{SILVER_CHAIN}
SELECT CAST(count(*) AS BIGINT) AS total_films, avg(length) AS avg_length, min(length) AS min_length,
       max(length) AS max_length, 'gold_film_length_metrics' AS job_name, 'v1' AS job_version
FROM trusted
"""

RENTAL_RATE_METRICS_SQL = f"""{SILVER_CHAIN}
SELECT CAST(count(*) AS BIGINT) AS total_films, avg(rental_rate) AS avg_rental_rate,
       min(rental_rate) AS min_rental_rate, max(rental_rate) AS max_rental_rate,
       'gold_rental_rate_metrics' AS job_name, 'v1' AS job_version
FROM trusted
"""

FILMS_BY_RATING_SQL = f"""{SILVER_CHAIN}
SELECT rating, CAST(count(*) AS BIGINT) AS films_per_rating, avg(rental_rate) AS avg_rental_rate,
       avg(length) AS avg_length, 'gold_film_metrics_by_rating' AS job_name, 'v1' AS job_version
FROM trusted GROUP BY rating
"""

FILMS_BY_LENGTH_SQL = f"""{SILVER_CHAIN}
SELECT length, CAST(count(*) AS BIGINT) AS films_per_length, avg(rental_rate) AS avg_rental_rate,
       list(rental_rate ORDER BY rental_rate) AS list_rental_rate,
       'gold_film_metrics_by_length' AS job_name, 'v1' AS job_version
FROM trusted GROUP BY length
"""

COVERAGE_RATINGS_SQL = f"""{SILVER_CHAIN},
counts AS (SELECT rating, count(*) AS n FROM trusted GROUP BY rating)
SELECT rating, CAST(n AS BIGINT) AS count_rating, {_share("n", "(SELECT sum(n) FROM counts)")} AS coverage_percentage,
       'gold_coverage_ratings' AS job_name, 'v1' AS job_version
FROM counts
"""

COVERAGE_LENGTH_SEGMENTS_SQL = f"""{SILVER_CHAIN},
counts AS (SELECT {SEGMENT} AS length_segment, count(*) AS n FROM trusted GROUP BY 1)
SELECT length_segment, CAST(n AS BIGINT) AS count_length_segment,
       {_share("n", "(SELECT sum(n) FROM counts)")} AS coverage_percentage,
       'gold_coverage_length_segments' AS job_name, 'v1' AS job_version
FROM counts
"""

RANKINGS_FILMS_PER_LENGTH_SQL = f"""{SILVER_CHAIN},
counts AS (SELECT length, count(*) AS n FROM trusted GROUP BY length)
SELECT length, CAST(n AS BIGINT) AS films, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank,
       'gold_rankings_more_films_per_length' AS job_name, 'v1' AS job_version
FROM counts
"""

RANKINGS_FILMS_PER_RATING_SQL = f"""{SILVER_CHAIN},
counts AS (SELECT rating, count(*) AS n FROM trusted GROUP BY rating)
SELECT rating, CAST(n AS BIGINT) AS films, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank,
       'gold_rankings_more_films_per_rating' AS job_name, 'v1' AS job_version
FROM counts
"""

LOW_DATA_BY_RATING_SQL = f"""{SILVER_CHAIN}
SELECT rating, CAST(count(*) AS BIGINT) AS films, count(*) < 30 AS low_data_flag,
       'gold_quality_low_data_by_rating' AS job_name, 'v1' AS job_version
FROM trusted GROUP BY rating
"""

STABILITY_BY_RATING_SQL = f"""{SILVER_CHAIN}
SELECT rating, avg(rental_rate) AS avg_rental_rate, stddev_samp(rental_rate) AS stddev_rental_rate,
       CAST(count(*) AS BIGINT) AS films, coalesce(stddev_samp(rental_rate) < 0.5, false) AS stable_result_flag,
       'gold_quality_stability_by_rating' AS job_name, 'v1' AS job_version
FROM trusted GROUP BY rating
"""

MODE_RATING_BY_LENGTH_CTE = """
pairs AS (SELECT length, rating, count(*) AS n FROM trusted GROUP BY length, rating),
modes AS (
  SELECT length, rating, n,
         row_number() OVER (PARTITION BY length ORDER BY n DESC, rating ASC NULLS LAST) AS rn
  FROM pairs
)"""

MODE_RELIABILITY_BY_LENGTH_SQL = f"""{SILVER_CHAIN},{MODE_RATING_BY_LENGTH_CTE}
SELECT length, rating AS mode_rating, CAST(n AS BIGINT) AS mode_frequency, n >= 3 AS mode_reliable_flag,
       'gold_quality_mode_reliability_by_length' AS job_name, 'v1' AS job_version
FROM modes WHERE rn = 1
"""

GLOBAL_RATING_MODE_SQL = f"""{SILVER_CHAIN},
counts AS (SELECT rating, count(*) AS n FROM trusted GROUP BY rating)
SELECT rating, CAST(n AS BIGINT) AS rating_count, 'gold_most_rating_mode' AS job_name, 'v1' AS job_version
FROM counts ORDER BY n DESC, rating ASC NULLS LAST LIMIT 1
"""

RATING_MODE_BY_LENGTH_SQL = f"""{SILVER_CHAIN},{MODE_RATING_BY_LENGTH_CTE}
SELECT length, rating, CAST(n AS BIGINT) AS rating_count, 'gold_rating_mode_by_length' AS job_name,
       'v1' AS job_version
FROM modes WHERE rn = 1
"""

LENGTH_PERCENTILES_SQL = f"""{SILVER_CHAIN},
{_quartiles("length", ("p25_length", "median_length", "p75_length"), None, "trusted",
            ", 'gold_length_percentiles' AS job_name, 'v1' AS job_version")}
"""

RENTAL_RATE_PERCENTILES_SQL = f"""{SILVER_CHAIN},
{_quartiles("rental_rate", ("p25_rental_rate", "median_rental_rate", "p75_rental_rate"), None, "trusted",
            ", 'gold_rental_rate_percentiles' AS job_name, 'v1' AS job_version")}
"""

FILM_OVERVIEW_SQL = f"""{SILVER_CHAIN},
profile AS (
  SELECT rating, count(*) AS n, avg(rental_rate) AS avg_rental_rate, avg(length) AS avg_length,
         stddev_samp(rental_rate) AS sd
  FROM trusted GROUP BY rating
),
shares AS (SELECT *, {_share("n", "(SELECT sum(n) FROM profile)")} AS coverage_percentage FROM profile)
SELECT rating, CAST(n AS BIGINT) AS films_per_rating, avg_rental_rate, avg_length, CAST(n AS BIGINT) AS films,
       n < 30 AS low_data_flag, coalesce(sd < 0.5, false) AS stable_result_flag, coverage_percentage,
       CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank,
       coverage_percentage >= 40 AS dominant_category_flag,
       'gold_mart_film_overview' AS job_name, 'v1' AS job_version
FROM shares
"""

MART_GATE_REPORT_SQL = f"""{SILVER_CHAIN},
mart AS (SELECT DISTINCT rating FROM trusted)
SELECT 'mart_rows' AS "check", CAST(0 AS BIGINT) AS violations, true AS passed,
       CAST((SELECT count(*) FROM mart) AS BIGINT) AS value
UNION ALL
SELECT 'rating_not_null', CAST(count(*) AS BIGINT), count(*) = 0, CAST(count(*) AS BIGINT)
FROM mart WHERE rating IS NULL
"""

LOW_DATA_BY_LENGTH_SQL = f"""{SILVER_CHAIN}
SELECT length, CAST(count(*) AS BIGINT) AS films, count(*) < 30 AS low_data_flag FROM trusted GROUP BY length
"""

LENGTH_KPIS_BY_RATING_SQL = f"""{SILVER_CHAIN}
SELECT rating, CAST(count(*) AS BIGINT) AS films, avg(length) AS avg_length, min(length) AS min_length,
       max(length) AS max_length
FROM trusted GROUP BY rating
"""

RATING_COUNTS_BY_LENGTH_SQL = f"""{SILVER_CHAIN}
SELECT length, rating, CAST(count(*) AS BIGINT) AS films FROM trusted GROUP BY length, rating
"""

LENGTH_PERCENTILES_BY_RATING_SQL = f"""{SILVER_CHAIN},
{_quartiles("length", ("p25_length", "median_length", "p75_length"), "rating", "trusted")}
"""

RENTAL_RATE_PERCENTILES_BY_RATING_SQL = f"""{SILVER_CHAIN},
{_quartiles("rental_rate", ("p25_rental_rate", "median_rental_rate", "p75_rental_rate"), "rating", "trusted")}
"""

FILMS_BY_LENGTH_SEGMENT_SQL = f"""{SILVER_CHAIN}
SELECT {SEGMENT} AS length_segment, CAST(count(*) AS BIGINT) AS films, avg(rental_rate) AS avg_rental_rate,
       avg(length) AS avg_length
FROM trusted GROUP BY 1
"""

FILMS_BY_RATING_AND_SEGMENT_SQL = f"""{SILVER_CHAIN}
SELECT rating, {SEGMENT} AS length_segment, CAST(count(*) AS BIGINT) AS films,
       avg(rental_rate) AS avg_rental_rate, avg(length) AS avg_length
FROM trusted GROUP BY 1, 2
"""

SEGMENT_OVERVIEW_SQL = f"""{SILVER_CHAIN},
profile AS (
  SELECT {SEGMENT} AS length_segment, count(*) AS n, avg(rental_rate) AS avg_rental_rate,
         avg(length) AS avg_length, stddev_samp(rental_rate) AS sd
  FROM trusted GROUP BY 1
),
shares AS (SELECT *, {_share("n", "(SELECT sum(n) FROM profile)")} AS coverage_percentage FROM profile)
SELECT length_segment, CAST(n AS BIGINT) AS films, avg_rental_rate, avg_length, n < 30 AS low_data_flag,
       coalesce(sd < 0.5, false) AS stable_result_flag, coverage_percentage,
       CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank,
       coverage_percentage >= 40 AS dominant_category_flag
FROM shares
"""

STABILITY_BY_LENGTH_SEGMENT_SQL = f"""{SILVER_CHAIN}
SELECT {SEGMENT} AS length_segment, avg(rental_rate) AS avg_rental_rate,
       stddev_samp(rental_rate) AS stddev_rental_rate, CAST(count(*) AS BIGINT) AS films,
       coalesce(stddev_samp(rental_rate) < 0.5, false) AS stable_result_flag
FROM trusted GROUP BY 1
"""

RATING_MODE_BY_SEGMENT_SQL = f"""{SILVER_CHAIN},
pairs AS (SELECT {SEGMENT} AS length_segment, rating, count(*) AS n FROM trusted GROUP BY 1, 2),
modes AS (
  SELECT *, row_number() OVER (PARTITION BY length_segment ORDER BY n DESC, rating ASC NULLS LAST) AS rn
  FROM pairs
)
SELECT length_segment, rating AS mode_rating, CAST(n AS BIGINT) AS mode_frequency, n >= 3 AS mode_reliable_flag
FROM modes WHERE rn = 1
"""

RANK_RATINGS_BY_SEGMENT_SQL = f"""{SILVER_CHAIN},
pairs AS (SELECT {SEGMENT} AS length_segment, rating, count(*) AS n FROM trusted GROUP BY 1, 2)
SELECT length_segment, rating, CAST(n AS BIGINT) AS films,
       CAST(dense_rank() OVER (PARTITION BY length_segment ORDER BY n DESC) AS INTEGER) AS rank
FROM pairs
"""

FILMS_BY_RELEASE_YEAR_SQL = f"""{SILVER_CHAIN}
SELECT release_year, CAST(count(*) AS BIGINT) AS films, avg(rental_rate) AS avg_rental_rate,
       avg(length) AS avg_length
FROM trusted GROUP BY release_year
"""

RANK_RELEASE_YEARS_SQL = f"""{SILVER_CHAIN},
counts AS (SELECT release_year, count(*) AS n FROM trusted GROUP BY release_year)
SELECT release_year, CAST(n AS BIGINT) AS films, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM counts
"""

RATING_MODE_BY_RELEASE_YEAR_SQL = f"""{SILVER_CHAIN},
pairs AS (SELECT release_year, rating, count(*) AS n FROM trusted GROUP BY release_year, rating),
modes AS (
  SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY n DESC, rating ASC NULLS LAST) AS rn
  FROM pairs
)
SELECT release_year, rating, CAST(n AS BIGINT) AS rating_count FROM modes WHERE rn = 1
"""

COVERAGE_BY_RENTAL_RATE_SQL = f"""{SILVER_CHAIN},
counts AS (SELECT rental_rate, count(*) AS n FROM trusted GROUP BY rental_rate)
SELECT rental_rate, CAST(n AS BIGINT) AS films, {_share("n", "(SELECT sum(n) FROM counts)")} AS coverage_percentage
FROM counts
"""
