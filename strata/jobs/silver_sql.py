"""DuckDB SQL stating what the silver jobs return, over the input tables as views.

Used as an independent statement of the expected rows in tests. DuckDB's ``trim(x, ' ')``
strips only U+0020 like Spark's ``trim``; string order is by code point in both.
"""

# Prepared film rows: typed, title trimmed of spaces, rating upper-cased.
PREPARED_CTE = """
prepared AS (
  SELECT TRY_CAST(film_id AS INTEGER) AS film_id,
         trim(title, ' ') AS title,
         TRY_CAST(release_year AS INTEGER) AS release_year,
         language_id,
         TRY_CAST(rental_rate AS DOUBLE) AS rental_rate,
         TRY_CAST(length AS INTEGER) AS length,
         upper(rating) AS rating
  FROM film
)"""

# Rows passing the four row rules; a NULL fails its rule.
VALID_CTE = """
valid AS (
  SELECT * FROM prepared
  WHERE coalesce(film_id > 0, false) AND title IS NOT NULL
    AND coalesce(rental_rate >= 0, false) AND coalesce(length > 0, false)
)"""

# One survivor per film id by the fixed order, NULLs last.
SURVIVORS_CTE = """
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY film_id
    ORDER BY title ASC NULLS LAST, release_year ASC NULLS LAST, rating ASC NULLS LAST,
             rental_rate ASC NULLS LAST, length ASC NULLS LAST, language_id ASC NULLS LAST) AS rn
  FROM valid
),
survivors AS (
  SELECT film_id, title, release_year, language_id, rental_rate, length, rating FROM ranked WHERE rn = 1
)"""

# Silver without its run-time column, and the trusted rows.
SILVER_CTE = """
silver AS (
  SELECT film_id, title, release_year,
         CASE WHEN coalesce(rating, 'UNRATED') IN ('G', 'PG', 'PG-13', 'R', 'NC-17', 'UNRATED')
              THEN coalesce(rating, 'UNRATED') ELSE 'UNRATED' END AS rating,
         rental_rate, length,
         'silver' AS data_layer, 'film' AS source_table, 'v1.0' AS pipeline_version,
         'local' AS environment,
         coalesce(release_year < 1900, false) AS has_quality_issues,
         CASE WHEN release_year < 1900 THEN 'INVALID_RELEASE_YEAR' END AS quality_issue_reason
  FROM survivors
),
trusted AS (SELECT * FROM silver WHERE NOT has_quality_issues)"""

SILVER_CHAIN = f"WITH {PREPARED_CTE},{VALID_CTE},{SURVIVORS_CTE},{SILVER_CTE}"

BRONZE_FILM_EXTRACT_SQL = """
SELECT film_id, title, release_year, language_id, rental_rate, length, rating FROM film
"""

BRONZE_SNAPSHOT_REPORT_SQL = """
SELECT column_name, data_type, position, (SELECT count(*) FROM film) AS row_count
FROM (VALUES ('film_id', 'bigint', 1), ('title', 'string', 2), ('release_year', 'int', 3),
             ('language_id', 'smallint', 4), ('rental_rate', 'decimal(4,2)', 5),
             ('length', 'smallint', 6), ('rating', 'string', 7)) AS t(column_name, data_type, position)
"""

# Silver without silver_processed_at (the run time).
SILVER_FILM_SQL = f"""{SILVER_CHAIN}
SELECT film_id, title, release_year, rating, rental_rate, length, data_layer, source_table,
       pipeline_version, environment, has_quality_issues, quality_issue_reason
FROM silver
"""

# Trusted rows without silver_processed_at.
TRUSTED_FILMS_SQL = f"""{SILVER_CHAIN}
SELECT film_id, title, release_year, rating, rental_rate, length, data_layer, source_table,
       pipeline_version, environment, has_quality_issues, quality_issue_reason
FROM trusted
"""

SILVER_GATE_REPORT_SQL = f"""{SILVER_CHAIN},
figures AS (
  SELECT count(*) AS n, count(DISTINCT film_id) + max(CASE WHEN film_id IS NULL THEN 1 ELSE 0 END) AS keys,
         count(*) FILTER (WHERE film_id <= 0) AS bad_id,
         count(*) FILTER (WHERE title IS NULL) AS no_title,
         count(*) FILTER (WHERE rental_rate < 0) AS bad_rate,
         count(*) FILTER (WHERE length <= 0) AS bad_length
  FROM silver
),
report AS (
  SELECT 'not_empty' AS "check", CASE WHEN n = 0 THEN 1 ELSE 0 END AS violations FROM figures
  UNION ALL SELECT 'unique_film_id', n - coalesce(keys, 0) FROM figures
  UNION ALL SELECT 'film_id_positive', bad_id FROM figures
  UNION ALL SELECT 'title_not_null', no_title FROM figures
  UNION ALL SELECT 'rental_rate_non_negative', bad_rate FROM figures
  UNION ALL SELECT 'length_positive', bad_length FROM figures
)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM report
"""

DEDUPLICATED_FILMS_SQL = f"""WITH {PREPARED_CTE},{VALID_CTE},{SURVIVORS_CTE}
SELECT film_id, title, release_year, rating, rental_rate, length FROM survivors
"""

REJECTED_FILM_ROWS_SQL = """
SELECT film_id, title, release_year, language_id, rental_rate, length, rating, reject_reasons
FROM (
  SELECT *, list_filter(
      [CASE WHEN NOT coalesce(TRY_CAST(film_id AS INTEGER) > 0, false) THEN 'film_id_positive' END,
       CASE WHEN trim(title, ' ') IS NULL THEN 'title_not_null' END,
       CASE WHEN NOT coalesce(TRY_CAST(rental_rate AS DOUBLE) >= 0, false) THEN 'rental_rate_non_negative' END,
       CASE WHEN NOT coalesce(TRY_CAST(length AS INTEGER) > 0, false) THEN 'length_positive' END],
      lambda x: x IS NOT NULL) AS reject_reasons
  FROM film
)
WHERE len(reject_reasons) > 0
"""

REJECTION_SUMMARY_SQL = f"""WITH {PREPARED_CTE},
flags AS (
  SELECT NOT coalesce(film_id > 0, false) AS f1, title IS NULL AS f2,
         NOT coalesce(rental_rate >= 0, false) AS f3, NOT coalesce(length > 0, false) AS f4
  FROM prepared
)
SELECT 'film_id_positive' AS rule, CAST(count(*) FILTER (WHERE f1) AS BIGINT) AS rejected_rows FROM flags
UNION ALL SELECT 'title_not_null', CAST(count(*) FILTER (WHERE f2) AS BIGINT) FROM flags
UNION ALL SELECT 'rental_rate_non_negative', CAST(count(*) FILTER (WHERE f3) AS BIGINT) FROM flags
UNION ALL SELECT 'length_positive', CAST(count(*) FILTER (WHERE f4) AS BIGINT) FROM flags
UNION ALL SELECT 'any', CAST(count(*) FILTER (WHERE f1 OR f2 OR f3 OR f4) AS BIGINT) FROM flags
"""

SILVER_RECONCILIATION_SQL = f"""{SILVER_CHAIN}
SELECT CAST((SELECT count(*) FROM prepared) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM prepared) - (SELECT count(*) FROM valid) AS BIGINT) AS rejected_rows,
       CAST((SELECT count(*) FROM valid) - (SELECT count(*) FROM silver) AS BIGINT) AS duplicate_rows_dropped,
       CAST((SELECT count(*) FROM silver) AS BIGINT) AS silver_rows,
       CAST((SELECT count(*) FROM silver WHERE has_quality_issues) AS BIGINT) AS flagged_rows,
       CAST((SELECT count(*) FROM trusted) AS BIGINT) AS trusted_rows
"""

DUPLICATE_FILM_IDS_SQL = f"""WITH {PREPARED_CTE},{VALID_CTE}
SELECT film_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (title, release_year, rating, rental_rate, length)) AS BIGINT) AS versions
FROM valid GROUP BY film_id HAVING count(*) >= 2
"""

RATING_CONFORMANCE_SQL = """
SELECT rating AS raw_rating,
       CASE WHEN upper(rating) IN ('G', 'PG', 'PG-13', 'R', 'NC-17') THEN upper(rating) ELSE 'UNRATED' END
         AS silver_rating,
       CAST(count(*) AS BIGINT) AS rows
FROM film GROUP BY rating
"""

QUALITY_FLAGGED_FILMS_SQL = f"""{SILVER_CHAIN}
SELECT film_id, title, release_year, quality_issue_reason FROM silver WHERE has_quality_issues
"""

QUALITY_ISSUE_SUMMARY_SQL = f"""{SILVER_CHAIN}
SELECT quality_issue_reason, CAST(count(*) AS BIGINT) AS films FROM silver GROUP BY quality_issue_reason
"""

FILMS_BY_LANGUAGE_SQL = f"""WITH {PREPARED_CTE},{VALID_CTE},{SURVIVORS_CTE},
counts AS (
  SELECT CAST(language_id AS BIGINT) AS language_id, CAST(count(*) AS BIGINT) AS films
  FROM survivors WHERE release_year IS NULL OR release_year >= 1900
  GROUP BY language_id
)
SELECT c.language_id, trim(l.name, ' ') AS language_name, c.films
FROM counts c LEFT JOIN languages l ON c.language_id = l.language_id
"""

DIM_LANGUAGE_SQL = """
SELECT language_id, trim(name, ' ') AS language_name FROM languages
"""

# Star tables (without run-time columns).
DIM_FILM_SQL = f"""{SILVER_CHAIN}
SELECT film_id, title, release_year FROM trusted
"""

DIM_RATING_SQL = f"""{SILVER_CHAIN}
SELECT DISTINCT rating FROM trusted
"""

DIM_LENGTH_SEGMENT_SQL = f"""{SILVER_CHAIN}
SELECT DISTINCT length,
       CASE WHEN length < 50 THEN 'short' WHEN length < 100 THEN 'medium' ELSE 'long' END AS length_segment
FROM trusted
"""

FACT_FILM_SQL = f"""{SILVER_CHAIN}
SELECT film_id, rating, length, rental_rate FROM trusted
"""

FACT_FILM_DENORMALIZED_SQL = f"""{SILVER_CHAIN}
SELECT film_id, title, release_year, rating, length,
       CASE WHEN length < 50 THEN 'short' WHEN length < 100 THEN 'medium' ELSE 'long' END AS length_segment,
       rental_rate
FROM trusted
"""

STAR_INTEGRITY_REPORT_SQL = f"""{SILVER_CHAIN},
fact AS (SELECT film_id, rating, length FROM trusted),
dim_film AS (SELECT film_id FROM trusted),
dim_rating AS (SELECT DISTINCT rating FROM trusted),
dim_length AS (SELECT DISTINCT length FROM trusted),
figures AS (
  SELECT 'dim_film' AS dimension,
         (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_film d WHERE d.film_id = f.film_id)) AS o,
         (SELECT count(*) FROM (SELECT film_id FROM dim_film GROUP BY film_id HAVING count(*) > 1)) AS d
  UNION ALL
  SELECT 'dim_rating',
         (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_rating d WHERE d.rating = f.rating)),
         (SELECT count(*) FROM (SELECT rating FROM dim_rating GROUP BY rating HAVING count(*) > 1))
  UNION ALL
  SELECT 'dim_length_segment',
         (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_length d WHERE d.length = f.length)),
         (SELECT count(*) FROM (SELECT length FROM dim_length GROUP BY length HAVING count(*) > 1))
)
SELECT dimension, CAST(o AS BIGINT) AS orphan_fact_rows, CAST(d AS BIGINT) AS duplicate_keys,
       o = 0 AND d = 0 AS passed
FROM figures
"""
