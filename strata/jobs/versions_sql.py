"""DuckDB SQL stating what the jobs over versions, sources, columns and order return."""

from strata.jobs.feed_sql import SILVER_FILM_FEED_SQL, _int, _rate
from strata.jobs.gold_sql import (
    COVERAGE_LENGTH_SEGMENTS_SQL,
    COVERAGE_RATINGS_SQL,
    RANKINGS_FILMS_PER_LENGTH_SQL,
    RANKINGS_FILMS_PER_RATING_SQL,
)
from strata.jobs.silver_sql import DUPLICATE_FILM_IDS_SQL, SILVER_CHAIN, SILVER_FILM_SQL, TRUSTED_FILMS_SQL

_SURVIVOR = """title ASC NULLS LAST, release_year ASC NULLS LAST, rating ASC NULLS LAST,
             rental_rate ASC NULLS LAST, length ASC NULLS LAST, language_id ASC NULLS LAST"""
_RULES = """film_id > 0 AND title IS NOT NULL AND coalesce(rental_rate >= 0, false) AND coalesce(length > 0, false)"""
_RATING = """CASE WHEN rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17') THEN rating ELSE 'UNRATED' END"""
_SAME = " AND ".join(
    f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in ("title", "release_year", "rating", "rental_rate", "length")
)

# Source rows prepared as for silver, with the time of their last change.
_DATED = """dated AS (
  SELECT TRY_CAST(film_id AS INTEGER) AS film_id, trim(title, ' ') AS title, TRY_CAST(release_year AS INTEGER) AS release_year,
         TRY_CAST(rental_rate AS DOUBLE) AS rental_rate, TRY_CAST(length AS INTEGER) AS length, upper(rating) AS rating,
         CAST(language_id AS INTEGER) AS language_id, last_update AS changed_at
  FROM film
)"""

_HISTORY = f"""WITH {_DATED},
one_a_time AS (
  SELECT * REPLACE ({_RATING} AS rating) FROM (
    SELECT *, row_number() OVER (PARTITION BY film_id, changed_at ORDER BY {_SURVIVOR}) AS rn FROM dated WHERE {_RULES}
  ) WHERE rn = 1
),
changes AS (
  SELECT *, lag(film_id) OVER w IS NOT NULL AND {_SAME} AS same
  FROM one_a_time WINDOW w AS (PARTITION BY film_id ORDER BY changed_at)
),
history AS (
  SELECT film_id, title, release_year, rating, rental_rate, length, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY film_id ORDER BY changed_at) AS valid_to
  FROM changes WHERE NOT same
)"""

FILM_HISTORY_SQL = f"{_HISTORY} SELECT *, valid_to IS NULL AS is_current FROM history"

CATALOGUE_BY_MONTH_SQL = f"""{_HISTORY},
months AS (
  SELECT unnest(generate_series(min(date_trunc('month', valid_from)), max(date_trunc('month', valid_from)), INTERVAL 1 MONTH)) AS month
  FROM history
)
SELECT CAST(month AS DATE) AS month, count(film_id) AS films, avg(rental_rate) AS avg_rental_rate, avg(length) AS avg_length
FROM months LEFT JOIN history
  ON valid_from < month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
  AND (release_year IS NULL OR release_year >= 1900)
GROUP BY month
"""

MERGED_FILM_CATALOGUE_SQL = f"""WITH {_DATED},
lines AS (
  SELECT {_int("film_id")} AS film_id, trim(title, ' ') AS title, {_int("release_year")} AS release_year,
         {_rate("rental_rate")} AS rental_rate, {_int("length")} AS length, upper(rating) AS rating,
         {_int("language_id")} AS language_id, received_at AS changed_at
  FROM film_feed
),
both_sources AS (SELECT *, 'film' AS source_table FROM dated UNION ALL SELECT *, 'film_feed' FROM lines),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY changed_at DESC, source_table, {_SURVIVOR}) AS rn
  FROM both_sources WHERE {_RULES}
)
SELECT film_id, title, release_year, {_RATING} AS rating, rental_rate, length, source_table, changed_at AS updated_at,
       coalesce(release_year < 1900, false) AS has_quality_issues,
       CASE WHEN release_year < 1900 THEN 'INVALID_RELEASE_YEAR' END AS quality_issue_reason
FROM ranked WHERE rn = 1
"""

_DIFFERING = ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in ("title", "release_year", "rating", "rental_rate", "length")
)

FILM_SOURCE_DIFFERENCES_SQL = f"""
SELECT * FROM (
  SELECT coalesce(a.film_id, b.film_id) AS film_id,
         CASE WHEN b.film_id IS NULL THEN 'only_in_film' WHEN a.film_id IS NULL THEN 'only_in_feed' ELSE 'values' END AS difference,
         CASE WHEN a.film_id IS NULL OR b.film_id IS NULL THEN []
              ELSE list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS differing_columns
  FROM ({SILVER_FILM_SQL}) AS a FULL JOIN ({SILVER_FILM_FEED_SQL}) AS b ON a.film_id = b.film_id
) WHERE difference <> 'values' OR len(differing_columns) > 0
"""

_TEXTS = ("title", "rating")
BRONZE_FILM_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count,
       {f"count(*) FILTER (regexp_full_match({c}, '[{chr(92)}x09-{chr(92)}x0D ]*'))" if c in _TEXTS else "NULL"} AS blank_count,
       count(DISTINCT {c}) AS distinct_count, CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value
FROM film"""
    for c in ("film_id", "title", "release_year", "language_id", "rental_rate", "length", "rating")
)


def _report(name: str, sql: str, category: str, films: str, share: str, rank: str, size: str) -> str:
    return f"""SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {size} DESC, {category}) AS INTEGER) AS position,
       CAST({category} AS VARCHAR) AS category, {films} AS films, CAST({share} AS DOUBLE) AS coverage_percentage, CAST({rank} AS INTEGER) AS rank
FROM ({sql})"""


ORDERED_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _report("coverage_ratings", COVERAGE_RATINGS_SQL, "rating", "count_rating", "coverage_percentage", "NULL", "coverage_percentage"),
        _report(
            "coverage_length_segments",
            COVERAGE_LENGTH_SEGMENTS_SQL,
            "length_segment",
            "count_length_segment",
            "coverage_percentage",
            "NULL",
            "coverage_percentage",
        ),
        _report("rankings_films_per_length", RANKINGS_FILMS_PER_LENGTH_SQL, "length", "films", "NULL", "rank", "films"),
        _report("rankings_films_per_rating", RANKINGS_FILMS_PER_RATING_SQL, "rating", "films", "NULL", "rank", "films"),
    ]
)


FILM_OUTLIERS_SQL = f"""{SILVER_CHAIN},
measured AS (
  SELECT film_id, 'length' AS measure, title, CAST(length AS DOUBLE) AS value FROM trusted
  UNION ALL SELECT film_id, 'rental_rate', title, rental_rate FROM trusted
),
bounds AS (
  SELECT measure, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3 FROM measured GROUP BY measure
)
SELECT film_id, measure, title, value, q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound
FROM measured JOIN bounds USING (measure)
WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)
"""


FEED_PRICE_AUDIT_SQL = f"""{_HISTORY},
lines AS (
  SELECT DISTINCT feed_file, line_number, {_int("film_id")} AS film_id, received_at, trim(title, ' ') AS title,
         {_rate("rental_rate")} AS rental_rate, {_int("length")} AS length
  FROM film_feed
)
SELECT feed_file, line_number, l.film_id, received_at, l.rental_rate AS feed_rental_rate, h.rental_rate AS catalogue_rental_rate
FROM (SELECT * FROM lines WHERE {_RULES}) AS l JOIN history AS h
  ON l.film_id = h.film_id AND valid_from <= received_at AND (valid_to IS NULL OR valid_to > received_at)
WHERE l.rental_rate <> h.rental_rate
"""

FILM_DETAIL_SQL = f"""WITH {_DATED},
rates AS (SELECT film_id, count(DISTINCT rental_rate) AS distinct_rates FROM dated WHERE {_RULES} GROUP BY film_id),
titles AS (
  SELECT film_id, count(*) OVER (PARTITION BY match_title, release_year) AS films
  FROM (SELECT *, trim(regexp_replace(upper(title), '[{chr(92)}x09-{chr(92)}x0D ]+', ' ', 'g'), ' ') AS match_title FROM ({SILVER_FILM_SQL}))
  WHERE match_title <> '' AND release_year IS NOT NULL
)
SELECT film_id, title, release_year, rating, rental_rate, length,
       CASE WHEN length < 50 THEN 'short' WHEN length < 100 THEN 'medium' ELSE 'long' END AS length_segment,
       coalesce(versions, 1) AS versions, distinct_rates, coalesce(films, 1) AS same_title_films, difference AS source_difference
FROM ({TRUSTED_FILMS_SQL}) LEFT JOIN ({DUPLICATE_FILM_IDS_SQL}) USING (film_id) LEFT JOIN rates USING (film_id)
LEFT JOIN titles USING (film_id) LEFT JOIN ({FILM_SOURCE_DIFFERENCES_SQL}) USING (film_id)
"""

_FIRST = f"""SELECT film_id, title, release_year, {_RATING} AS rating, rental_rate, length FROM (
    SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY {_SURVIVOR}) AS rn FROM dated WHERE {_RULES}"""

INCREMENTAL_FILM_LOAD_SQL = f"""WITH {_DATED},
after_load AS ({_FIRST}) WHERE rn = 1),
before_load AS ({_FIRST} AND changed_at < TIMESTAMP '2026-01-01') WHERE rn = 1)
SELECT a.film_id, CASE WHEN b.film_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       a.title, a.release_year, a.rating, a.rental_rate, a.length
FROM after_load AS a LEFT JOIN before_load AS b ON a.film_id = b.film_id
WHERE b.film_id IS NULL OR (a.title, a.release_year, a.rating, a.rental_rate, a.length)
  IS DISTINCT FROM (b.title, b.release_year, b.rating, b.rental_rate, b.length)
"""
