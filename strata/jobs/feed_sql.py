"""DuckDB SQL stating what the feed jobs return."""

# Text with edge characters up to U+0020 removed.
_STRIPPED = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int(c: str) -> str:
    t = _STRIPPED.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _rate(c: str) -> str:
    t = _STRIPPED.format(c=c)
    number = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match({t}, '{number}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '\\+?infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '-infinity') THEN CAST('-Infinity' AS DOUBLE) END"
    )


BRONZE_FILM_FEED_SQL = """
SELECT film_id, title, release_year, language_id, rental_rate, length, rating, feed_file, line_number,
       received_at
FROM film_feed
"""

FEED_CAST_FAILURES_SQL = "SELECT DISTINCT feed_file, line_number, column_name, raw_value FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT feed_file, line_number, '{c}' AS column_name, {c} AS raw_value FROM film_feed
WHERE {c} IS NOT NULL AND {_STRIPPED.format(c=c)} <> '' AND ({conv}) IS NULL"""
    for c, conv in [
        ("film_id", _int("film_id")),
        ("release_year", _int("release_year")),
        ("language_id", _int("language_id")),
        ("rental_rate", _rate("rental_rate")),
        ("length", _int("length")),
    ]
) + "\n)"

# Silver from the feed without its run-time column. DuckDB sorts NaN above every
# number, as Spark does.
SILVER_FILM_FEED_SQL = f"""
WITH prepared AS (
  SELECT {_int("film_id")} AS film_id, trim(title, ' ') AS title, {_int("release_year")} AS release_year,
         {_int("language_id")} AS language_id, {_rate("rental_rate")} AS rental_rate,
         {_int("length")} AS length, upper(rating) AS rating
  FROM film_feed
),
valid AS (
  SELECT * FROM prepared
  WHERE coalesce(film_id > 0, false) AND title IS NOT NULL
    AND coalesce(rental_rate >= 0, false) AND coalesce(length > 0, false)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY film_id
    ORDER BY title ASC NULLS LAST, release_year ASC NULLS LAST, rating ASC NULLS LAST,
             rental_rate ASC NULLS LAST, length ASC NULLS LAST, language_id ASC NULLS LAST) AS rn
  FROM valid
)
SELECT film_id, title, release_year,
       CASE WHEN coalesce(rating, 'UNRATED') IN ('G', 'PG', 'PG-13', 'R', 'NC-17', 'UNRATED')
            THEN coalesce(rating, 'UNRATED') ELSE 'UNRATED' END AS rating,
       rental_rate, length, 'silver' AS data_layer, 'film_feed' AS source_table, 'v1.0' AS pipeline_version,
       'local' AS environment, coalesce(release_year < 1900, false) AS has_quality_issues,
       CASE WHEN release_year < 1900 THEN 'INVALID_RELEASE_YEAR' END AS quality_issue_reason
FROM ranked WHERE rn = 1
"""
