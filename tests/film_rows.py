"""Small hand-written film rows that pin the cleansing rules and thresholds."""

from __future__ import annotations

from decimal import Decimal

from strata.plans import film as spec

# Twenty made-up source rows for the tests: padded and lower-case values, boundary years and lengths, exact
# and conflicting duplicates, and one row broken in each rejected way.
GOLDEN_ROWS = [
    (1, "  Alpha ", 2006, 1, Decimal("0.99"), 49, "pg"),
    (2, "Beta", 2006, 1, Decimal("0.99"), 50, "PG"),
    (3, "Gamma", 1900, 1, Decimal("1.49"), 50, "PG"),
    (4, "Delta", None, 1, Decimal("1.49"), 50, "PG"),
    (5, "   ", 2006, 1, Decimal("0.00"), 99, None),
    (6, "Zeta", 2006, 1, Decimal("4.99"), 100, " PG"),
    (7, "Eta", 2006, 1, Decimal("2.99"), 100, "R"),
    (7, "Eta", 2006, 1, Decimal("2.99"), 100, "R"),
    (8, "Theta", 2006, 1, Decimal("4.99"), 120, "R"),
    (8, "Theta II", 2006, 1, Decimal("0.99"), 120, "G"),
    (9, "Iota", 2006, 1, Decimal("-1.00"), 130, "G"),
    (9, "Iota", 2006, 1, Decimal("2.99"), 130, "G"),
    (10, "Kappa", 2006, 1, Decimal("2.99"), 185, "NC-17"),
    (11, "Lambda", 1899, 1, Decimal("2.99"), 90, "TV-MA"),
    (0, "Zero", 2006, 1, Decimal("0.99"), 90, "G"),
    (None, "No id", 2006, 1, Decimal("0.99"), 90, "G"),
    (12, None, 2006, 1, Decimal("0.99"), 90, "G"),
    (13, "No rate", 2006, 1, None, 90, "G"),
    (14, "No time", 2006, 1, Decimal("0.99"), 0, "G"),
    (15, "Null time", 2006, 1, Decimal("0.99"), None, "G"),
]


def golden_bronze(spark):
    return spark.createDataFrame(GOLDEN_ROWS, spec.SOURCE_SCHEMA)


def film_rows(spark, rows):
    """Source rows from (film_id, title, release_year, rental_rate, length, rating)."""
    full = [(i, t, y, 1, None if r is None else Decimal(str(r)), n, g) for i, t, y, r, n, g in rows]
    return spark.createDataFrame(full, spec.SOURCE_SCHEMA)
