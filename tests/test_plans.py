"""Plan shape: pushed filters, pruned reads, map-side combining, no Python evaluation."""

from __future__ import annotations

from strata.jobs import generic, gold, silver
from strata.jobs.inputs import film_feed, film_versions
from strata.plans import versions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return _plan(df).split("Initial Plan")[0]


def test_silver_pushes_filters_and_prunes_columns(spark, data_root):
    plan = _plan(silver.silver_film(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(film_id)" in plan
    assert "description" not in plan and "special_features" not in plan


def test_survivors_combine_before_the_shuffle(spark, data_root):
    plan = _plan(silver.deduplicated_films(spark, f"{data_root}/sf0.001"))
    assert "partial_min" in plan


def test_no_python_evaluation_in_any_job(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for job in (silver.silver_film, gold.film_overview, gold.films_by_length, generic.order_line_rank,
                generic.lineitem_quantity_percentiles):
        plan = _plan(job(spark, tables))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rank_broadcasts_only_the_count_levels(spark, data_root):
    plan = _plan(generic.order_line_rank(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_mart_scans_the_source_once(spark, data_root):
    assert _final_plan(gold.film_overview(spark, f"{data_root}/sf0.001")).count("FileScan parquet") == 1


def test_history_scans_the_source_once_and_compares_months_by_a_row_each(spark, data_root):
    plan = _final_plan(versions.spans(film_versions(spark, f"{data_root}/sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("+- Exchange hashpartitioning") <= 4  # same times, months of a film, films, and what they tell its months


def test_price_audit_deals_out_the_history_once(spark, data_root):
    tables = f"{data_root}/sf0.001"
    plan = _final_plan(versions.price_audit(versions.spans(film_versions(spark, tables)), film_feed(spark, tables)))
    dealt = [line for line in plan.splitlines() if "+- Exchange hashpartitioning(film_id#" in line and "_month#" in line]
    assert len(dealt) <= 2  # its rows, and what films tell their months


def test_monthly_series_keeps_only_what_it_sums_up(spark, data_root):
    plan = _plan(silver.catalogue_by_month(spark, f"{data_root}/sf0.001"))
    assert "rental_rate#" in plan and "title#" not in plan
