"""Test the shuffle behaviour of sorted reports, using synthetic rows."""

from sitesieve.functions.values import case_insensitive_sort_keys
from sitesieve.operators.ordering import sort_globally
from sitesieve.plans import reports, runs
from tests.support.plans import get_shuffle_columns
from tests.support.world import get_executed_plan, write_tables


def test_computed_sort_keys_are_not_shuffled(spark):
    names_df = spark.createDataFrame([("b",), (None,), ("a",), ("B",)], "name string")
    sorted_df = sort_globally(names_df, *case_insensitive_sort_keys("name"))
    assert get_shuffle_columns(sorted_df, "rangepartitioning") == [["name"]]
    assert [row.name for row in sorted_df.collect()] == ["a", "B", "b", None]


def test_initial_report_avoids_self_join_on_verdicts(spark, tmp_path, monkeypatch):
    plans, original_sort = [], reports.in_report_order

    def capture_plan_and_sort(df):
        if df.sparkSession is session:
            plans.append(get_executed_plan(df))
        return original_sort(df)

    session = spark.newSession()
    monkeypatch.setattr(reports, "in_report_order", capture_plan_and_sort)
    tables_dir = write_tables(
        tmp_path / "tables", candidate_sites=[(1, "Site", None, 24.0, -29.0)]
    )
    (row,) = runs.stored_report(
        session, str(tables_dir), str(tmp_path / "store")
    ).collect()
    assert row.first_verdict == row.verdict == "REVIEW - no grid within 30 km"
    assert len(plans) == 1 and "Join" not in plans[0]
