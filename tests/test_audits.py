import os

import pytest

from emporium.plans import audits
from emporium.plans.expected_sql import expected_sql
from tests.oracle import compare

JOBS = {
    "raw_table_load": audits.raw_table_load_job,
    "raw_quality_profile": audits.raw_quality_profile_job,
    "raw_rule_violations": audits.raw_rule_violations_job,
    "repeated_row_audit": audits.repeated_row_audit_job,
    "orphan_key_audit": audits.orphan_key_audit_job,
    "untranslated_categories": audits.untranslated_categories_job,
    "geo_outlier_points": audits.geo_outlier_points_job,
    "zip_multi_state": audits.zip_multi_state_job,
    "order_timeline_anomalies": audits.order_timeline_anomalies_job,
    "review_comment_stats": audits.review_comment_stats_job,
    "category_catalog_summary": audits.category_catalog_summary_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    compare(JOBS[name](spark, folder), folder, expected_sql(name))


def test_input_file_check_reports_all_present(spark, sf001):
    rows = {r.table_name: r for r in audits.input_file_check_job(spark, sf001).collect()}
    assert len(rows) == 9 and all(r.present for r in rows.values())
    size = os.path.getsize(os.path.join(sf001, "geolocation.parquet")) / 1e6
    assert abs(rows["geolocation"].size_mb - size) <= 0.05


def test_input_file_check_lists_every_missing_table(spark, scratch):
    import shutil
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("shop_orders", "order_items", "customers", "products", "sellers", "geolocation", "category_translation"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    open(os.path.join(scratch, "_order_reviews.parquet"), "wb").write(b"hidden")
    with pytest.raises(audits.MissingInputsError) as err:
        audits.input_file_check_job(spark, scratch)
    assert sorted(err.value.missing) == ["order_payments", "order_reviews"]


def test_profile_of_empty_table_has_no_rows(spark):
    from emporium.operators.profiling import null_profile
    empty = spark.createDataFrame([], "a string, b double")
    assert null_profile(empty, "t").count() == 0


def test_rows_are_equal_only_if_nulls_stand_in_the_same_places(spark):
    from emporium.operators.profiling import repeat_stats
    rows = [("k", None, "a"), ("k", "a", None), ("k", "a", None), ("k", "", "a"), (None, "a", "a"), (None, "a", "a"), ("j", "ab", "c"), ("i", "a", "bc")]
    found = repeat_stats(spark.createDataFrame(rows, "id string, `a.b` string, c string"), "t").first()
    assert found[:] == ("t", 8, 6, 1)
