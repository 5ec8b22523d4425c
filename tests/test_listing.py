"""Pages of the report listing, unified model names and stored sketches."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag
from theftlens.plans import names, pages
from theftlens.sources.tables import read_table


@pytest.mark.parametrize("fn,sql", [
    (pages.report_page_index, pages.REPORT_PAGE_INDEX_SQL),
    (names.model_name_unification, names.MODEL_NAME_UNIFICATION_SQL)], ids=["pages", "names"])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(fn(spark, data_dir), sql, data_dir)


def test_pages_open_from_their_bounds(spark, sf0001):
    reports = read_table(spark, sf0001, "theft_reports")
    listing = [tuple(r) for r in reports.select(*pages.ORDER).distinct().orderBy(*pages.ORDER).collect()]
    index = sorted(pages.page_index(reports, 37).collect(), key=lambda r: r.page)
    assert [r.page for r in index] == list(range(-(-len(listing) // 37)))
    for number in (0, 5, index[-1].page):
        want = listing[37 * number:37 * (number + 1)]
        assert [tuple(r) for r in pages.rows_of_page(reports, index[number]).select(*pages.ORDER).collect()] == want
        if number:
            seen = reports.where(F.col("report_id") == listing[37 * number - 1][2]).first()
            assert [tuple(r) for r in pages.next_page(reports, seen, 37).select(*pages.ORDER).collect()] == want
    with pytest.raises(ValueError):
        pages.page_index(reports, 0)


def test_unified_names_stay(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    found = names.model_name_unification(spark, odd, out)
    assert found.where("make_model = model_name").select("model_name").distinct().count() == (
        found.select("model_name").distinct().count())
    rewritten = spark.read.parquet(f"{out}/reports")
    assert names.model_names(rewritten).where("make_model <> model_name").isEmpty()
    given = read_table(spark, odd, "theft_reports")
    assert rewritten.count() == given.count()
    assert rewritten.drop("make_model").exceptAll(given.drop("make_model")).isEmpty()
