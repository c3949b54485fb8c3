"""Test every exact report against an independent SQL reference query."""

import pytest

from airtally.plans import sql
from airtally.plans.catalog import reports
from tests.comparison import assert_same_table, run_sql
from tests.sessions import side_by_side


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("name", sql.names())
@side_by_side
def test_report_matches_reference_sql(spark, datasets, name, dataset):
    data_dir = datasets[dataset]
    assert_same_table(
        reports()[name](spark, data_dir), run_sql(sql.build_statement(name), data_dir)
    )


@pytest.mark.parametrize("name", reports())
@side_by_side
def test_report_on_empty_tables_is_empty(spark, empty_dir, name):
    assert reports()[name](spark, empty_dir).collect() == []
