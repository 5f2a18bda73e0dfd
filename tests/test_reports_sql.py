"""Each report equals the SQL statement of its result, on the small and the odd tables."""

import pytest

from tallyweave.oracles import oracle_statements
from tests.reports import REPORTS
from tests.support import compare

STATEMENTS = oracle_statements()


# SQL has no full case folding, and estimates may differ within their bounds; these reports have tests of their own.
WITHOUT_STATEMENT = {"key_variant_totals", "live_heavy_hitters"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    ok, note = compare(REPORTS[name](spark, data_dir), data_dir, STATEMENTS[name])
    assert ok, note
