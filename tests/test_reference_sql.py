"""Every ready-made report equals its reference SQL run on DuckDB over the same exports."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import audit_reports, bookkeeping_reports, business_reports, cleaning_reports, daily_reports, order_reports, quality_reports

from compare import assert_same, duck

MODULES = (audit_reports, bookkeeping_reports, cleaning_reports, order_reports, daily_reports, business_reports, quality_reports)
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in sorted(vars(m))
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,report", CASES, ids=[r for _, r in CASES])
def test_report_matches_sql(spark, data_root, dataset, module, report):
    source = os.path.join(data_root, dataset)
    df = getattr(module, report)(spark, source)
    assert_same(df, duck(source), getattr(module, report.upper() + "_SQL"), name=report)
