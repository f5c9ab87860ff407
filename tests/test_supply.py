"""Supply checks against SQL over the same tables, on clean and on odd ones."""

import duckdb
import pytest

from stockledger.plans import plain_sql, supply
from tests.conftest import RAW, data_dir

JOBS = {
    supply.recount_variance: plain_sql.RECOUNT_VARIANCE,
    supply.forecast_accuracy: plain_sql.FORECAST_ACCURACY,
    supply.labelled_stockout_dates: plain_sql.LABELLED_STOCKOUT_DATES,
    supply.material_requirements_plan: plain_sql.MATERIAL_REQUIREMENTS_PLAN,
}


def plain(rows):
    return sorted((tuple(float(v) if hasattr(v, "as_tuple") or isinstance(v, float) else v for v in row) for row in rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_equals_its_sql(spark, job, folder):
    root = data_dir(folder)
    con = duckdb.connect()
    for name in (*RAW, "forecast_history", "product_materials"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    got, expected = plain(job(spark, root).collect()), plain(con.execute(JOBS[job]).fetchall())
    assert len(got) == len(expected) > 0
    for ours, theirs in zip(got, expected):
        assert all(a == (pytest.approx(b, abs=1e-6) if isinstance(b, float) else b) for a, b in zip(ours, theirs))
