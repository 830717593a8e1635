"""Every job with oracle SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from panelkit import jobs, oracle
from tests.compare import assert_same_rows, data_dir, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", oracle.available())
def test_job_matches_oracle(spark, name, scale):
    src = data_dir(scale)
    cols, rows = duck_rows(src, oracle.load(name))
    assert_same_rows(getattr(jobs, name)(spark, src), cols, rows)
