"""Every job with reference SQL returns the same rows as that SQL over the same dump."""

from __future__ import annotations

import pytest

from bookingflow.plans import jobs
from bookingflow.plans.oracles import ORACLES
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), ORACLES[name])
