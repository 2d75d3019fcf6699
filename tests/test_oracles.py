"""Each job with reference SQL returns exactly the rows the SQL states.

Checked on the sf0.01 tables and on the odd copy (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from storeledger import jobs
from storeledger.oracles import oracle_queries
from tests.oracle_compare import assert_same_rows

ORACLES = oracle_queries()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, base), base, ORACLES[name])
