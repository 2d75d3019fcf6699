"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from storeledger import jobs
from storeledger.oracles import oracle_queries
from tests.oracle_compare import assert_same_rows

ZONE_FREE_JOBS = [
    "accounting_export",
    "missed_invoice_orders",
    "migrate_orders",
    "invoice_tag_changes",
    "invoice_export",
    "payout_detail",
    "refund_details",
    "unresolved_line_barcodes",
    "picking_export",
    "stream_invoice_export",
]


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ZONE_FREE_JOBS)
def test_job_in_pacific_session(pacific, sf001, name):
    assert_same_rows(getattr(jobs, name)(pacific, sf001), sf001, oracle_queries()[name])
