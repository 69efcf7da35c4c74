"""Fact expiry must not lose or duplicate records, or change long-term means."""

from datetime import date

import pytest
from swelter.plans.upkeep.expiry import expire_facts
from swelter.sources.tables import Table

OLD_DATE = date(2024, 1, 31)


def read_stored_ids(spark, warehouse_dir) -> list[list[int]]:
    tables = [
        Table(spark, f"{warehouse_dir}/{name}", "id bigint")
        for name in ("weather_data", "expired_facts")
    ]
    return [sorted(row.id for row in table.read().collect()) for table in tables]


def test_expiry_rejects_externally_written_fact_table(spark, awkward_warehouse):
    with pytest.raises(FileNotFoundError, match="no written table"):
        expire_facts(spark, awkward_warehouse)
