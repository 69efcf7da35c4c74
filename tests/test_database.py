"""Test the JDBC code paths against an in-process embedded database."""

import pytest

from swelter.operators.messages import QUARANTINE_SCHEMA
from swelter.sources.database import Database
from swelter.sources.tables import Table
from swelter.sources.warehouse import read_table
from tests.rows import messages


def test_database_repr_omits_credentials():
    # The URL and password are dummy values.
    assert "secret" not in repr(
        Database("jdbc:postgresql://host/db?password=secret", {"password": "secret"})
    )
