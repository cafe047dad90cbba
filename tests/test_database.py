"""Tests for reading and writing an archive over JDBC, using a database embedded in the Spark process."""

from dataclasses import replace

import pytest
from chatlens.plans.data_folder import Sandbox
from chatlens.schemas import ARCHIVE_TABLES, CHANNEL_POSTS, CHATS, MESSAGES, USERS
from chatlens.sources.database import Database
from chatlens.sources.tables import read_table
from tests.builders import message
from tests.comparison import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def database(spark, awkward_dir) -> Database:
    return Sandbox(spark, awkward_dir).embedded_database()


@pytest.mark.parametrize("connections", [1, 5])
def test_partitioned_read_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, database, connections
):
    database = replace(database, connections=connections)
    assert database.read(spark, MESSAGES).rdd.getNumPartitions() == connections
    for table in ARCHIVE_TABLES:
        assert_rows(
            database.read(spark, table),
            collect_sorted_rows(read_table(spark, awkward_dir, table)),
        )


def test_repr_omits_credentials():
    # The password is synthetic test data.
    assert "not-a-secret" not in repr(
        Database("jdbc:postgresql://db.example/chats", {"password": "not-a-secret"})
    )
