"""The JDBC reader's slicing, checked against a stand-in reader that records options (no database is run)."""

from __future__ import annotations

from vaultline.sources.jdbc import read_jdbc_table


class _Row(tuple):
    pass


class _Reader:
    """Stands in for spark.read.format('jdbc'): records options, returns canned results."""

    def __init__(self, log):
        self.log = log
        self.opts = {}

    def option(self, k, v):
        self.opts[k] = v
        return self

    def load(self):
        self.log.append(dict(self.opts))
        return self

    def first(self):
        return _Row((7, 1000))


class _Read:
    def __init__(self, log):
        self.log = log

    def format(self, name):
        assert name == "jdbc"
        return _Reader(self.log)


class _Session:
    def __init__(self):
        self.log = []
        self.read = _Read(self.log)


def test_reads_in_range_slices_with_caller_credentials():
    spark = _Session()
    read_jdbc_table(spark, "jdbc:x://db", "dbo.branches", "me", "secret", partition_column="branch_id",
                    num_partitions=4)
    bounds, table = spark.log
    assert "MIN(branch_id)" in bounds["query"] and bounds["user"] == "me" and bounds["password"] == "secret"
    assert table["dbtable"] == "dbo.branches"
    assert (table["partitionColumn"], table["lowerBound"], table["upperBound"], table["numPartitions"]) == (
        "branch_id", "7", "1001", "4")


def test_single_read_without_a_slice_column():
    spark = _Session()
    read_jdbc_table(spark, "jdbc:x://db", "dbo.branches")
    (only,) = spark.log
    assert only["dbtable"] == "dbo.branches" and "partitionColumn" not in only and "user" not in only
