"""A copy of the silver tables for analysts and vendors: same rows and joins, but no names, emails or original ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.cleansing import is_system
from vaultline.storage import TableStore

SHARED = "shared"
IDS = ("customer_id", "account_id", "txn_id", "loan_id")
PERSONAL = ("first_name", "last_name", "email")


def tokenised(df: DataFrame, secret: str) -> DataFrame:
    """Ids as the SHA-256 of secret, ':' and id, so that equal ids still meet; personal and system columns are left out."""
    columns = [c for c in df.columns if c not in PERSONAL and not is_system(c)]
    token = lambda c: F.sha2(F.concat(F.lit(f"{secret}:"), F.col(c)), 256).alias(c)
    return df.select(*[token(c) if c in IDS else F.col(c) for c in columns])


def share(store: TableStore, silver: Mapping[str, DataFrame], secret: str) -> None:
    """Write the tokenised copy of each table. The secret is only used, never written."""
    for name, table in silver.items():
        store.replace(tokenised(table, secret), SHARED, name)
