"""Declarative description of one landing feed.

A ``SourceSpec`` says where a feed comes from, how it loads into bronze, and
how silver cleans, types, validates and keys it. Every operator that cleans or
upserts works from a spec, so adding a feed means adding a spec, not code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

LOAD_TYPES = ("full", "incremental")
FORMATS = ("csv", "jdbc", "landed")


class SpecError(ValueError):
    """A spec that cannot be run; raised before anything is written."""


@dataclass(frozen=True)
class JdbcTable:
    """A database table. Credentials are never part of a spec; callers pass them."""

    table: str
    partition_column: str | None = None
    num_partitions: int = 1


@dataclass(frozen=True)
class SourceSpec:
    name: str
    source_system: str
    format: str
    load_type: str
    primary_key: tuple[str, ...]
    path: str | None = None
    enabled: bool = True
    columns: tuple[tuple[str, str], ...] = ()
    required: tuple[str, ...] = ()
    trim: tuple[str, ...] = ()
    lowercase: tuple[str, ...] = ()
    uppercase: tuple[str, ...] = ()
    watermark_column: str | None = None
    time_partition: str | None = None
    # True when a key's time never changes between deliveries, so an upsert
    # need not look up which partitions hold a batch's keys.
    partition_stable: bool = False
    jdbc: JdbcTable | None = None
    extra: dict[str, Any] = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        self.validate()

    def validate(self) -> None:
        if self.load_type not in LOAD_TYPES:
            raise SpecError(f"{self.name}: unknown load_type {self.load_type!r}; expected one of {LOAD_TYPES}")
        if self.format not in FORMATS:
            raise SpecError(f"{self.name}: unknown format {self.format!r}; expected one of {FORMATS}")
        if not self.primary_key:
            raise SpecError(f"{self.name}: a primary key is required")
        if self.format == "jdbc" and self.jdbc is None:
            raise SpecError(f"{self.name}: a jdbc source needs a table")

    @property
    def column_types(self) -> dict[str, str]:
        return dict(self.columns)

    @property
    def is_incremental(self) -> bool:
        return self.load_type == "incremental"

    @classmethod
    def from_dict(cls, d: dict[str, Any]) -> "SourceSpec":
        j = d.get("jdbc")
        jdbc = None
        if j:
            jdbc = JdbcTable(
                table=j["table"],
                partition_column=j.get("partition_column"),
                num_partitions=int(j.get("num_partitions", 1)),
            )
        known = {
            "name", "source_system", "format", "load_type", "primary_key", "path", "enabled",
            "columns", "required", "trim", "lowercase", "uppercase", "watermark_column", "jdbc", "time_partition",
            "partition_stable",
        }
        return cls(
            name=d["name"],
            source_system=d["source_system"],
            format=d["format"],
            load_type=d["load_type"],
            primary_key=tuple(d["primary_key"]),
            path=d.get("path"),
            enabled=bool(d.get("enabled", True)),
            columns=tuple((d.get("columns") or {}).items()),
            required=tuple(d.get("required", ())),
            trim=tuple(d.get("trim", ())),
            lowercase=tuple(d.get("lowercase", ())),
            uppercase=tuple(d.get("uppercase", ())),
            watermark_column=d.get("watermark_column"),
            time_partition=d.get("time_partition"),
            partition_stable=bool(d.get("partition_stable", False)),
            jdbc=jdbc,
            extra={k: v for k, v in d.items() if k not in known},
        )


def parse_specs(text: str) -> list[SourceSpec]:
    """The sources of a pipeline config, JSON with a ``sources`` list."""
    return [SourceSpec.from_dict(s) for s in json.loads(text)["sources"]]


def enabled(specs: list[SourceSpec]) -> list[SourceSpec]:
    return [s for s in specs if s.enabled]


# The bank's feeds. Types, required columns and text rules are those the
# business agreed for silver; keys are compared as exact text.
CUSTOMERS = SourceSpec(
    name="customers",
    source_system="core_banking",
    format="csv",
    path="customers",
    load_type="full",
    primary_key=("customer_id",),
    columns=(
        ("customer_id", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("state", "string"),
        ("signup_date", "date"),
        ("segment", "string"),
    ),
    required=("customer_id", "email"),
    trim=("first_name", "last_name", "email", "state"),
    lowercase=("email",),
    uppercase=("state",),
)

ACCOUNTS = SourceSpec(
    name="accounts",
    source_system="core_banking",
    format="csv",
    path="accounts",
    load_type="full",
    primary_key=("account_id",),
    columns=(
        ("account_id", "string"),
        ("customer_id", "string"),
        ("account_type", "string"),
        ("open_date", "date"),
        ("status", "string"),
        ("balance", "decimal(18,2)"),
    ),
    required=("account_id", "customer_id"),
)

TRANSACTIONS = SourceSpec(
    name="transactions",
    source_system="payments",
    format="csv",
    path="transactions",
    load_type="incremental",
    primary_key=("txn_id",),
    watermark_column="txn_ts",
    time_partition="txn_ts",
    columns=(
        ("txn_id", "string"),
        ("account_id", "string"),
        ("txn_ts", "timestamp"),
        ("amount", "decimal(18,2)"),
        ("txn_type", "string"),
        ("channel", "string"),
        ("merchant_category", "string"),
        ("status", "string"),
    ),
    required=("txn_id", "account_id", "txn_ts", "amount"),
)

LOANS = SourceSpec(
    name="loans",
    source_system="lending",
    format="csv",
    path="loans",
    load_type="full",
    primary_key=("loan_id",),
    columns=(
        ("loan_id", "string"),
        ("customer_id", "string"),
        ("product", "string"),
        ("principal", "decimal(18,2)"),
        ("interest_rate", "decimal(5,2)"),
        ("origination_date", "date"),
        ("term_months", "int"),
        ("outstanding_balance", "decimal(18,2)"),
        ("days_past_due", "int"),
    ),
    required=("loan_id", "customer_id"),
)

CREDIT_BUREAU = SourceSpec(
    name="credit_bureau",
    source_system="credit_bureau",
    format="csv",
    path="credit_bureau",
    load_type="full",
    primary_key=("customer_id", "report_date"),
    columns=(
        ("customer_id", "string"),
        ("report_date", "date"),
        ("credit_score", "int"),
        ("total_debt", "decimal(18,2)"),
        ("delinquencies_24m", "int"),
    ),
    required=("customer_id", "report_date", "credit_score"),
)

BRANCHES = SourceSpec(
    name="branches",
    source_system="sql_server",
    format="jdbc",
    load_type="full",
    primary_key=("branch_id",),
    enabled=False,
    jdbc=JdbcTable(table="dbo.branches", partition_column="branch_id", num_partitions=4),
    required=("branch_id",),
)

FILE_FEEDS: tuple[SourceSpec, ...] = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOANS, CREDIT_BUREAU)
ALL_FEEDS: tuple[SourceSpec, ...] = FILE_FEEDS + (BRANCHES,)
BY_NAME: dict[str, SourceSpec] = {s.name: s for s in ALL_FEEDS}
