"""Table definitions for the warehouse and its sources.

Timestamps are `timestamp_ntz` in the bank's local time, so no result depends on the session time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass

TIMESTAMP_TYPE = "timestamp_ntz"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# SQL literals for the end date of a current version, and for the flags of live rows and delete markers.
OPEN_END = "TIMESTAMP_NTZ '5999-12-01 00:00:00'"
LIVE = "'0'"
DELETED = "'1'"

# History tables store open and closed rows in separate partitions; a load never modifies closed rows.
OPEN_PART, CLOSED_PART = "open", "closed"


@dataclass(frozen=True, eq=False)
class Table:
    """A named table with a declared schema.

    `part` is a SQL expression that partitions the stored rows, so that a job can read or
    overwrite a few days without touching the rest. Set `gather` if incoming rows span many partitions:
    they are then repartitioned by `part` before writing, which avoids a small file per task and partition.
    """

    name: str
    types: Mapping[str, str]
    part: str | None = None
    gather: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension: its history table and the daily full snapshots it is loaded from."""

    entity: str
    history: Table
    snapshots: Table

    @property
    def key(self) -> str:
        return self.history.columns[0]

    @property
    def attributes(self) -> list[str]:
        return [
            column
            for column in self.history.columns[1:]
            if column not in _VERSION_FIELDS
        ]


_VERSION_FIELDS = {
    "effective_from": TIMESTAMP_TYPE,
    "effective_to": TIMESTAMP_TYPE,
    "deleted_flg": "string",
}
_EXTRACT_FIELDS = {
    "create_dt": TIMESTAMP_TYPE,
    "update_dt": TIMESTAMP_TYPE,
    "extract_date": "date",
}
_SHEET_ROW_FIELDS = {"file_date": "date", "row_no": "bigint"}
_CLIENT_FIELDS = {
    "client_id": "bigint",
    "last_name": "string",
    "first_name": "string",
    "patronymic": "string",
    "date_of_birth": TIMESTAMP_TYPE,
    "passport_num": "string",
    "passport_valid_to": TIMESTAMP_TYPE,
    "phone": "string",
}
_TERMINAL_FIELDS = {
    "terminal_id": "string",
    "terminal_type": "string",
    "terminal_city": "string",
    "terminal_address": "string",
}


def _make_history_table(name: str, fields: Mapping[str, str]) -> Table:
    return Table(
        name,
        {**fields, **_VERSION_FIELDS},
        f"if(effective_to = {OPEN_END}, '{OPEN_PART}', '{CLOSED_PART}')",
    )


TRANSACTION_FILES = Table(
    "transaction_files",
    {
        "file_name": "string",
        "file_date": "date",
        "line_no": "bigint",
        "line_text": "string",
    },
)
TERMINAL_FILES = Table("terminal_files", {**_SHEET_ROW_FIELDS, **_TERMINAL_FIELDS})
BLACKLIST_FILES = Table(
    "blacklist_files",
    {**_SHEET_ROW_FIELDS, "entry_dt": TIMESTAMP_TYPE, "passport_num": "string"},
)

TRANSACTIONS = Table(
    "fact_transactions",
    {
        "trans_id": "bigint",
        "trans_date": TIMESTAMP_TYPE,
        "card_num": "string",
        "oper_type": "string",
        "amt": AMOUNT_TYPE,
        "oper_result": "string",
        "terminal": "string",
    },
    part="to_date(trans_date)",
)
BLACKLIST = Table(
    "fact_blacklist", {"passport_num": "string", "entry_dt": TIMESTAMP_TYPE}
)
REPORT = Table(
    "rep_fraud",
    {
        "event_dt": TIMESTAMP_TYPE,
        "passport": "string",
        "fio": "string",
        "phone": "string",
        "event_type": "string",
        "report_dt": TIMESTAMP_TYPE,
    },
)

CLIENTS = Dimension(
    "clients",
    _make_history_table("dim_clients_hist", _CLIENT_FIELDS),
    Table("bank_clients", {**_CLIENT_FIELDS, **_EXTRACT_FIELDS}),
)
ACCOUNTS = Dimension(
    "accounts",
    _make_history_table(
        "dim_accounts_hist",
        {"account_num": "string", "valid_to": TIMESTAMP_TYPE, "client": "bigint"},
    ),
    Table(
        "bank_accounts",
        {
            "account": "string",
            "valid_to": TIMESTAMP_TYPE,
            "client": "bigint",
            **_EXTRACT_FIELDS,
        },
    ),
)
CARDS = Dimension(
    "cards",
    _make_history_table(
        "dim_cards_hist", {"card_num": "string", "account_num": "string"}
    ),
    Table("bank_cards", {"card_num": "string", "account": "string", **_EXTRACT_FIELDS}),
)
TERMINALS = Dimension(
    "terminals",
    _make_history_table("dim_terminals_hist", _TERMINAL_FIELDS),
    TERMINAL_FILES,
)

# The dimensions that come from the operational database; terminals arrive as files.
OPERATIONAL_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*OPERATIONAL_DIMENSIONS, TERMINALS)
WAREHOUSE_TABLES = (
    TRANSACTIONS,
    BLACKLIST,
    *(dimension.history for dimension in DIMENSIONS),
)


def with_file_date(table: Table) -> Table:
    """Return the table definition used by loads, with a `file_date` column identifying each row's daily batch."""
    return Table(table.name, {**table.types, "file_date": "date"}, table.part)
