"""Plain Python reference implementation of the daily load, used to independently verify the Spark version."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from tests.support import OPEN_END_TIME, sql
from tillwatch.definitions import get_definition

DAY = timedelta(days=1)
SOURCES = {
    "dim_clients_hist": "bank_clients",
    "dim_accounts_hist": "bank_accounts",
    "dim_cards_hist": "bank_cards",
}
TABLES = ["fact_transactions", "fact_blacklist", *SOURCES, "dim_terminals_hist"]


def naive_load(
    data_dir: str,
    report_time: datetime,
    from_nothing: bool = False,
    legacy_deletes: bool = False,
) -> dict[str, list[tuple]]:
    """Load every day with complete inputs and return all warehouse tables. Report rows start with their file date."""

    def fetch_rows(query: str) -> list[tuple]:
        return sql(data_dir, query).fetchall()

    def is_after_watermark(
        timestamp: datetime | None, loaded_times: list[datetime]
    ) -> bool:
        return timestamp is not None and (
            timestamp > max(loaded_times) if loaded_times else from_nothing
        )

    apply_deletes = _apply_legacy_deletes if legacy_deletes else _apply_deletes
    tables = {
        name: [] if from_nothing else fetch_rows(f"FROM {name}") for name in TABLES
    } | {"rep_fraud": []}
    valid_lines = fetch_rows(get_definition("good_lines"))
    for file_date in sorted({line[1] for line in valid_lines}):
        transactions = [line[3:] for line in valid_lines if line[1] == file_date]
        batch = min(
            (row[1] for row in transactions if row[1].date() == file_date), default=None
        )
        terminals = [
            row[2:]
            for row in fetch_rows(
                f"FROM terminal_files WHERE file_date = '{file_date}'"
            )
            if row[2] is not None
        ]
        extracts = {
            name: fetch_rows(f"FROM {source} WHERE extract_date = '{file_date}'")
            for name, source in SOURCES.items()
        }
        if not (batch and terminals and all(extracts.values())):
            continue

        tables["fact_transactions"] += transactions
        loaded_entry_times = [entry_dt for _, entry_dt in tables["fact_blacklist"]]
        blacklist_entries = fetch_rows(
            f"SELECT passport_num, entry_dt FROM blacklist_files WHERE file_date = '{file_date}'"
        )
        tables["fact_blacklist"] += [
            entry
            for entry in blacklist_entries
            if is_after_watermark(entry[1], loaded_entry_times)
        ]

        for name, extract in extracts.items():
            non_deleted_start_times = [
                row[-3] for row in tables[name] if row[-1] == "0"
            ]
            for *values, created_at, updated_at, _ in extract:
                if is_after_watermark(
                    changed_at := updated_at or created_at, non_deleted_start_times
                ):
                    tables[name] = [
                        *_close_open_version(tables[name], values[0], changed_at),
                        (*values, changed_at, OPEN_END_TIME, "0"),
                    ]
            tables[name] = apply_deletes(
                tables[name], {row[0] for row in extract}, batch
            )

        history = tables["dim_terminals_hist"]
        new_terminals = [
            (*row, batch + DAY, OPEN_END_TIME, "0")
            for row in terminals
            if row[0] not in {version[0] for version in history}
        ]
        tables["dim_terminals_hist"] = apply_deletes(
            history + new_terminals, {None, *(row[0] for row in terminals)}, batch
        )
        tables["rep_fraud"] += _report(tables, file_date, batch, report_time)
    return tables


def _close_open_version(history: list[tuple], key, changed_at: datetime) -> list[tuple]:
    return [
        (
            (*row[:-2], changed_at - DAY, row[-1])
            if row[0] == key and row[-2] == OPEN_END_TIME and row[-3] < changed_at
            else row
        )
        for row in history
    ]


def _apply_deletes(history: list[tuple], keys: set, batch: datetime) -> list[tuple]:
    result = []
    for row in history:
        if row[-2:] == (OPEN_END_TIME, "0") and row[0] not in keys:
            result += [
                (*row[:-2], batch - DAY, "0"),
                (*row[:-3], batch, OPEN_END_TIME, "1"),
            ]
        else:
            result.append(row)
    return result


def _apply_legacy_deletes(
    history: list[tuple], keys: set, batch: datetime
) -> list[tuple]:
    deleted_keys = {
        row[0] for row in history if row[-2:] == (OPEN_END_TIME, "0")
    } - keys
    updated_history = _apply_deletes(history, keys, batch)
    return [
        (*row[:-2], batch - DAY, row[-1]) if row[0] in deleted_keys else row
        for row in updated_history
    ]


def _get_current_versions(history: list[tuple], to_join_key=lambda key: key) -> dict:
    candidates = [
        row
        for row in history
        if row[-2:] == (OPEN_END_TIME, "0") and row[0] is not None
    ]
    ranked = sorted(
        candidates,
        key=lambda row: (
            OPEN_END_TIME - row[-3],
            [(value is None, value) for value in row],
        ),
    )
    return {to_join_key(row[0]): row[1:-3] for row in reversed(ranked)}


def _report(
    tables: dict[str, list[tuple]],
    file_date: date,
    batch: datetime,
    report_time: datetime,
) -> list[tuple]:
    cards = _get_current_versions(
        tables["dim_cards_hist"], lambda card: card.rstrip(" ")
    )
    accounts = _get_current_versions(tables["dim_accounts_hist"])
    clients = _get_current_versions(tables["dim_clients_hist"])
    city_by_terminal = {
        terminal: row[1]
        for terminal, row in _get_current_versions(tables["dim_terminals_hist"]).items()
    }
    blacklist_counts = Counter(
        passport for passport, _ in tables["fact_blacklist"] if passport is not None
    )

    transactions_by_card = defaultdict(list)
    for i, (trans_id, trans_time, card, _, amount, result, terminal) in enumerate(
        tables["fact_transactions"]
    ):
        transactions_by_card[i if card is None else card].append(
            (trans_time, trans_id, amount, result, city_by_terminal.get(terminal))
        )

    report = []
    for card, transactions in transactions_by_card.items():
        (account,) = cards.get(card, [None])
        account_valid_to, client = accounts.get(account, [None] * 2)
        *name_parts, _, passport, passport_valid_to, phone = clients.get(
            client, [None] * 7
        )
        transactions.sort(
            key=lambda transaction: [
                (value is not None, value) for value in transaction
            ]
        )
        for i, (trans_time, *_) in enumerate(transactions):
            rule_matches = {
                "different cities": _is_impossible_travel(transactions[i : i + 2]),
                "invalid passport": blacklist_counts[passport]
                or (passport_valid_to or OPEN_END_TIME) < batch,
                "invalid account": (account_valid_to or OPEN_END_TIME) < batch,
                "selection amount": i >= 2
                and _is_amount_guessing(transactions[i - 2 : i + 1]),
            }
            if trans_time >= batch and (
                event_type := next(
                    (rule for rule in rule_matches if rule_matches[rule]), None
                )
            ):
                report_row = (
                    file_date,
                    trans_time,
                    passport,
                    " ".join(part or "" for part in name_parts),
                    phone,
                    event_type,
                    report_time,
                )
                report += [report_row] * max(blacklist_counts[passport], 1)
    return report


def _is_impossible_travel(transactions: list[tuple]) -> bool:
    cities = {transaction[4] for transaction in transactions} - {None}
    return len(cities) == 2 and transactions[1][0] - transactions[0][0] < timedelta(
        hours=1
    )


def _is_amount_guessing(transactions: list[tuple]) -> bool:
    times, _, amounts, results, _ = zip(*transactions)
    is_decreasing = None not in amounts and amounts[0] > amounts[1] > amounts[2]
    return (
        is_decreasing
        and results == ("REJECT", "REJECT", "SUCCESS")
        and times[2] - times[0] < timedelta(minutes=20)
    )
