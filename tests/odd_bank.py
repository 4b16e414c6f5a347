"""Synthetic bank data with frequent edge cases. All names, numbers and malformed lines are fictitious.

Low key cardinality and coarse timestamps make ties, boundary values, duplicates and orphaned foreign
keys frequent. The tables are skewed towards one card, one transaction and one key per history table.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import OPEN_END_TIME
from tillwatch.sources.lines import HEADER

DAYS = [date(2025, 5, 30), date(2025, 5, 31), date(2025, 6, 1)]
CARDS = [f"{number:04} 0000" for number in range(12)]
ACCOUNTS = [f"{number:020}" for number in range(9)]
CLIENTS = [*range(-1, 45), 2**62]
TERMINALS = [f"T{number}" for number in range(7)] + ["", "T1 "]
CITIES = ["Ель", "Ель", "Дуб", "Дуб", "ЕЛЬ", "Ель ", "", None]
ADDRESSES = ["д. 1", 'к; "2"', "a\r\nb\nc", "\\N", " ", "", None]
PASSPORTS = [f"0000 {number:06}" for number in range(110)]
MALFORMED_LINES = [
    "",
    " ",
    HEADER,
    "1;2025-05-30 10:00:00;1;c;t;r",
    "1;2025-05-30 10:00:00;1;c;t;r;x;",
    '1;2025-05-30 10:00:00;1;"c;d";t;r;x',
    "-1;2025-05-30 10:00:00;1;c;t;r;x",
    "١;2025-05-30 10:00:00;1;c;t;r;x",
    "1234567890123456789;2025-05-30 10:00:00;1;c;t;r;x",
    "1\r;2025-05-30 10:00:00;1;c;t;r;x",
    "1;2025-02-29 10:00:00;1;c;t;r;x",
    "1;2025-05-30 24:00:00;1;c;t;r;x",
    "1;2025-05-30 10:00:60;1;c;t;r;x",
    "1;2025-5-30 10:00:00;1;c;t;r;x",
    "1;2025-05-30T10:00:00;1;c;t;r;x",
    "1;2025-05-30 10:00:00;1.5;c;t;r;x",
    "1;2025-05-30 10:00:00;1 000,5;c;t;r;x",
    "1;2025-05-30 10:00:00;1,555;c;t;r;x",
    "1;2025-05-30 10:00:00;1,;c;t;r;x",
    "1;2025-05-30 10:00:00;12345678901234567;c;t;r;x",
]
# Activity clusters around the times at which jobs change their behaviour, and around a DST transition.
BUSY_TIMES = [
    datetime(2025, 3, 9, 2),
    datetime(2025, 5, 15),
    datetime(2025, 5, 16),
    datetime(2025, 5, 23),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of all input tables, keyed by table name."""
    return _BankDataGenerator(seed).tables()


class _BankDataGenerator(Random):
    def tables(self) -> dict[str, list[tuple]]:
        padded_cards = [card + "   " for card in CARDS[:10]] + [CARDS[1] + " "]
        fact_rows = self.fact()
        blacklist = [
            (self.choice([*PASSPORTS[:40], None, ""]), self.past()) for _ in range(7)
        ]
        terminal_history = self.history(
            TERMINALS[:5] + TERMINALS[7:] + [None], self.terminal
        )
        terminal_history += [
            (row[0], *self.terminal(), *row[4:])
            for row in self.sample(terminal_history, 5)
        ]
        return {
            "fact_transactions": fact_rows,
            "fact_blacklist": blacklist + blacklist[:3],
            "dim_clients_hist": self.history(CLIENTS[:-2] + CLIENTS[-1:], self.client),
            "dim_accounts_hist": self.history(ACCOUNTS[:-1], self.account),
            "dim_cards_hist": self.history(padded_cards[::-1], self.card),
            "dim_terminals_hist": terminal_history + terminal_history[-4:],
            "bank_clients": self.extracts(CLIENTS, self.client),
            "bank_accounts": self.extracts(ACCOUNTS, self.account),
            "bank_cards": self.extracts([*padded_cards, CARDS[10]], self.card),
            "transaction_files": self.transaction_files(fact_rows),
            "terminal_files": self.sheets(
                lambda: (self.choice([*TERMINALS, None]), *self.terminal()), 14
            ),
            "blacklist_files": self.sheets(lambda: self.listing(blacklist), 15),
        }

    def past(self) -> datetime:
        return self.choice(BUSY_TIMES) + timedelta(
            minutes=self.choice([0, 5, 20, 60]) * self.randint(-30, 30)
        )

    def recent(self) -> datetime:
        return datetime(2025, 5, 29) + timedelta(hours=12 * self.randrange(9))

    def expiry(self) -> datetime | None:
        return self.choice(
            [
                None,
                datetime(2030, 1, 1),
                datetime(2025, 6, 29),
                self.recent(),
                self.past(),
            ]
        )

    def client(self) -> tuple:
        names = [self.choice(["Иванов", " иванов ", "", None]) for _ in range(3)]
        date_of_birth = self.choice(
            [None, datetime(1880, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 500)]
        )
        phone = self.choice([None, "", "+0", "+0", "+0", self.choice(PASSPORTS)])
        return (
            *names,
            date_of_birth,
            self.choice([*PASSPORTS, None, ""]),
            self.expiry(),
            phone,
        )

    def account(self) -> tuple:
        return self.expiry(), self.choice([*CLIENTS[:9], 999, None])

    def card(self) -> tuple:
        return (self.choice([*ACCOUNTS, None]),)

    def terminal(self) -> tuple:
        return (
            self.choice(["ATM", "POS", None]),
            self.choice(CITIES),
            self.choice(ADDRESSES),
        )

    def listing(self, existing_entries: list[tuple]) -> tuple:
        new_entry = (
            self.choice([*PASSPORTS, None, ""]),
            self.choice([None, self.past(), self.recent()]),
        )
        return self.choice([new_entry, new_entry, self.choice(existing_entries)])[::-1]

    def history(self, keys: list, generate_attributes) -> list[tuple]:
        rows = []
        for key_index, key in enumerate(keys):
            starts = {
                self.past()
                for _ in range(12 if key_index == 1 else self.choice([0, 0, 1, 2]))
            }
            starts = sorted(
                starts
                if starts and self.random() < 0.3
                else {datetime(2020, 1, 1), *starts}
            )
            # Two padded variants of a card number must not share a start time, or their order would be undefined.
            starts = [
                start + timedelta(microseconds=key_index == 0) for start in starts
            ]
            attributes = generate_attributes()
            for start, next_start in zip(starts, [*starts[1:], None]):
                attributes = self.choice([attributes, generate_attributes()])
                end = next_start - timedelta(days=1) if next_start else OPEN_END_TIME
                end = self.choices([end, OPEN_END_TIME, self.past()], [10, 2, 1])[0]
                rows.append(
                    (key, *attributes, start, end, self.choices("01", [8, 1])[0])
                )
        return rows

    def extracts(self, keys: list, generate_attributes) -> list[tuple]:
        rows = []
        for key in keys:
            attributes = generate_attributes()
            created = self.choice([None, datetime(2020, 1, 1), self.recent()])
            updated = None
            for day in DAYS:
                attributes = self.choice(
                    [attributes, attributes, generate_attributes()]
                )
                updated = self.choice([updated, updated, self.recent(), self.past()])
                if self.random() < 0.8:
                    rows.append((key, *attributes, created, updated, day))
        return self.sample(rows, len(rows))

    def sheets(self, generate_row, rows_per_day: int) -> list[tuple]:
        return [
            (day, 2 * row_index + 1, *generate_row())
            for day in DAYS
            for row_index in range(rows_per_day)
        ]

    def burst(self, first_id: int, base_time: datetime) -> list[tuple]:
        """A few operations of one card in quick succession, often rejected with falling amounts."""
        card = (
            CARDS[0]
            if self.random() < 0.35
            else self.choice([*CARDS, None, None, "", CARDS[1] + " "])
        )
        time = base_time + timedelta(minutes=5 * self.randint(-40, 40))
        amount = Decimal(self.randint(3, 900))
        terminal = self.choice([*TERMINALS, None])
        rows = []
        for step in range(self.randint(1, 5)):
            time += timedelta(minutes=self.choice([0, 0, 5, 5, 10, 20, 60]))
            amount -= Decimal(self.choice(["0", "0.01", "2.5", "2.5", "2.5"]))
            amt = self.choices(
                [amount, None, Decimal("9999999999999999.99")], [30, 1, 1]
            )[0]
            result = self.choices(
                ["REJECT", "SUCCESS", "Reject", None], [9, 1 + 4 * step, 1, 1]
            )[0]
            terminal = self.choice([terminal, terminal, self.choice(TERMINALS)])
            operation_type = self.choice(["PAYMENT", "WITHDRAW", "DEPOSIT", None])
            rows.append(
                (first_id + step, time, card, operation_type, amt, result, terminal)
            )
        return rows

    def fact(self) -> list[tuple]:
        base_times = [*BUSY_TIMES, datetime(2025, 5, 29, 22)]
        rows = [
            row
            for first_id in range(0, 2000, 10)
            for row in self.burst(first_id, self.choice(base_times))
        ]
        rows += self.sample(rows, 40) + [self.choice(rows)] * self.choice([0, 200])
        return self.sample(rows, len(rows))

    def transaction_files(self, fact_rows: list[tuple]) -> list[tuple]:
        rows = []
        for day in DAYS:
            for file_index in range(2):
                base_times = [datetime(day.year, day.month, day.day)] * 6 + BUSY_TIMES[
                    1:
                ]
                first_ids = self.sample(range(1900, 3000, 10), 14)
                transactions = [
                    row
                    for first_id in first_ids
                    for row in self.burst(first_id, self.choice(base_times))
                ]
                lines = [
                    _format_transaction_line(*row)
                    for row in transactions
                    + transactions[:2]
                    + self.sample(fact_rows, 3)
                ]
                lines += MALFORMED_LINES if file_index == 0 else []
                # The second file starts with a well-formed line, which still counts as its header.
                lines = [
                    HEADER if file_index == 0 else lines[0],
                    *self.sample(lines, len(lines)),
                ]
                file_name = f"transactions_{day:%d%m%Y}_{file_index:03}.csv"
                rows += [
                    (file_name, day, line_no, line)
                    for line_no, line in enumerate(lines, 1)
                ]
        return self.sample(rows, len(rows))


def _format_transaction_line(
    trans_id, time, card, operation_type, amt, result, terminal
) -> str:
    amount = "" if amt is None else str(amt).replace(".", ",")
    return ";".join(
        [
            str(trans_id),
            str(time),
            amount,
            *(field or "" for field in (card, operation_type, result, terminal)),
        ]
    )
