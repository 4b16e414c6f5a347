"""Tests for discovering, reading and archiving delivered files. All file contents are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

from tests.support import to_multiset, make_df, write_workbook
from tillwatch.model import TRANSACTION_FILES
from tillwatch.plans.load.files import archive_processed_files, read_transaction_files
from tillwatch.sources import lines
from tillwatch.sources.inbox import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Inbox,
)
from tillwatch.sources.readers import (
    validate_lines,
    number_and_parse,
    read_reference_files,
    transaction_text,
)
from tillwatch.sources.redelivery import redeliver
from tillwatch.sources.tables import open_tables

MAY_30 = date(2025, 5, 30)
JUNE_1 = date(2025, 6, 1)


def line(trans_id, amount="1") -> str:
    return f"{trans_id};2025-05-30 10:00:00;{amount};card;PAYMENT;SUCCESS;T1"


def read_transaction_lines(spark, deliveries):
    """Parse and number all lines, asserting that `validate_lines`, which numbers only invalid ones, agrees."""
    raw_text = transaction_text(spark, deliveries)
    parsed_df = number_and_parse(raw_text)
    validated = validate_lines(raw_text)
    assert to_multiset(validated.good) == to_multiset(
        lines.select_valid_transactions(parsed_df).drop("line_no")
    )
    assert to_multiset(validated.bad) == to_multiset(lines.rejected(parsed_df))
    return parsed_df


def test_valid_lines_are_read_directly_unless_header_parses_as_data(spark, tmp_path):
    file = tmp_path / "transactions_30052025.csv"
    for header, is_direct in [(lines.HEADER, True), (line(0), False)]:
        file.write_text("\n".join([header, line(1), "broken on purpose"]))
        valid_df, rejected_df = validate_lines(
            transaction_text(spark, Inbox(spark, str(tmp_path)).deliveries())
        )
        assert (
            valid_df.select("trans_id").collect(),
            rejected_df.select("line_no").collect(),
        ) == ([(1,)], [(3,)])
        assert (valid_df.inputFiles() == [file.as_uri()]) == is_direct


def test_amount_parsing_accepts_only_decimal_comma_format(spark):
    valid_amounts = {
        "1234,5": "1234.50",
        "-0,01": "-0.01",
        "007": "7",
        "9" * 16 + ",99": "9" * 16 + ".99",
    }
    invalid_amounts = ["1.5", "1.234,5", "1,234", ",5", "+1", " 1", "1e3", "-"]
    rows = [
        (amount, MAY_30, 2, line(1, amount))
        for amount in [*valid_amounts, *invalid_amounts, ""]
    ]
    parsed_df = lines.parse_lines(make_df(spark, rows, TRANSACTION_FILES.schema))
    expected = {amount: Decimal(value) for amount, value in valid_amounts.items()} | {
        "": None
    }
    assert (
        dict(
            lines.select_valid_transactions(parsed_df)
            .select("file_name", "amt")
            .collect()
        )
        == expected
    )
    assert dict(
        lines.rejected(parsed_df).select("file_name", "reason").collect()
    ) == dict.fromkeys(invalid_amounts, "bad_amount")


def test_deliveries_are_sorted_by_business_date_not_file_name(spark, tmp_path):
    (tmp_path / "file_date=2025-05-31").mkdir()
    names = [
        "transactions_30052025.csv",
        "file_date=2025-05-31/terminals.xlsx",
        "transactions_01062025_7.csv",
    ]
    for name in [
        *names,
        "transactions_31022025.csv",
        "transactions.csv",
        "notes_30052025.csv",
    ]:
        (tmp_path / name).touch()
    actual = [
        (delivery.place, delivery.file_date)
        for delivery in Inbox(spark, str(tmp_path)).deliveries()
    ]
    assert actual == list(zip(names, [MAY_30, date(2025, 5, 31), JUNE_1]))


def test_line_numbers_are_continuous_across_file_splits(session_with, tmp_path):
    spark = session_with(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    line_counts = {
        "transactions_30052025 a+b%.csv": 500,
        "transactions_30052025_short.csv": 3,
    }
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{line(n) if n % 50 else ''}\n" for n in range(1, line_count + 1))
        )
    parsed_df = read_transaction_lines(spark, Inbox(spark, str(tmp_path)).deliveries())

    valid_df = lines.select_valid_transactions(parsed_df).select(
        "file_name", "file_date", "line_no", "trans_id"
    )
    assert to_multiset(valid_df) == to_multiset(
        (name, MAY_30, n, n)
        for name in line_counts
        for n in range(2, line_counts[name] + 1)
        if n % 50
    )
    assert to_multiset(
        lines.rejected(parsed_df).select("line_no", "line_text")
    ) == to_multiset((n, "") for n in range(50, 501, 50))


def test_crlf_line_endings_are_stripped_from_last_field(spark, tmp_path):
    (tmp_path / "transactions_30052025.csv").write_bytes(
        f"header\r\n{line(1)}\r\n".encode()
    )
    (tmp_path / "terminals_30052025.csv").write_bytes(
        b"row;id;type;city;address\r\n1;T1;ATM;north;street\r\n"
    )
    deliveries = Inbox(spark, str(tmp_path)).deliveries()
    assert (
        lines.select_valid_transactions(read_transaction_lines(spark, deliveries))
        .first()
        .terminal
        == "T1"
    )
    assert (
        read_reference_files(spark, deliveries, TERMINAL_FEED).first().terminal_address
        == "street"
    )


def test_large_file_is_written_and_read_in_parallel(session_with, tables_of):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": False})
    input_dir = tables_of(
        transaction_files=[
            ("transactions_30052025.csv", MAY_30, n, line(n)) for n in range(1, 400)
        ]
    )
    inbox = redeliver(open_tables(spark, input_dir), [TRANSACTION_FEED])
    assert len(inbox.folder.find("transactions_30052025.csv/part-*")) > 4
    valid_df = lines.select_valid_transactions(
        read_transaction_lines(spark, inbox.deliveries())
    ).select("line_no", "trans_id")
    assert to_multiset(valid_df) == to_multiset((n, n) for n in range(2, 400))


def test_redelivery_preserves_lines_with_missing_header_or_mismatched_file_date(
    spark, tables_of
):
    name = "transactions_01012020.csv"
    input_dir = tables_of(
        transaction_files=[
            (name, MAY_30, 5, line(5) + "\r"),
            (name, JUNE_1, 9, line(9)),
        ]
    )
    result_df = read_transaction_files(spark, input_dir).select(
        "file_name", "file_date", "trans_id", "terminal"
    )
    assert to_multiset(result_df) == to_multiset(
        [(name, MAY_30, 5, "T1\r"), (name, JUNE_1, 9, "T1")]
    )


def test_delimited_export_round_trips_special_characters(spark, tables_of):
    special_chars = ';"\\\n\r\t #\0Nя\ufeff'
    values = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(special_chars, repeat=length)
        ),
    ]
    rows = [
        (MAY_30, index, value, None, values[-index], value)
        for index, value in enumerate(values)
    ]
    inbox = redeliver(
        open_tables(spark, tables_of(terminal_files=rows)), [TERMINAL_FEED]
    )
    assert to_multiset(
        read_reference_files(spark, inbox.deliveries(), TERMINAL_FEED)
    ) == to_multiset(rows)


def test_workbook_reader_maps_columns_by_position_and_handles_blanks_and_dates(
    spark, tmp_path
):
    terminals = [
        ["id", "type", "city", "address"],
        ["T1", None, "Ель ", 'a;"b"\n<c>'],
        [],
        [None, "ATM"],
        [7],
    ]
    write_workbook(tmp_path / "terminals_30052025.xlsx", terminals)
    blacklist = [
        [],
        ["date", "passport"],
        [45807.75, "0000 1"],
        ["2025-05-29", 12],
        [None, "0000 3"],
    ]
    write_workbook(tmp_path / "passport_blacklist_01062025.xlsx", blacklist)
    deliveries = Inbox(spark, str(tmp_path)).deliveries()

    assert to_multiset(
        read_reference_files(spark, deliveries, TERMINAL_FEED)
    ) == to_multiset(
        [
            (MAY_30, 1, "T1", None, "Ель ", 'a;"b"\n<c>'),
            (MAY_30, 3, None, "ATM", None, None),
            (MAY_30, 4, "7", None, None, None),
        ]
    )
    assert to_multiset(
        read_reference_files(spark, deliveries, BLACKLIST_FEED)
    ) == to_multiset(
        [
            (JUNE_1, 1, datetime(2025, 5, 30, 18), "0000 1"),
            (JUNE_1, 2, datetime(2025, 5, 29), "12"),
            (JUNE_1, 3, None, "0000 3"),
        ]
    )


def test_rerun_skips_archived_files_and_leaves_unrecorded_files_in_inbox(
    spark, tables_of, tmp_path
):
    processed = "transactions_30052025.csv"
    pending = "transactions_01062025.csv"
    unrecorded = "transactions_30052025_2.csv"
    input_dir = tables_of(
        transaction_files=[
            (processed, MAY_30, 2, line(1)),
            (pending, JUNE_1, 2, line(2)),
        ]
    )
    inbox_dir = tmp_path / "inbox"
    for _ in range(2):
        files_df = archive_processed_files(
            spark, input_dir, str(tmp_path / "ledger"), str(inbox_dir)
        )
        assert to_multiset(files_df.select("file_name", "archive_name")) == to_multiset(
            [(processed, f"{processed}.backup"), (pending, None)]
        )
        (inbox_dir / unrecorded).write_text(f"header\n{line(3)}")
    assert {path.name for path in inbox_dir.glob("transactions*")} == {
        pending,
        unrecorded,
    }
    assert {path.name for path in inbox_dir.glob("archive/transactions*")} == {
        f"{processed}.backup"
    }


def test_redelivered_file_does_not_overwrite_archived_copy(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path))
    for content in ("first", "second"):
        (tmp_path / "transactions_30052025.csv").write_text(content)
        inbox.archive(*inbox.deliveries())
    archived = {path.suffix: path.read_text() for path in tmp_path.glob("archive/*")}
    assert archived == {".backup": "first", ".2": "second"}
