"""Line parsing and validation for the card processor's transaction files.

Spark's CSV reader would skip empty lines, honour quotes and parse numbers leniently, so a malformed
line could be loaded with a wrong amount. Lines are split and validated with string functions instead,
and each is either parsed into typed columns or given a rejection reason.
"""

from pyspark.sql import DataFrame

from tillwatch.functions.columns import first_matching_label, aliased_columns
from tillwatch.model import AMOUNT_TYPE, TIMESTAMP_TYPE, TRANSACTIONS, Table
from tillwatch.operators.keyed import first_per_key

# File format: the header, and patterns for the id, the timestamp and the amount (with a decimal comma).
HEADER = (
    "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
)
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_AMOUNT_PATTERN = r"\A(-?[0-9]{1,16}(,[0-9]{1,2})?)?\z"
_TEXT_FIELDS = {"card_num": 3, "oper_type": 4, "oper_result": 5, "terminal": 6}

QUARANTINE = Table(
    "quarantined_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "file_date": "date",
        "reason": "string",
        "line_text": "string",
    },
)
DELIVERY_ORDER = ["file_date", "file_name", "line_no"]
IS_VALID_LINE = "line_no != 1 AND reason IS NULL"

# A day's batch time is its earliest transaction time. Late-arriving lines dated on other days are ignored.
BATCH_TIME = "min(if(to_date(trans_date) = file_date, trans_date, NULL))"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the transaction columns and `reason`, which is null if `line_text` is well formed."""
    timestamp_expr = f"try_cast(get(_fields, 1) AS {TIMESTAMP_TYPE})"
    rejection_rules = {
        "empty": "line_text = ''",
        "field_count": "size(_fields) != 7",
        "bad_id": f"NOT get(_fields, 0) RLIKE r'{_ID_PATTERN}'",
        "bad_date": f"NOT get(_fields, 1) RLIKE r'{_TIMESTAMP_PATTERN}' OR {timestamp_expr} IS NULL",
        "bad_amount": f"NOT get(_fields, 2) RLIKE r'{_AMOUNT_PATTERN}'",
    }
    # The single-element explode keeps the optimizer from repeating the split in every downstream predicate.
    return (
        lines_df.selectExpr("*", "explode(array(split(line_text, ';'))) AS _fields")
        .selectExpr(
            "*",
            f"{first_matching_label(rejection_rules)} AS reason",
            "try_cast(get(_fields, 0) AS bigint) AS trans_id",
            f"{timestamp_expr} AS trans_date",
            f"try_cast(replace(get(_fields, 2), ',', '.') AS {AMOUNT_TYPE}) AS amt",
            *(
                f"nullif(get(_fields, {index}), '') AS {column}"
                for column, index in _TEXT_FIELDS.items()
            ),
        )
        .drop("_fields")
    )


def select_valid_transactions(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as transactions, with their file date, file name and line number."""
    return parsed_df.where(IS_VALID_LINE).select(*DELIVERY_ORDER, *TRANSACTIONS.columns)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text. A file's first line is its header and is never rejected."""
    return parsed_df.where("line_no != 1 AND reason IS NOT NULL").select(
        QUARANTINE.columns
    )


def good_lines(lines_df: DataFrame) -> DataFrame:
    return select_valid_transactions(parse_lines(lines_df))


def deduplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Deduplicate by `trans_id`, keeping the first row in delivery order."""
    return first_per_key(transactions_df, ["trans_id"], DELIVERY_ORDER)


def compute_batch_times(transactions_df: DataFrame) -> DataFrame:
    """Compute `batch_ts` for each file date. File dates with no same-day transaction are omitted."""
    return (
        transactions_df.groupBy("file_date")
        .agg(*aliased_columns(batch_ts=BATCH_TIME))
        .where("batch_ts IS NOT NULL")
    )


def exclude_known_transactions(
    transactions_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the transactions whose id is not in `existing_df`. `transactions_df` must be unique by id.

    Ids roughly increase over time, so an id range filter lets the scan skip most of a large fact table.
    The rest is semi-joined to the incoming ids, which avoids shuffling the fact table when those are few.
    """
    min_id, max_id = transactions_df.selectExpr(
        "min(trans_id)", "max(trans_id)"
    ).first()
    ids_df = (
        existing_df.select("trans_id")
        .where(f"trans_id BETWEEN {min_id or 0} AND {max_id or 0}")
        .distinct()
    )
    duplicate_ids_df = ids_df.join(
        transactions_df.select("trans_id"), "trans_id", "left_semi"
    )
    return transactions_df.join(duplicate_ids_df, "trans_id", "left_anti")
