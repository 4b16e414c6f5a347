"""The four fraud rules as SQL predicates.

The two sequence rules compare adjacent transactions on the same card, using the lag/lead columns
below. The two document rules check cardholder attributes. A comparison with null never triggers a rule.
"""

from datetime import timedelta

from tillwatch.functions.literals import interval_literal

# Report event types and the time windows of the two sequence rules.
DIFFERENT_CITIES = "different cities"
INVALID_PASSPORT = "invalid passport"
INVALID_ACCOUNT = "invalid account"
SELECTION_AMOUNT = "selection amount"
TRAVEL_WINDOW = timedelta(hours=1)
AMOUNT_GUESSING_WINDOW = timedelta(minutes=20)

# Lag/lead columns: name -> (source column, row offset within the card's ordered transactions).
NEXT = {"next_date": ("trans_date", 1), "next_city": ("terminal_city", 1)}
PREVIOUS = {
    "prev_date": ("trans_date", -1),
    "prev_amt": ("amt", -1),
    "prev_result": ("oper_result", -1),
}
SECOND_PREVIOUS = {
    "prev2_date": ("trans_date", -2),
    "prev2_amt": ("amt", -2),
    "prev2_result": ("oper_result", -2),
}


def changes_city(limit: timedelta = TRAVEL_WINDOW) -> str:
    """Match when the card's next transaction is in a different city, less than `limit` later."""
    return f"(terminal_city != next_city AND next_date < trans_date + {interval_literal(limit)})"


def guesses_amount(limit: timedelta = AMOUNT_GUESSING_WINDOW) -> str:
    """A success follows two rejections with falling amounts, all within less than `limit`."""
    return (
        "(prev2_result = 'REJECT' AND prev_result = 'REJECT' AND oper_result = 'SUCCESS'"
        f" AND prev2_amt > prev_amt AND prev_amt > amt AND trans_date < prev2_date + {interval_literal(limit)})"
    )


def passport_invalid(as_of: str) -> str:
    """Match when the cardholder's passport is blacklisted or expired before `as_of`."""
    return f"(listed OR passport_valid_to < {as_of})"


def account_invalid(as_of: str) -> str:
    """Match when the account agreement expired before `as_of`."""
    return f"(valid_to < {as_of})"


def document_rules(as_of: str) -> dict[str, str]:
    """Return the rules that need no lag/lead columns, keyed by event type."""
    return {
        INVALID_PASSPORT: passport_invalid(as_of),
        INVALID_ACCOUNT: account_invalid(as_of),
    }


def all_rules(as_of: str) -> dict[str, str]:
    """Return all four rules keyed by event type, in order of precedence. Document validity is checked at `as_of`."""
    return {
        DIFFERENT_CITIES: changes_city(),
        **document_rules(as_of),
        SELECTION_AMOUNT: guesses_amount(),
    }
