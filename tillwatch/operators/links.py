"""Join transactions to their terminal and, through card and account, to the client and blacklist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.columns import FULL_NAME, aliased_columns
from tillwatch.model import ACCOUNTS, BLACKLIST, CARDS, CLIENTS, TERMINALS, Dimension
from tillwatch.operators.keyed import fits_broadcast, lookup_join
from tillwatch.operators.periods import PeriodIndex
from tillwatch.operators.slicing import sliced_lookup_join
from tillwatch.operators.versions import (
    normalize_join_key,
    get_current_rows,
    build_validity_periods,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import TableSource

# The full name of a missing client: three empty name parts separated by spaces.
BLANK_NAME = "'  '"


def read_current_dimension(tables: TableSource, dimension: Dimension) -> DataFrame:
    return get_current_rows(tables.read(dimension.history), dimension)


def listings(tables: TableSource) -> DataFrame:
    """Return the entry count and earliest entry date for each blacklisted passport."""
    entries = tables.read(BLACKLIST).where("passport_num IS NOT NULL")
    return entries.groupBy("passport_num").agg(
        *aliased_columns(listings="count(*)", listed_since="min(entry_dt)")
    )


def get_card_accounts(tables: TableSource) -> DataFrame:
    """Return each current card with its account's current `valid_to` and `client`."""
    return lookup_join(
        read_current_dimension(tables, CARDS),
        read_current_dimension(tables, ACCOUNTS),
        "account_num",
    )


def get_card_clients(tables: TableSource) -> DataFrame:
    """Return each current card with its current account and client, or nulls where unmatched."""
    return _join_cards_to_clients(tables, read_current_dimension(tables, CLIENTS))


def get_card_holders(tables: TableSource) -> DataFrame:
    """Return the same rows as `get_card_clients`, adding the client's full name and blacklist status.

    The dimensions are joined first, so the much larger fact table needs only one join.
    """
    holders = _join_cards_to_clients(
        tables,
        lookup_join(
            read_current_dimension(tables, CLIENTS), listings(tables), "passport_num"
        ),
    )
    return holders.selectExpr(
        "*", f"{FULL_NAME} AS fio", "listings IS NOT NULL AS listed"
    )


def with_terminal(
    transactions: DataFrame, tables: TableSource, *columns: str
) -> DataFrame:
    """Add `columns` from the terminal's current version."""
    terminals = read_current_dimension(tables, TERMINALS).selectExpr(
        "terminal_id AS terminal", *columns
    )
    return sliced_lookup_join(transactions, terminals, "terminal")


def with_city(transactions: DataFrame, tables: TableSource) -> DataFrame:
    return with_terminal(transactions, tables, "terminal_city")


def join_current_dimensions(transactions: DataFrame, tables: TableSource) -> DataFrame:
    """Add the current terminal and cardholder to every transaction without dropping or duplicating rows."""
    with_terminals = with_terminal(
        transactions, tables, "terminal_type", "terminal_city"
    )
    enriched = sliced_lookup_join(
        with_terminals, get_card_holders(tables), "card_num", sample_from=transactions
    )
    return enriched.withColumn("listed", expr("listings IS NOT NULL"))


class PointInTimeJoiner:
    """Joins transactions to the dimension versions in effect at transaction time.

    Each dimension in the card-account-client chain that is too large to broadcast would add a shuffle
    of the fact table, so those histories are pre-joined unless that would cause excessive fan-out.
    """

    def __init__(self, tables: TableSource):
        def build_index(
            dimension: Dimension, *columns: str, **derived_columns: str
        ) -> PeriodIndex:
            versions = normalize_join_key(tables.read(dimension.history), dimension)
            if dimension is CLIENTS:
                versions = lookup_join(versions, listings(tables), "passport_num")
            return build_validity_periods(
                versions,
                dimension,
                **{column: column for column in columns},
                **derived_columns,
            )

        client_columns = ["passport_num", "passport_valid_to", "phone", "listed_since"]
        self._terminals, card_index, *downstream_indexes = run_concurrently(
            tables.spark,
            [
                lambda: build_index(TERMINALS, "terminal_type", "terminal_city"),
                lambda: build_index(CARDS, "account_num"),
                lambda: build_index(ACCOUNTS, "valid_to", client_id="client"),
                lambda: build_index(
                    CLIENTS, *client_columns, fio=FULL_NAME, live_client="client_id"
                ),
            ],
        )
        self._chain = [card_index]
        for index in downstream_indexes:
            merged = (
                None
                if fits_broadcast(index.levels[-1])
                else self._chain[-1].followed_into(index)
            )
            self._chain = (
                [*self._chain[:-1], merged] if merged else [*self._chain, index]
            )

    def with_terminal(self, transactions: DataFrame) -> DataFrame:
        return self._terminals.at(
            transactions.withColumnRenamed("terminal", "terminal_id"), "trans_date"
        )

    def with_holder(self, transactions: DataFrame) -> DataFrame:
        for index in self._chain:
            transactions = index.at(transactions, "trans_date")
        listed_expr = "coalesce(listed_since <= trans_date, false) AS listed"
        return transactions.selectExpr(
            "* EXCEPT (client_id, live_client)", "live_client AS client_id", listed_expr
        )


def _join_cards_to_clients(tables: TableSource, clients: DataFrame) -> DataFrame:
    return lookup_join(
        get_card_accounts(tables),
        clients.selectExpr("*", "client_id AS client"),
        "client",
    )
