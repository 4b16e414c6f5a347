"""The landing folder for daily file deliveries, and its archive.

A delivery is a single file or, if large, a folder of the same name with numbered `part-` files. Its
business day is the DDMMYYYY in its name, unless it is in a `file_date=YYYY-MM-DD` partition folder.
"""

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import SparkSession

from tillwatch.model import BLACKLIST_FILES, TERMINAL_FILES, TRANSACTION_FILES, Table
from tillwatch.storage.files import Folder

log = logging.getLogger(__name__)

# Identifies a file in a ledger: (feed name, file date, file name).
FileKey = tuple[str, date, str]

ARCHIVE_SUFFIX = ".backup"
DAY_PARTITION_PREFIX = "file_date="
_FILENAME_DATE_PATTERN = r"^.*?([0-9]{2})([0-9]{2})([0-9]{4}).*$"
_DELIVERY_PATH_PATTERN = (
    rf"(?:{DAY_PARTITION_PREFIX}([0-9-]+)/)?(?!part-)((?<=/)[^/]+)(?:/part-[^/]*)?$"
)


@dataclass(frozen=True)
class Feed:
    """A daily file feed, defined by its file name pattern and the raw table for its rows."""

    name: str
    pattern: str
    table: Table

    @property
    def places(self) -> list[str]:
        """Glob patterns that match the feed's deliveries, relative to the inbox."""
        return [self.pattern, f"{DAY_PARTITION_PREFIX}*/{self.pattern}"]


TRANSACTION_FEED = Feed("transactions", "transactions*.csv", TRANSACTION_FILES)
TERMINAL_FEED = Feed("terminals", "terminals*", TERMINAL_FILES)
BLACKLIST_FEED = Feed("passport_blacklist", "passport_blacklist*", BLACKLIST_FILES)
FEEDS = (TRANSACTION_FEED, TERMINAL_FEED, BLACKLIST_FEED)


@dataclass(frozen=True)
class Delivery:
    """A delivered file. `place` is its path relative to the inbox."""

    feed: Feed
    file_date: date
    place: str
    path: str

    @property
    def file_name(self) -> str:
        return self.place.rpartition("/")[2]

    @property
    def identity(self) -> FileKey:
        return self.feed.name, self.file_date, self.file_name


class Inbox:
    """Lists pending deliveries and moves processed ones to the archive (default: the `archive/` subfolder)."""

    def __init__(self, spark: SparkSession, path: str, archive: str | None = None):
        self.folder = Folder(spark, path)
        self.archive_folder = Folder(spark, archive or self.folder / "archive")

    def deliveries(self, feeds: Iterable[Feed] = FEEDS) -> list[Delivery]:
        """List pending deliveries, oldest day first. Files with no parseable business day are skipped."""
        pending = []
        for feed in feeds:
            for relative_path in chain.from_iterable(
                map(self.folder.find, feed.places)
            ):
                if day := parse_business_day(relative_path):
                    pending.append(
                        Delivery(feed, day, relative_path, self.folder / relative_path)
                    )
                else:
                    log.warning(
                        "ignoring %s: its name holds no business day", relative_path
                    )
        return sorted(
            pending, key=lambda delivery: (delivery.file_date, delivery.place)
        )

    def archive(self, delivery: Delivery) -> None:
        """Move a delivery to the archive. Redelivered files get a numeric suffix to avoid overwrites."""
        archive_name = delivery.place + ARCHIVE_SUFFIX
        copy_number = 1
        while self.archive_folder.has(archive_name):
            copy_number += 1
            archive_name = f"{delivery.place}{ARCHIVE_SUFFIX}.{copy_number}"
        self.folder.move(delivery.place, self.archive_folder / archive_name)


def group_by_day(deliveries: Iterable[Delivery]) -> dict[date, list[Delivery]]:
    """Group deliveries by business day, oldest first."""
    deliveries_by_day: dict[date, list[Delivery]] = {}
    for delivery in deliveries:
        deliveries_by_day.setdefault(delivery.file_date, []).append(delivery)
    return dict(sorted(deliveries_by_day.items()))


def parse_business_day(relative_path: str) -> date | None:
    """Parse the business day from a path relative to the inbox. Return None if it has no valid date."""
    folder, _, name = relative_path.rpartition("/")
    try:
        return date.fromisoformat(
            folder.removeprefix(DAY_PARTITION_PREFIX)
            or re.sub(_FILENAME_DATE_PATTERN, r"\3-\2-\1", name)
        )
    except ValueError:
        return None


def delivery_columns(uri_column: str) -> list[str]:
    """Return SQL expressions that derive a delivery's `file_name` and `file_date` from a scanned file's URI."""
    name_expr = f"url_decode(replace(regexp_extract({uri_column}, r'{_DELIVERY_PATH_PATTERN}', 2), '+', '%2B'))"
    folder_date_expr = (
        f"nullif(regexp_extract({uri_column}, r'{_DELIVERY_PATH_PATTERN}', 1), '')"
    )
    name_date_expr = (
        f"regexp_replace({name_expr}, r'{_FILENAME_DATE_PATTERN}', '$3-$2-$1')"
    )
    return [
        f"{name_expr} AS file_name",
        f"try_cast(coalesce({folder_date_expr}, {name_date_expr}) AS date) AS file_date",
    ]
