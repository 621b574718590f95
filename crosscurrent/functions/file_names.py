"""Build and parse archive file names, which encode the dataset and fetch date as ``DATASET_YYYY-MM-DD.json``."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosscurrent.functions.cells import parse_period

_FILE_NAME = r"(?s)\A(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z"


def day_suffix(fetch_date: date) -> str:
    """Return the file name suffix for a fetch date."""
    return f"_{fetch_date.isoformat()}.json"


def file_name_for(fetch_date: date) -> Column:
    """Build the archive file name from the ``dataset`` column and a fetch date."""
    return F.concat("dataset", F.lit(day_suffix(fetch_date)))


def parse_file_name() -> dict[str, Column]:
    """Extract ``dataset`` and ``fetched_at`` from ``file_name``. ``fetched_at`` is null for malformed names."""
    return {
        "dataset": F.regexp_extract("file_name", _FILE_NAME, 1),
        "fetched_at": parse_period(F.regexp_extract("file_name", _FILE_NAME, 2)),
    }
