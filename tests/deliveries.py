"""Builders for synthetic filing and feed file arrivals, represented as input table rows."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.filings.layout import SWAP_FORMAT, FilingFormat, parse_fields
from tallyhouse.plans.filings.settings import FilingSettings
from tests.support import create_input_df

FIRST_ARRIVAL = datetime(2024, 11, 26)
FIELD_NAMES = [spec.name for spec in SWAP_FORMAT.fields]
ORDER_HEADER = "order_id,customer_id,order_date,total_amount"

# Include only the fields the load requires, to keep tests of its steps fast.
_MINIMAL_FIELDS = parse_fields(
    "usi exects:timestamp expdt cp1 cp2 uti rptdt:date upi:12"
)
MINIMAL_FILING_SETTINGS = FilingSettings(
    format=FilingFormat(_MINIMAL_FIELDS, {len(_MINIMAL_FIELDS): ()})
)


def make_swap_line(layout: int = 278, **fields: str) -> str:
    """Build a pipe-delimited filing line with the given fields set and the rest empty."""
    assert set(fields) <= set(FIELD_NAMES[:layout])
    return "|".join(fields.get(name, "") for name in FIELD_NAMES[:layout])


@dataclass
class Deliveries:
    """Builds file arrivals and their lines. IDs start at 1; files arrive in ID order by default."""

    arrivals: list[tuple] = field(default_factory=list)
    lines: list[tuple] = field(default_factory=list)

    def add(
        self, key: str, *lines: str | None, hour: int | None = None, **metadata
    ) -> int:
        """Add a file arriving `hour` hours after `FIRST_ARRIVAL`, omitting any `None` lines."""
        file_id = len(self.arrivals) + 1
        arrived_at = FIRST_ARRIVAL + timedelta(hours=file_id if hour is None else hour)
        bucket = metadata.get("bucket", "landing")
        size = metadata.get("size", len(lines))
        self.arrivals.append((file_id, bucket, key, size, arrived_at))
        self.lines += [
            (file_id, line_no, text)
            for line_no, text in enumerate(lines, 1)
            if text is not None
        ]
        return file_id

    def filing(
        self, name: str, *lines: str, layout: int = 278, hour: int | None = None
    ) -> int:
        """Add a filing for the slice `<class>_<filer>_<date>`, with a header."""
        header = "|".join(FIELD_NAMES[:layout])
        return self.add(f"filings/in/SDROS_{name}.zip", header, *lines, hour=hour)

    def narrow_filing(self, name: str, *swap_ids: str, hour: int | None = None) -> int:
        """Add a filing in the `MINIMAL_FILING_SETTINGS` format, using each ID as both UTI and UPI."""
        header = "|".join(spec.name for spec in _MINIMAL_FIELDS)
        lines = (f"|||||{swap_id}|2024-11-25|{swap_id}" for swap_id in swap_ids)
        return self.add(f"filings/in/SDROS_{name}.zip", header, *lines, hour=hour)

    def orders(self, *lines: str, hour: int | None = None) -> int:
        """Add an order file, with a header."""
        return self.add("orders/daily.csv", ORDER_HEADER, *lines, hour=hour)

    def frames(
        self, spark: SparkSession, *file_ids: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return DataFrames of the arrivals (filtered to `file_ids`, if given) and of all lines."""
        arrival_rows = [
            row for row in self.arrivals if not file_ids or row[0] in file_ids
        ]
        return create_input_df(spark, "landing_files", arrival_rows), create_input_df(
            spark, "filing_lines", self.lines
        )
