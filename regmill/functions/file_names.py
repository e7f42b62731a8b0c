"""Parse metadata from submission file names. Malformed names never raise an error.

There are two formats. Batch names such as S10003_EMIR_002003-1-240618_7.xml encode the file's index
in its batch, its version and the reporting date. Client names such as
10003_20240618190501_0007_reports.xml encode the client ID, a UTC timestamp and a sequence number.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a batch name whose index, size, version and date are contiguous.
BATCH_NAME_PATTERN = r"(\d{3})(\d{3})-(\d)-(\d{6})_"

_NUMERIC_BATCH_FIELDS = ("batch_index", "batch_size", "file_version")


@dataclass(frozen=True)
class NamingConvention:
    """One regex per file name field. The value is the first capture group of the first match.

    `day` has the format YYMMDD. `time` has the format yyyyMMddHHmmss and may be truncated after the
    day, hour or minute.
    """

    batch_index: str = r"(\d{3})\d{3}-\d"
    batch_size: str = r"\d{3}(\d{3})-\d"
    version: str = r"\d{6}-(\d)"
    day: str = r"-(\d{6})_"
    client: str = r"^(\d+)_"
    time: str = r"^\d+_(\d{14})_"
    sequence: str = r"^\d+_\d{14}_(\d+)_"

    def __post_init__(self) -> None:
        if invalid_patterns := [
            pattern for pattern in astuple(self) if "(" not in pattern
        ]:
            raise ValueError(f"these patterns have no group: {invalid_patterns}")


@dataclass(frozen=True)
class FileNameParser:
    """Extracts fields from the `file_name` column. If not `enabled`, all fields are typed nulls."""

    convention: NamingConvention = NamingConvention()
    enabled: bool = True

    def batch_parts(self) -> dict[str, Column]:
        """Extract unvalidated batch name strings. A missing number is '', a missing date '--'."""
        day = self._piece(self.convention.day)
        date_str = F.concat(
            day.substr(1, 2), F.lit("-"), day.substr(3, 2), F.lit("-"), day.substr(5, 2)
        )
        return {
            "file_batch_index": self._piece(self.convention.batch_index),
            "file_batch_size": self._piece(self.convention.batch_size),
            "file_version": self._piece(self.convention.version),
            "file_date_str": date_str,
        }

    def batch_numbers(self) -> dict[str, Column]:
        """Parse the numeric fields of a batch name as integers. Missing fields are null."""
        return dict(
            zip(_NUMERIC_BATCH_FIELDS, map(_parse_number, self.batch_parts().values()))
        )

    def batch_date(self) -> Column:
        """Parse the date in a batch name, assuming the year is 20YY. Invalid dates are null."""
        return F.concat(F.lit("20"), self.batch_parts()["file_date_str"]).try_cast(
            "date"
        )

    def client_parts(self) -> dict[str, Column]:
        """Extract client name fields. Missing strings are ''; invalid times or numbers are null."""
        return {
            "client_id_from_filename": self._piece(self.convention.client),
            "filename_timestamp": self._piece(self.convention.time),
            "filename_timestamp_parsed": self.client_time(),
            "filename_sequence": _parse_number(self._piece(self.convention.sequence)),
        }

    def client_time(self) -> Column:
        """Parse the timestamp in a client name, returning null if it is missing or invalid."""
        digits = F.regexp_extract(
            self._piece(self.convention.time), r"^(?!0000)(\d\d){4,7}\z", 0
        )
        pattern = "(....)(..)(..)(..)(..)(..)"
        iso = F.regexp_replace(F.rpad(digits, 14, "0"), pattern, "$1-$2-$3T$4:$5:$6Z")
        return iso.try_cast("timestamp")

    def _piece(self, pattern: str) -> Column:
        name = F.col("file_name") if self.enabled else F.lit(None).cast("string")
        return F.regexp_extract(name, pattern, 1)


def parse_batch_name(name: Column) -> dict[str, Column]:
    """Extract the batch numbers and date, or nulls unless the full default convention matches."""
    *numbers, day = (
        F.regexp_extract(name, BATCH_NAME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return dict(
        zip(_NUMERIC_BATCH_FIELDS, map(_parse_number, numbers)),
        batch_date=F.nullif(day, F.lit("")),
    )


def _parse_number(digits: Column) -> Column:
    """Cast to int. Empty strings are nulled first to avoid a failed cast's exception overhead."""
    return F.nullif(digits, F.lit("")).try_cast("int")
