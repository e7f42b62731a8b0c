"""Column functions for ISO 20022 identifiers and amounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 17442: 18 alphanumeric characters followed by two check digits.
LEI_FORMAT = r"\A[A-Z0-9]{18}[0-9]{2}\z"

TOTAL_TYPE = "decimal(38,5)"


def validate_lei(lei: Column) -> Column:
    """Validate a legal entity identifier. Return FORMAT or CHECK_DIGITS on failure, else null."""

    def mod97_step(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(F.split(lei, ""), F.lit(0), mod97_step)
    return F.when(~lei.rlike(LEI_FORMAT), "FORMAT").when(remainder != 1, "CHECK_DIGITS")


def apply_sign(amount: Column, sign: Column) -> Column:
    """Negate `amount` if `sign` is false. Amounts are reported unsigned with a separate flag."""
    return F.when(~sign, -amount).otherwise(amount)


def decimal_sum(amount: Column | str) -> Column:
    """Aggregate `amount` as a decimal sum, returning 0 if there are no non-null values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(amount.cast(TOTAL_TYPE)), F.lit(0).cast(TOTAL_TYPE))


def failed_checks(failures: Mapping[str, Column]) -> Column:
    """Return an array of the check names whose failure condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures.items()))
    )
