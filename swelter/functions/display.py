"""Display formatting for the report page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swelter.functions.columns import ColumnOrName, finite_or_null


def format_celsius(value: ColumnOrName) -> Column:
    """Format a temperature with at least one decimal place, such as ``28.0°C``. Null if not finite."""
    return F.concat(finite_or_null(value).cast("string"), F.lit("°C"))


def format_percent(value: ColumnOrName) -> Column:
    """Format humidity as a percentage truncated toward zero, so 35.9 becomes ``35%``. Null if not finite."""
    finite_value = finite_or_null(value)
    digits = F.coalesce(
        finite_value.try_cast("bigint").cast("string"), finite_value.cast("string")
    )
    return F.concat(digits, F.lit("%"))


def format_bucket_label(
    fields: tuple[str, ...], separator: str = "-", padded: bool = False
) -> Column:
    """Join date/time fields into a chart label: ``9:5`` and ``2024-2``, or ``09:05`` and ``2024-02`` if padded."""
    parts = [
        F.format_string("%02d", field) if padded else F.col(field).cast("string")
        for field in fields
    ]
    return F.concat_ws(separator, *parts)
