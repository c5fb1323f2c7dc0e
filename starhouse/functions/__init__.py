"""Column functions: each takes and returns a ``Column`` and stays inside whole-stage codegen."""

from starhouse.functions.codes import (
    is_missing,
    nan_to_null,
    whole_number_text,
)
from starhouse.functions.dates import (
    date_key,
    iso_week_date,
    iso_week_year,
    sas_date,
    strict_date,
)

__all__ = [
    "date_key",
    "is_missing",
    "iso_week_date",
    "iso_week_year",
    "nan_to_null",
    "sas_date",
    "strict_date",
    "whole_number_text",
]
