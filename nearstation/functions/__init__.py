"""Column expressions shared by the operators: parsing, units, dates, geometry."""

from nearstation.functions.dates import strict_date, utc_date
from nearstation.functions.fixed_width import fixed_width_fields
from nearstation.functions.geo import haversine_miles
from nearstation.functions.labels import coordinate_label
from nearstation.functions.temperature import clear_sentinel, midpoint, tenths_c_to_f

__all__ = [
    "clear_sentinel",
    "coordinate_label",
    "fixed_width_fields",
    "haversine_miles",
    "midpoint",
    "strict_date",
    "tenths_c_to_f",
    "utc_date",
]
