"""Column groups that define each table's grain, and decimal types for measures."""

from pyspark.sql.types import DecimalType

# Types for reported values and their sums.
VALUE_TYPE = DecimalType(18, 4)
TOTAL_TYPE = DecimalType(28, 4)

# Feeds are in long format, with one row per submitted value, and may contain duplicates.
FEED_COLUMNS = ("org_type", "org_code", "measure", "measure_value", "snapshot_date")

# A cell identifies a single value. A report groups all cells for one organisation and date.
CELL_KEY = ("org_type", "org_code", "measure", "snapshot_date")
REPORT_KEY = ("org_type", "org_code", "snapshot_date")

# The two measures used to compute a rate.
MEASURE_COLUMNS = ("denominator", "numerator")

# A unit (leaf) with its board (mid) and its region (top).
UNIT_COLUMNS = (
    "leaf_code",
    "leaf_name",
    "mid_code",
    "mid_name",
    "top_code",
    "top_name",
)

# A series has at most one point per date, so its length is bounded by the date range regardless
# of feed size. Dashboard series exist at four levels; unit series are keyed by code alone.
SERIES_KEY = ("level", "org_name", "org_code", "mid_name", "top_name")
UNIT_KEY = ("current_code",)

# Keys reordered for joins and windows. Spark sorts faster with a high-cardinality column first.
CELL_SORT_KEY = ("org_code", "snapshot_date", "measure", "org_type")
SERIES_SORT_KEY = ("org_code", "level", "org_name", "mid_name", "top_name")
