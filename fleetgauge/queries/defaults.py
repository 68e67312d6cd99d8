"""Default timestamps and dates used when querying an export."""

from datetime import date

from fleetgauge.functions.times import parse_time

# Export time, and the start of the export's problem history and server-side rollups.
EXPORTED_AT = parse_time("2025-04-03 06:00")
RECORDS_SINCE = parse_time("2025-03-01")
SERVER_ROLLUPS_SINCE = parse_time("2025-03-30")

# Most recent load in the export's bronze table.
LAST_LOAD = parse_time("2025-03-31 06:00")
LAST_LOAD_DAY = date(2025, 3, 31)

# Train/test split: models are trained on data before this time and evaluated on the rest.
HOLDOUT_START = parse_time("2025-03-24")
