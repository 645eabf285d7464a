"""Default dates for the named queries. Jobs take a time argument and never use the system clock."""

from datetime import datetime

# A pre-migration load time, also used as the cutoff for model evaluation.
YEAR_START = datetime(2025, 1, 1)

# The final load of historical data migrated from the legacy system.
MIGRATION_TIME = datetime(2025, 7, 1)

# The first post-migration runs of the customer merge, the refresh and the erasure jobs.
FIRST_MERGE = datetime(2025, 7, 2)
FIRST_REFRESH = datetime(2025, 7, 4)
ERASURE_RUN = datetime(2025, 7, 6)

# Two runs of the raw data retention job.
RETENTION_RUNS = (datetime(2025, 7, 3, 12), datetime(2025, 7, 27, 12))

# The time of the backup that the warehouse was last restored from.
RESTORE_POINT = datetime(2025, 6, 1)

# The date of the point-in-time catalogue snapshot, and the start of the demand forecast quarter.
PAST_CATALOG = datetime(2024, 6, 2)
FORECAST_QUARTER = datetime(2025, 4, 1)
