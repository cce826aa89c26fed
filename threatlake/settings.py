"""Default job parameters.

Reports and forecasts never read the wall clock: each job takes an explicit
``as_of`` so a rerun on the same tables gives the same answer. The defaults
below are the clock of the bundled snapshot layout: the stored tables were
cut at midnight on 2026-10-21, dashboards are evaluated at that cut, and
forecasts are made half an hour before it. Pass other values for other
snapshots.
"""

REPORT_AS_OF = "2026-10-21 00:00:00"
FORECAST_AS_OF = "2026-10-20 23:30:00"
FORECAST_CREATED_AT = "2026-10-21 00:00:00"
LOOKUPS_AS_OF = "2026-10-28 00:00:00"
REFRESH_AS_OF = "2026-10-31 00:00:00"
REPORT_RANGE = ("2026-10-14 00:00:00", "2026-10-21 00:00:00")

ACTIVE_WINDOW_MINUTES = 60
SUCCESS_WINDOW_MINUTES = 5
FORECAST_HOURS = 24
SEQUENCE_LENGTH = 24
MIN_SEQUENCE_POINTS = 72
KMEANS_STARTS = 10
KMEANS_SEED = 42
KMEANS_K = 4
ATTACKER_PAGE = 50
PREDICTION_PAGE = 24
