"""Default parameter values for the named queries."""

SALES_START = "2020-05-09"
SALES_END = "2020-05-10"
VISIT_DAY = "2020-05-10"
USER = "U1042"
LAST_REFRESH = "2020-05-11 00:00:00"
RETENTION_CUTOFF = "2020-04-18 00:00:00"

# Models and backtests train on visits before this date and are evaluated on the rest.
TRAINING_CUTOFF = "2020-05-04"
