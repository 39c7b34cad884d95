"""Default names and dates for the standard deployment, overridable through job parameters."""

from datetime import date

OBSERVATION_TOPIC = "covid"
REPORT_TABLE = "covid_new_rate"
REPORT_TOPIC = "covid_new_rate"
WATCHED_TABLE = "covid_data"
CHANGE_TOPIC_PREFIX = "covid"
WATCHED_TABLE_TOPIC = f"{CHANGE_TOPIC_PREFIX}.{WATCHED_TABLE}"
SCHEMA_HISTORY_TOPIC = "schema-changes.postgres"

# Start date of the rate report (inclusive).
REPORT_CUTOFF = date(2020, 3, 1)
