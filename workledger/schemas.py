"""Declared schemas of the input tables and of the shared intermediate forms.

Nothing is inferred at load time: every table is read with the schema below,
so a changed file layout fails loudly instead of drifting silently.
"""

from pyspark.sql import types as T

WORK = T.DecimalType(22, 0)
"""Work units: node counts times a multiplier exceed the range of a long."""

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

LOG_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("log_date", T.DateType()),
    T.StructField("log_hour", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("codec", T.StringType()),
    T.StructField("bytes", T.LongType()),
])

PARTICIPANTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("listmode", T.IntegerType()),
    T.StructField("retire_to", T.LongType()),
    T.StructField("retire_date", T.DateType()),
    T.StructField("created", T.DateType()),
])

TEAMS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("listmode", T.IntegerType()),
])

TEAM_JOINS = T.StructType([
    T.StructField("participant_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
])

PROJECTS = T.StructType([
    T.StructField("project_id", T.IntegerType()),
    T.StructField("project_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("work_unit_import_multiplier", WORK),
])

CPU_TYPES = T.StructType([
    T.StructField("cpu", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

OS_TYPES = T.StructType([
    T.StructField("os", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

DOMAIN_RULES = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("team_id", T.LongType()),
])

STUB_CATALOG = T.StructType([
    T.StructField("stub_id", T.LongType()),
    T.StructField("stub_marks", T.StringType()),
    T.StructField("project_id", T.IntegerType()),
])

TABLES = {
    "log_lines": LOG_LINES,
    "log_files": LOG_FILES,
    "participants": PARTICIPANTS,
    "teams": TEAMS,
    "team_joins": TEAM_JOINS,
    "projects": PROJECTS,
    "cpu_types": CPU_TYPES,
    "os_types": OS_TYPES,
    "domain_rules": DOMAIN_RULES,
    "stub_catalog": STUB_CATALOG,
}

# The seven-column import form that normalized log lines are reduced to.
IMPORT = T.StructType([
    T.StructField("time_stamp", T.DateType()),
    T.StructField("email", T.StringType()),
    T.StructField("project_id", T.IntegerType()),
    T.StructField("work_units", WORK),
    T.StructField("os", T.IntegerType()),
    T.StructField("cpu", T.IntegerType()),
    T.StructField("ver", T.IntegerType()),
])
