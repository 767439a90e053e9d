"""Declared schemas of every input table and of the landed series documents."""

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NOMINATIONS = _struct(
    ("gas_day", T.DateType()),
    ("location_role_id", L),
    ("scheduled", L),
    ("no_notice", L),
    ("posted_at", T.TimestampType()),
)
LOCATION_ROLES = _struct(("location_role_id", L), ("location_id", L), ("role_id", L))
ROLES = _struct(("role_id", L), ("role_name", S), ("sign", T.IntegerType()))
LOCATIONS = _struct(
    ("location_id", L),
    ("pipeline_id", L),
    ("name", S),
    ("facility_id", L),
    ("county", S),
    ("state", S),
)
LOCATION_PLANTS = _struct(("location_id", L), ("plant_id", L))
PLANTS = _struct(("plant_id", L), ("plant_code", L), ("name", S))
PIPELINE_ATTRIBUTES = _struct(("pipeline_id", L), ("value", S))
PLANT_SERIES_DOCS = _struct(("plant_code", L), ("fetched_at", T.TimestampType()), ("body", S))
ATTRIBUTION_LOG = _struct(("log_name", S), ("line_no", L), ("line", S))

TABLES = {
    "nominations": NOMINATIONS,
    "location_roles": LOCATION_ROLES,
    "roles": ROLES,
    "locations": LOCATIONS,
    "location_plants": LOCATION_PLANTS,
    "plants": PLANTS,
    "pipeline_attributes": PIPELINE_ATTRIBUTES,
    "plant_series_docs": PLANT_SERIES_DOCS,
    "attribution_log": ATTRIBUTION_LOG,
}

# One landed burn document: an object whose 'series' array holds series like this. Every field may hold any JSON value,
# so one odd value doesn't make the others unreadable.
SERIES_DOC = "struct<series:variant>"
SERIES = "struct<lat:variant,lon:variant,start:variant,end:variant,data:variant>"

# Master table: monthly signed volume per location and plant.
MASTER = _struct(("month", T.DateType()), ("location_id", L), ("plant_code", L), ("nominated", L))

# Reported monthly burn per plant.
REPORTED = _struct(("plant_code", L), ("month", T.DateType()), ("reported", T.DoubleType()))
