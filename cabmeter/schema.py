"""Declared schemas of the record tables and of the typed trip.

Tables are always read with these schemas, never inferred, so a change upstream
fails loudly at the scan instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One row per record delivered from the trip topic.
TRIP_RECORDS = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
])

# Raw trip files, one row per text line.
TRIP_FILE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Records of the four result topics, with the consumer's poll clock.
RESULT_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("consumed_ms", T.LongType()),
])

# Zone lookup: id, borough, zone name, service class.
ZONES = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

TABLE_SCHEMAS = {
    "trip_records": TRIP_RECORDS,
    "trip_file_lines": TRIP_FILE_LINES,
    "result_records": RESULT_RECORDS,
    "zones": ZONES,
}

# Money is exact: cents in a decimal, so summation order cannot change a total.
AMOUNT = T.DecimalType(12, 2)
AMOUNT_SUM = T.DecimalType(22, 2)
