"""Declared schemas of the raw inputs and of the messages carried inside them.

Jobs read with these schemas instead of inferring types, so a changed upstream
layout fails loudly and no read needs an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

SONG_CATALOG = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("num_songs", T.LongType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.LongType()),
    T.StructField("source_file", T.StringType()),
])

LISTEN_LOG = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

TRIPS_LEGACY = T.StructType([
    T.StructField("duration", T.DoubleType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("start_station_number", T.StringType()),
    T.StructField("start_station", T.StringType()),
    T.StructField("end_station_number", T.StringType()),
    T.StructField("end_station", T.StringType()),
    T.StructField("bike_number", T.StringType()),
    T.StructField("member_type", T.StringType()),
])

RIDES = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
])

COVID_DAILY = T.StructType([
    T.StructField("dataQualityGrade", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("death", T.LongType()),
    T.StructField("deathIncrease", T.LongType()),
    T.StructField("hospitalizedCurrently", T.LongType()),
    T.StructField("hospitalizedDischarged", T.LongType()),
    T.StructField("hospitalizedIncrease", T.LongType()),
    T.StructField("positive", T.LongType()),
    T.StructField("positiveIncrease", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("state", T.StringType()),
])

WEATHER_FLAGS = ["WT01", "WT02", "WT03", "WT04", "WT05", "WT06", "WT08", "WT11"]

WEATHER_DAILY = T.StructType(
    [
        T.StructField("STATION", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("DATE", T.DateType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in
       ["AWND", "TAVG", "TMAX", "TMIN", "TOBS", "WDF2", "WDF5", "WDMV", "WSF2", "WSF5"]]
    + [T.StructField(c, T.StringType()) for c in WEATHER_FLAGS]
)

TRIP_MONTHS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("bikeid", T.LongType()),
    T.StructField("tripduration", T.StringType()),
    T.StructField("from_station_id", T.LongType()),
    T.StructField("from_station_name", T.StringType()),
    T.StructField("to_station_id", T.LongType()),
    T.StructField("to_station_name", T.StringType()),
    T.StructField("usertype", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthyear", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

DOCKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("dpcapacity", T.IntegerType()),
    T.StructField("online_date", T.TimestampNTZType()),
])

# Topic messages as a broker delivers them: string key, JSON text value.
TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Transit messages carry the event time (epoch ms) as a numeric key.
TRANSIT_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.LongType()),
    T.StructField("value", T.StringType()),
])

STOPS = T.StructType([
    T.StructField("stop_id", T.LongType()),
    T.StructField("direction_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_descriptive_name", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("red", T.BooleanType()),
    T.StructField("blue", T.BooleanType()),
    T.StructField("green", T.BooleanType()),
])

# Message payloads.
CHANGE_ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("existType", T.StringType()),
    T.StructField("Ch", T.BooleanType()),
    T.StructField("Incr", T.BooleanType()),
    T.StructField("zSetEntries", T.ArrayType(T.StructType([
        T.StructField("element", T.StringType()),
        T.StructField("Score", T.FloatType()),
    ]))),
])

CUSTOMER = T.StructType([
    T.StructField("customerName", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birthDay", T.DateType()),
])

RISK_SCORE = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("score", T.FloatType()),
    T.StructField("riskDate", T.DateType()),
])

ARRIVAL = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("train_id", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("train_status", T.StringType()),
    T.StructField("prev_station_id", T.LongType()),
    T.StructField("prev_direction", T.StringType()),
])

TURNSTILE = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

WEATHER_READING = T.StructType([
    T.StructField("temperature", T.FloatType()),
    T.StructField("status", T.StringType()),
])

RAW_TABLES = {
    "song_catalog": SONG_CATALOG,
    "listen_log": LISTEN_LOG,
    "trips_legacy": TRIPS_LEGACY,
    "rides": RIDES,
    "covid_daily": COVID_DAILY,
    "weather_daily": WEATHER_DAILY,
    "trip_months": TRIP_MONTHS,
    "docks": DOCKS,
    "profile_feed": TOPIC_MESSAGES,
    "score_feed": TOPIC_MESSAGES,
    "stops": STOPS,
    "transit_topics": TRANSIT_MESSAGES,
}
