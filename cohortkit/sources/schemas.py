"""Declared schemas of the four delivered tables.

Reading with a declared schema skips inference (an extra pass over the data),
pins types across deliveries and makes a bad file fail loudly.
"""

from pyspark.sql import types as T

INTERVIEW_SCHEMA = T.StructType(
    [
        T.StructField("interview_id", T.LongType(), False),
        T.StructField("SRVY_YR", T.IntegerType(), True),
        T.StructField("SEX", T.IntegerType(), True),
        T.StructField("MRACBPI2", T.IntegerType(), True),
        T.StructField("HISPAN_I", T.IntegerType(), True),
        T.StructField("AGE_P", T.IntegerType(), True),
        T.StructField("DIBEV1", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), False),
        T.StructField("_STATE", T.DoubleType(), True),
        T.StructField("SEX", T.DoubleType(), True),
        T.StructField("_AGEG5YR", T.DoubleType(), True),
        T.StructField("_IMPRACE", T.DoubleType(), True),
        T.StructField("_LLCPWT", T.DoubleType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

PARTICIPANT_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType(), False),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("system", T.StringType(), True),
        T.StructField("hours_in_study", T.IntegerType(), True),
        T.StructField("perceived_average_screen_time", T.DoubleType(), True),
        T.StructField("actual_average_screen_time", T.DoubleType(), True),
    ]
)

#: The ten per-reading sensor features, in table order.
READING_FEATURES = [
    "acc_magnitude_mean",
    "acc_magnitude_std",
    "gyro_magnitude_mean",
    "audio_mfcc0_mean",
    "latitude",
    "longitude",
    "battery_level",
    "screen_brightness",
    "is_active",
    "is_plugged_ac",
]

READING_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType(), False),
        T.StructField("eventid", T.LongType(), False),
    ]
    + [T.StructField(name, T.DoubleType(), True) for name in READING_FEATURES]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)
