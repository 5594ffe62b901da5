"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Identifier fields in the order a line lists them as graph tags.
TAG_FIELDS = ("uid", "imei", "mac", "imsi", "androidId", "deviceId", "uuid")

# Identifiers that make an event attributable; deviceId is deliberately absent.
ANY_ID_FIELDS = ("uid", "imei", "uuid", "mac", "androidId", "imsi")

# Lookup order used when an event takes its guid from the mapping.
GUID_PRIORITY = ("imei", "imsi", "mac", "uid", "androidId", "uuid")

PHONE_FIELDS = ("imei", "mac", "imsi", "osName", "osVer", "androidId", "resolution",
                "deviceType", "deviceId", "uuid")
APP_FIELDS = ("appid", "appVer", "release_ch", "promotion_ch")
LOC_FIELDS = ("longitude", "latitude", "carrier", "netType", "cid_sn", "ip")

CORRUPT_COLUMN = "_corrupt_record"


def _strings(names):
    return T.StructType([T.StructField(n, S) for n in names])


# A raw log line read as JSON: every leaf is text so that nothing is lost to a type
# mismatch; the free-form ``event`` object is a string map.
LOG_LINE_JSON = T.StructType([
    T.StructField("eventid", S),
    T.StructField("event", T.MapType(S, S)),
    T.StructField("user", T.StructType([
        T.StructField("uid", S),
        T.StructField("sessionId", S),
        T.StructField("phone", _strings(PHONE_FIELDS)),
        T.StructField("app", _strings(APP_FIELDS)),
        T.StructField("loc", _strings(LOC_FIELDS)),
    ])),
    T.StructField("timestamp", S),
    T.StructField(CORRUPT_COLUMN, S),
])

# The part of a line that names its sender, for jobs that need no more.
IDENTIFIER_JSON = T.StructType([
    T.StructField("user", T.StructType([
        T.StructField("uid", S),
        T.StructField("phone", _strings(n for n in PHONE_FIELDS if n in TAG_FIELDS)),
    ])),
    T.StructField(CORRUPT_COLUMN, S),
])

RAW_LOG = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("channel", S),
    T.StructField("line", S),
])

# Flat columns of a parsed line, in output order.
FLAT_COLUMNS = (
    "eventid", "event", "uid", "imei", "mac", "imsi", "osName", "osVer", "androidId",
    "resolution", "deviceType", "deviceId", "uuid", "appid", "appVer", "release_ch",
    "promotion_ch", "longitude", "latitude", "carrier", "netType", "cid_sn", "ip",
    "sessionId", "timestamp",
)

AREA_COLUMNS = ("province", "city", "district")

# The processed event of the daily job: guid, the flat columns, then the area.
EVENT_COLUMNS = ("guid",) + FLAT_COLUMNS + AREA_COLUMNS

AREA_POINTS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("bd09_lng", T.DoubleType()),
    T.StructField("bd09_lat", T.DoubleType()),
    T.StructField("province", S),
    T.StructField("city", S),
    T.StructField("district", S),
])

GEO_DICTIONARY = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("geo", S),
    T.StructField("province", S),
    T.StructField("city", S),
    T.StructField("district", S),
])

ID_MAPPING = T.StructType([
    T.StructField("tag_id", T.LongType()),
    T.StructField("guid", T.LongType()),
])

MEMBER_DIMENSION = T.StructType([
    T.StructField("sk", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", S),
    T.StructField("user_cellphone", S),
    T.StructField("effective_from_date", T.DateType()),
    T.StructField("effective_to_date", T.DateType()),
    T.StructField("flag", T.IntegerType()),
])

# The text that stands for "no area" in enriched events.
UNKNOWN = "未知"
