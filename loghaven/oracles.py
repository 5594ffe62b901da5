"""Reference SQL (DuckDB dialect) stating what some catalog jobs return.

Each constant is a self-contained query over the input tables registered as views
under their own names; ``ORACLE_SQL`` maps job names to them. The tests run the SQL in
DuckDB and compare it with the Spark job. Identifier texts are assumed to lie in the
Basic Multilingual Plane, where a fold over code points equals the Java string hash.
"""

# Characters Java's Character.isWhitespace accepts, as an RE2 class body.
_WS = r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"


def _not_blank(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, '[^{_WS}]'), false)"


def _java_hash(expr: str) -> str:
    folded = (f"list_reduce(list_transform(string_split({expr}, ''), lambda c: unicode(c)::BIGINT), "
              f"lambda h, c: (h * 31 + c) % 4294967296, 0::BIGINT)")
    return (f"(CASE WHEN {expr} = '' THEN 0::BIGINT WHEN {folded} >= 2147483648 "
            f"THEN {folded} - 4294967296 ELSE {folded} END)")


def _geohash(lat: str, lng: str, precision: int) -> str:
    """Geohash with exact cell borders, as in the Spark expression."""
    total = 5 * precision
    lng_bits, lat_bits = (total + 1) // 2, total // 2

    def index(v, low, span, bits):
        cells = 1 << bits
        width = span / cells
        guess = f"least(greatest(floor(({v} - ({low})) * {cells / span})::BIGINT, 0), {cells - 1})"
        return (f"({guess} - CASE WHEN {v} < {low} + {guess} * {width} THEN 1 ELSE 0 END"
                f" + CASE WHEN {guess} < {cells - 1} AND {v} >= {low} + ({guess} + 1) * {width}"
                f" THEN 1 ELSE 0 END)")

    x = index(lng, -180.0, 360.0, lng_bits)
    y = index(lat, -90.0, 180.0, lat_bits)
    chars = []
    for i in range(precision):
        terms = []
        for j in range(5 * i, 5 * i + 5):
            src, bit = (x, lng_bits - 1 - j // 2) if j % 2 == 0 else (y, lat_bits - 1 - j // 2)
            terms.append(f"(((({src}) >> {bit}) & 1) << {4 - (j - 5 * i)})")
        chars.append(f"substr('0123456789bcdefghjkmnpqrstuvwxyz', ({' + '.join(terms)})::INTEGER + 1, 1)")
    valid = (f"{lat} IS NOT NULL AND {lng} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lng}) "
             f"AND {lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180")
    return f"(CASE WHEN {valid} THEN {' || '.join(chars)} END)"


_LEAVES = {
    "uid": "$.user.uid", "imei": "$.user.phone.imei", "mac": "$.user.phone.mac",
    "imsi": "$.user.phone.imsi", "androidId": "$.user.phone.androidId",
    "deviceId": "$.user.phone.deviceId", "uuid": "$.user.phone.uuid",
    "eventid": "$.eventid", "sessionId": "$.user.sessionId",
}

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _coordinate_ok(t: str, v: str) -> str:
    return (f"coalesce({t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') OR ({t} = 'VARCHAR' AND "
            f"(regexp_full_match({v}, '{_DECIMAL}') OR {v} = 'NaN')), false)")


# Every raw line with its parsed leaves and reject reason.
CLASSIFIED_LINES = f"""
WITH p AS (
  SELECT dt, channel, line,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS is_obj
  FROM log_lines
), q AS (
  SELECT dt, channel, line, is_obj, CASE WHEN is_obj THEN line END AS j FROM p
), f AS (
  SELECT dt, channel, line, is_obj,
         json_type(j, '$.event') AS t_event, json_type(j, '$.user') AS t_user,
         json_type(j, '$.user.phone') AS t_phone, json_type(j, '$.user.app') AS t_app,
         json_type(j, '$.user.loc') AS t_loc,
         json_type(j, '$.timestamp') AS t_ts, json_extract_string(j, '$.timestamp') AS ts,
         json_type(j, '$.user.loc.longitude') AS t_lng,
         json_extract_string(j, '$.user.loc.longitude') AS lng,
         json_type(j, '$.user.loc.latitude') AS t_lat,
         json_extract_string(j, '$.user.loc.latitude') AS lat,
         {", ".join(f"json_extract_string(j, '{path}') AS \"{name}\"" for name, path in _LEAVES.items())}
  FROM q
), c AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'malformed_json'
      WHEN coalesce(t_event, '') <> 'OBJECT' OR coalesce(t_user, '') <> 'OBJECT'
        OR coalesce(t_phone, '') <> 'OBJECT' OR coalesce(t_app, '') <> 'OBJECT'
        OR coalesce(t_loc, '') <> 'OBJECT' THEN 'missing_section'
      WHEN NOT coalesce(t_ts IN ('UBIGINT', 'BIGINT')
                OR (t_ts = 'VARCHAR' AND regexp_full_match(ts, '[+-]?[0-9]+')), false) THEN 'bad_timestamp'
      WHEN NOT {_not_blank("replace(concat(coalesce(uid, ''), coalesce(imei, ''), coalesce(uuid, ''), coalesce(mac, ''), coalesce(\"androidId\", ''), coalesce(imsi, '')), 'null', '')")}
        THEN 'no_identifier'
      WHEN NOT {_not_blank("eventid")} OR NOT {_not_blank('"sessionId"')} THEN 'missing_key_field'
      WHEN NOT ({_coordinate_ok("t_lng", "lng")} AND {_coordinate_ok("t_lat", "lat")}) THEN 'bad_coordinates'
    END AS reject_reason
  FROM f
)
"""

CLASSIFY_REJECTS = CLASSIFIED_LINES + "SELECT dt, channel, line, reject_reason FROM c"

REJECT_COUNTS_BY_DAY_CHANNEL_REASON = CLASSIFIED_LINES + """
SELECT dt, channel, coalesce(reject_reason, 'valid') AS reason, count(*) AS lines
FROM c GROUP BY ALL
"""

LINES_PASSING_STRUCTURE_CHECKS = CLASSIFIED_LINES + """
SELECT dt, channel, line FROM c
WHERE reject_reason IS NULL
   OR reject_reason NOT IN ('malformed_json', 'missing_section', 'bad_timestamp', 'bad_coordinates')
"""

REJECTED_LINES_WITH_REASON = CLASSIFIED_LINES + """
SELECT dt, channel, line, reject_reason FROM c WHERE reject_reason IS NOT NULL
"""

LINES_DELIVERED_MORE_THAN_ONCE = """
SELECT dt, channel, line, count(*) AS copies FROM log_lines GROUP BY ALL HAVING count(*) > 1
"""

ALL_LOG_LINES = "SELECT dt, channel, line FROM log_lines"

ALL_AREA_POINTS = """
SELECT area_id, bd09_lng, bd09_lat, province, city, district FROM area_points
"""

GEO_DICTIONARY_ROWS = f"""
SELECT area_id, {_geohash("bd09_lat", "bd09_lng", 5)} AS geo, province, city, district
FROM area_points
"""

ONE_ROW_PER_GEO_CELL = f"""
WITH d AS ({GEO_DICTIONARY_ROWS}),
n AS (SELECT geo, coalesce(province, '未知') AS province, coalesce(city, '未知') AS city,
             coalesce(district, '未知') AS district FROM d WHERE geo IS NOT NULL)
SELECT geo, min([province, city, district])[1] AS province, min([province, city, district])[2] AS city,
       min([province, city, district])[3] AS district, count(*) AS areas
FROM n GROUP BY geo
"""

CELLS_WITH_SEVERAL_AREAS = f"""
WITH d AS ({GEO_DICTIONARY_ROWS}),
n AS (SELECT geo, coalesce(province, '未知') AS province, coalesce(city, '未知') AS city,
             coalesce(district, '未知') AS district FROM d WHERE geo IS NOT NULL)
SELECT geo, count(DISTINCT [province, city, district]) AS areas, count(*) AS points
FROM n GROUP BY geo HAVING count(DISTINCT [province, city, district]) > 1
"""

VALID_APP_EVENTS_PER_PROVINCE = CLASSIFIED_LINES + f"""
, cells AS ({ONE_ROW_PER_GEO_CELL}),
e AS (
  SELECT {_geohash("try_cast(lat AS DOUBLE)", "try_cast(lng AS DOUBLE)", 5)} AS geo
  FROM c WHERE reject_reason IS NULL AND channel = 'app'
)
SELECT coalesce(cells.province, '未知') AS province, count(*) AS events
FROM e LEFT JOIN cells USING (geo) GROUP BY 1
"""

ONE_VERTEX_PER_TAG_ID = CLASSIFIED_LINES + f"""
, t AS (
  SELECT unnest([x FOR x IN [uid, imei, mac, imsi, "androidId", "deviceId", uuid]
                 IF {_not_blank("x")} AND x <> 'null']) AS tag
  FROM c WHERE is_obj
)
SELECT {_java_hash("tag")} AS id, min(tag) AS tag FROM t GROUP BY 1
"""

_LINE_IDS = CLASSIFIED_LINES + f"""
, t AS (
  SELECT dt, row_number() OVER () AS line_no,
         [x FOR x IN [uid, imei, mac, imsi, "androidId", "deviceId", uuid]
          IF {_not_blank("x")} AND x <> 'null'] AS tags
  FROM c WHERE is_obj
), ids AS (
  SELECT dt, line_no, {_java_hash("tag")} AS id FROM (SELECT dt, line_no, unnest(tags) AS tag FROM t)
  GROUP BY ALL
), pairs AS (
  SELECT a.dt, a.id AS src, b.id AS dst FROM ids a JOIN ids b
    ON a.line_no = b.line_no AND a.id < b.id
)
"""

PAIRS_PER_LINE = _LINE_IDS + "SELECT src, dst FROM pairs"

PAIR_SUPPORT_PER_DAY = _LINE_IDS + "SELECT dt, src, dst, count(*) AS support FROM pairs GROUP BY ALL"

FREQUENT_PAIRS_PER_DAY = _LINE_IDS + """
SELECT dt, src, dst, count(*) AS support FROM pairs GROUP BY ALL HAVING count(*) >= 3
"""

# Epoch seconds of a valid line's timestamp: web sends seconds, app and wechat milliseconds.
_SECONDS = "(CASE WHEN channel = 'web' THEN CAST(ts AS BIGINT) ELSE CAST(floor(CAST(ts AS BIGINT) / 1000) AS BIGINT) END)"


def _local_day(seconds: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({seconds} + 28800) / 86400) AS INTEGER))"


VALID_EVENTS_WITH_EPOCH_SECONDS = CLASSIFIED_LINES + f"""
, v AS (SELECT *, {_SECONDS} AS ts_sec FROM c WHERE reject_reason IS NULL)
SELECT dt, channel, eventid, "sessionId", CAST(ts AS BIGINT) AS timestamp, ts_sec,
       {_local_day("ts_sec")} AS event_day
FROM v
"""

LATE_LINES_PER_DAY_CHANNEL = CLASSIFIED_LINES + f"""
, v AS (SELECT dt, channel, {_SECONDS} AS ts_sec FROM c WHERE reject_reason IS NULL)
SELECT dt, channel, CAST(dt - {_local_day("ts_sec")} AS INTEGER) AS days_late, count(*) AS lines
FROM v GROUP BY ALL
"""

_EVENTS_WITH_AREA = CLASSIFIED_LINES + f"""
, cells AS ({ONE_ROW_PER_GEO_CELL}),
e AS (
  SELECT dt, channel, eventid, "sessionId", CAST(ts AS BIGINT) AS timestamp,
         try_cast(lng AS DOUBLE) AS longitude, try_cast(lat AS DOUBLE) AS latitude,
         {_geohash("try_cast(lat AS DOUBLE)", "try_cast(lng AS DOUBLE)", 5)} AS geo
  FROM c WHERE reject_reason IS NULL
), a AS (
  SELECT e.*, coalesce(cells.province, '未知') AS province, coalesce(cells.city, '未知') AS city,
         coalesce(cells.district, '未知') AS district
  FROM e LEFT JOIN cells USING (geo)
)
"""

VALID_EVENTS_WITH_AREA = _EVENTS_WITH_AREA + """
SELECT dt, channel, eventid, "sessionId", timestamp, longitude, latitude, geo, province, city, district
FROM a
"""

UNKNOWN_AREA_SHARE = _EVENTS_WITH_AREA + """
SELECT dt, channel, count(*) AS events, count(*) FILTER (WHERE province = '未知') AS unknown,
       count(*) FILTER (WHERE province = '未知') / count(*) AS rate
FROM a GROUP BY ALL
"""

# The page key of each channel (app pgid, web pageid, wechat page); a pageid key already
# present wins over the channel's own key.
PAGE_VIEWS_PER_DAY_AND_PAGE = CLASSIFIED_LINES + """
, pv AS (
  SELECT dt, channel, eventid, "sessionId",
         CASE WHEN json_exists(line, '$.event.pageid') THEN json_extract_string(line, '$.event.pageid')
              WHEN channel = 'app' THEN json_extract_string(line, '$.event.pgid')
              WHEN channel = 'wechat' THEN json_extract_string(line, '$.event.page') END AS pageid
  FROM c WHERE reject_reason IS NULL
)
SELECT dt, pageid, count(*) AS views, count(DISTINCT channel) AS channels,
       count(DISTINCT "sessionId") AS sessions
FROM pv WHERE eventid = 'pageView' AND pageid IS NOT NULL GROUP BY ALL
"""

TAGS_PER_LINE = CLASSIFIED_LINES + f"""
, t AS (
  SELECT dt, channel, line,
         [x FOR x IN [uid, imei, mac, imsi, "androidId", "deviceId", uuid]
          IF {_not_blank("x")} AND x <> 'null'] AS kept
  FROM c WHERE is_obj
)
SELECT dt, channel, line, list_filter(kept, lambda x, i: list_position(kept, x) = i) AS tags FROM t
"""

PLACES_SHARING_A_CELL = f"""
WITH p AS (
  SELECT area_id, {_geohash("bd09_lat", "bd09_lng", 5)} AS geo FROM area_points
), q AS (
  SELECT place_id, {_geohash("lat", "lng", 5)} AS geo FROM poi_places
)
SELECT area_id, place_id, geo FROM p JOIN q USING (geo) WHERE geo IS NOT NULL
"""

_FLAT_TEXT = {
    "osName": "$.user.phone.osName", "osVer": "$.user.phone.osVer",
    "resolution": "$.user.phone.resolution", "deviceType": "$.user.phone.deviceType",
    "appid": "$.user.app.appid", "appVer": "$.user.app.appVer",
    "release_ch": "$.user.app.release_ch", "promotion_ch": "$.user.app.promotion_ch",
    "carrier": "$.user.loc.carrier", "netType": "$.user.loc.netType",
    "cid_sn": "$.user.loc.cid_sn", "ip": "$.user.loc.ip",
}

# Lines that are objects with every section, flattened: leaves as text, coordinates as
# numbers when they are numeric text, the timestamp as an integer when it is one.
_FLAT_EVENTS = CLASSIFIED_LINES + f"""
, fl AS (
  SELECT c.dt, c.channel, c.eventid, c.uid, c.imei, c.mac, c.imsi, c."androidId", c."deviceId",
         c.uuid, c."sessionId", c.reject_reason,
         {", ".join(f"json_extract_string(c.line, '{path}') AS \"{name}\"" for name, path in _FLAT_TEXT.items())},
         CASE WHEN {_coordinate_ok("t_lng", "lng")} THEN try_cast(lng AS DOUBLE) END AS longitude,
         CASE WHEN {_coordinate_ok("t_lat", "lat")} THEN try_cast(lat AS DOUBLE) END AS latitude,
         CASE WHEN coalesce(t_ts IN ('UBIGINT', 'BIGINT')
                   OR (t_ts = 'VARCHAR' AND regexp_full_match(ts, '[+-]?[0-9]+')), false)
              THEN try_cast(ts AS BIGINT) END AS timestamp
  FROM c
  WHERE is_obj AND t_event = 'OBJECT' AND t_user = 'OBJECT' AND t_phone = 'OBJECT'
    AND t_app = 'OBJECT' AND t_loc = 'OBJECT'
)
"""

FLATTENED_EVENT_LEAVES = _FLAT_EVENTS + f"""
SELECT dt, channel, eventid, uid, imei, mac, imsi, "osName", "osVer", "androidId", resolution,
       "deviceType", "deviceId", uuid, appid, "appVer", release_ch, promotion_ch, longitude,
       latitude, carrier, "netType", cid_sn, ip, "sessionId", timestamp
FROM fl
"""

EVENTS_WITH_AN_IDENTIFIER = _FLAT_EVENTS + f"""
SELECT dt, channel, eventid, uid, imei, mac, imsi, "androidId", "deviceId", uuid, "sessionId", timestamp
FROM fl
WHERE {_not_blank("replace(concat(coalesce(uid, ''), coalesce(imei, ''), coalesce(uuid, ''), coalesce(mac, ''), coalesce(\"androidId\", ''), coalesce(imsi, '')), 'null', '')")}
"""

EVENTS_WITH_KEY_FIELDS = _FLAT_EVENTS + f"""
SELECT dt, channel, eventid, uid, "deviceId", "sessionId", timestamp
FROM fl WHERE {_not_blank("eventid")} AND {_not_blank('"sessionId"')}
"""

# Components of the first day's graph: tags of every object line of that day, linked when
# a pair occurs in at least 3 lines; every tag id reaches its component's smallest id.
_FIRST_DAY_MAPPING = _LINE_IDS + """
, first_day AS (SELECT min(dt) AS d FROM log_lines),
vertices AS (SELECT DISTINCT id FROM ids WHERE dt = (SELECT d FROM first_day)),
links AS (
  SELECT src, dst FROM pairs WHERE dt = (SELECT d FROM first_day)
  GROUP BY ALL HAVING count(*) >= 3
), both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach(id, r) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT reach.id, both_ways.dst FROM reach JOIN both_ways ON reach.r = both_ways.src
), mapping AS (SELECT id AS tag_id, min(r) AS guid FROM reach GROUP BY id)
"""
_CONTACT_FIELDS = """
WITH r AS (
  SELECT line, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM contact_lines
)
"""

CONTACT_RECORD_FIELDS = _CONTACT_FIELDS + "SELECT line, fields FROM r"

def _recursive(sql: str) -> str:
    return sql.replace("WITH ", "WITH RECURSIVE ", 1)


FIRST_DAY_TAG_GUIDS = _recursive(_FIRST_DAY_MAPPING + "SELECT tag_id, guid FROM mapping")

FIRST_DAY_COMPONENTS = _recursive(_FIRST_DAY_MAPPING + "SELECT tag_id AS id, guid AS component FROM mapping")

_GUID_PRIORITY = ("imei", "imsi", "mac", "uid", "androidId", "uuid")

# Valid app lines of the first day with the guid of their first usable identifier that
# the first day's mapping holds, in the priority imei, imsi, mac, uid, androidId, uuid.
_FIRST_DAY_APP_EVENTS = _FIRST_DAY_MAPPING + f"""
, app AS (
  SELECT c.*, row_number() OVER () AS event_no FROM c
  WHERE reject_reason IS NULL AND channel = 'app' AND dt = (SELECT d FROM first_day)
), tried AS (
  SELECT event_no, k.pos, k.v FROM app,
    (SELECT unnest([{", ".join(f'app."{f}"' for f in _GUID_PRIORITY)}]) AS v,
            unnest(range(1, {len(_GUID_PRIORITY) + 1})) AS pos) AS k
  WHERE {_not_blank("k.v")} AND k.v <> 'null'
), hit AS (
  SELECT event_no, arg_min(m.guid, tried.pos) AS guid
  FROM tried JOIN mapping m ON m.tag_id = {_java_hash("tried.v")} GROUP BY event_no
), e AS (SELECT app.*, hit.guid FROM app LEFT JOIN hit USING (event_no))
"""

FIRST_DAY_APP_EVENTS_WITH_GUID = _recursive(_FIRST_DAY_APP_EVENTS + """
SELECT dt, eventid, uid, imei, mac, imsi, "androidId", uuid, "sessionId",
       CAST(ts AS BIGINT) AS timestamp, guid
FROM e
""")

# The flagship day: those events that found a guid, flattened, with their area.
FIRST_DAY_PROCESSED_APP_EVENTS = _recursive(_FIRST_DAY_APP_EVENTS + f"""
, cells AS ({ONE_ROW_PER_GEO_CELL}),
g AS (
  SELECT e.*, {_geohash("try_cast(lat AS DOUBLE)", "try_cast(lng AS DOUBLE)", 5)} AS geo
  FROM e WHERE guid IS NOT NULL
)
SELECT g.guid, g.eventid, g.uid, g.imei, g.mac, g.imsi,
       {", ".join(f"json_extract_string(g.line, '{path}') AS \"{name}\"" for name, path in _FLAT_TEXT.items())},
       g."androidId", g."deviceId", g.uuid, try_cast(g.lng AS DOUBLE) AS longitude,
       try_cast(g.lat AS DOUBLE) AS latitude, g."sessionId", CAST(g.ts AS BIGINT) AS timestamp,
       coalesce(cells.province, '未知') AS province, coalesce(cells.city, '未知') AS city,
       coalesce(cells.district, '未知') AS district
FROM g LEFT JOIN cells USING (geo)
""")

FIRST_DAY_MEMBER_LISTS = _recursive(_FIRST_DAY_MAPPING + """
SELECT guid, list(tag_id ORDER BY tag_id) AS members, count(*) AS size FROM mapping GROUP BY guid
""")

FIRST_DAY_MEMBERS = _recursive(_FIRST_DAY_MAPPING + "SELECT tag_id, guid FROM mapping")

FIRST_DAY_STAR_EDGES = _recursive(_FIRST_DAY_MAPPING + "SELECT tag_id AS src, guid AS dst FROM mapping")

_FIRST_DAY_TAG_TEXTS = f"""
, day_texts AS (
  SELECT {_java_hash("tag")} AS id, min(tag) AS tag
  FROM (SELECT unnest(tags) AS tag FROM t WHERE dt = (SELECT d FROM first_day)) GROUP BY 1
)
"""

FIRST_DAY_GRAPH_VERTICES = _recursive(_FIRST_DAY_MAPPING + _FIRST_DAY_TAG_TEXTS + """
, deg AS (SELECT src AS id, count(DISTINCT dst) AS degree FROM both_ways GROUP BY src)
SELECT v.id, day_texts.tag, coalesce(deg.degree, 0) AS degree
FROM vertices v LEFT JOIN day_texts USING (id) LEFT JOIN deg USING (id)
""")

# Tags linked to more than 50 distinct tags through a day's frequent pairs.
HUB_TAGS_PER_DAY = _LINE_IDS + f"""
, freq AS (SELECT dt, src, dst FROM pairs GROUP BY ALL HAVING count(*) >= 3),
und AS (SELECT dt, src AS u, dst AS v FROM freq UNION ALL SELECT dt, dst, src FROM freq),
deg AS (
  SELECT dt, u AS id, count(DISTINCT v) AS degree FROM und GROUP BY ALL
  HAVING count(DISTINCT v) > 50
), texts AS (
  SELECT dt, tag, count(*) AS lines FROM (SELECT dt, unnest(list_distinct(tags)) AS tag FROM t)
  GROUP BY ALL
)
SELECT texts.dt, texts.tag, deg.degree, texts.lines
FROM texts JOIN deg ON texts.dt = deg.dt AND {_java_hash("texts.tag")} = deg.id
"""

# Every day's tags with their raw degree (distinct tags shared a line with), a hub flag above
# 25, the guid with hubs left out of the day's graph and the guid without that.
DAILY_HUB_GUARD = _recursive(_LINE_IDS + f"""
, day_tags AS (
  SELECT dt, {_java_hash("tag")} AS id, min(tag) AS tag FROM (SELECT dt, unnest(tags) AS tag FROM t) GROUP BY ALL
), both_ways AS (
  SELECT dt, src, dst, count(*) AS support FROM (SELECT * FROM pairs UNION ALL SELECT dt, dst, src FROM pairs) GROUP BY ALL
), raw_deg AS (SELECT dt, src AS id, count(*) AS degree FROM both_ways GROUP BY ALL),
hubs AS (SELECT dt, id FROM raw_deg WHERE degree > 25),
links AS (SELECT dt, src, dst FROM both_ways WHERE support >= 3),
kept_links AS (SELECT * FROM links WHERE (dt, src) NOT IN (FROM hubs) AND (dt, dst) NOT IN (FROM hubs)),
plain(dt, id, r) AS (
  SELECT dt, id, id FROM day_tags
  UNION
  SELECT plain.dt, plain.id, links.dst FROM plain JOIN links ON plain.dt = links.dt AND plain.r = links.src
), guarded(dt, id, r) AS (
  SELECT dt, id, id FROM day_tags WHERE (dt, id) NOT IN (FROM hubs)
  UNION
  SELECT guarded.dt, guarded.id, kept_links.dst FROM guarded JOIN kept_links ON guarded.dt = kept_links.dt AND guarded.r = kept_links.src
), guarded_guids AS (SELECT dt, id, min(r) AS guid FROM guarded GROUP BY ALL),
plain_guids AS (SELECT dt, id, min(r) AS unguarded_guid FROM plain GROUP BY ALL)
SELECT dt, id AS tag_id, tag, coalesce(degree, 0) AS degree, coalesce(degree, 0) > 25 AS is_hub, guid, unguarded_guid
FROM day_tags LEFT JOIN raw_deg USING (dt, id) LEFT JOIN guarded_guids USING (dt, id) LEFT JOIN plain_guids USING (dt, id)
""")

_CONTACT_CHAIN = _CONTACT_FIELDS + f"""
, k AS (
  SELECT row_number() OVER () AS rid,
         [f FOR f IN fields[1:len(fields) - 1] IF {_not_blank("f")}] AS kept
  FROM r
), e AS (
  SELECT rid, unnest(range(1, len(kept))) AS i, kept FROM k WHERE len(kept) >= 2
)
"""

CONTACT_CHAIN_LINKS = _CONTACT_CHAIN + f"""
SELECT {_java_hash("kept[i]")} AS src, {_java_hash("kept[i + 1]")} AS dst FROM e
"""

# Contact records grouped: non-blank fields are vertices, each kept field before the
# measure links to the next, and a record takes the component of its first non-blank field.
_CONTACT_GROUPS = _recursive(_CONTACT_CHAIN + f"""
, links AS (SELECT {_java_hash("kept[i]")} AS src, {_java_hash("kept[i + 1]")} AS dst FROM e),
both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
vertices AS (
  SELECT DISTINCT {_java_hash("f")} AS id FROM (SELECT unnest(fields) AS f FROM r) WHERE {_not_blank("f")}
), reach(id, r) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT reach.id, both_ways.dst FROM reach JOIN both_ways ON reach.r = both_ways.src
), comp AS (SELECT id, min(r) AS gid FROM reach GROUP BY id),
firsts AS (
  SELECT line, [f FOR f IN fields IF {_not_blank("f")}][1] AS first_field FROM r
), labelled AS (
  SELECT firsts.line, comp.gid
  FROM firsts LEFT JOIN comp ON comp.id = {_java_hash("firsts.first_field")}
)
""")

CONTACT_RECORD_GROUPS = _CONTACT_GROUPS + "SELECT gid, line FROM labelled"

CONTACT_RECORD_LABELS = _CONTACT_GROUPS + """
SELECT gid, line, CASE WHEN gid IS NOT NULL THEN CAST(gid AS VARCHAR) || ',' || line END AS labeled
FROM labelled
"""

# Tag ids shared by several distinct tag texts over all lines.
TAG_IDS_WITH_SEVERAL_TEXTS = TAGS_PER_LINE.replace(
    "SELECT dt, channel, line, list_filter(kept, lambda x, i: list_position(kept, x) = i) AS tags FROM t",
    f""", texts AS (SELECT DISTINCT unnest(kept) AS tag FROM t)
SELECT {_java_hash("tag")} AS tag_id, list(tag ORDER BY tag) AS tags, count(*) AS n
FROM texts GROUP BY 1 HAVING count(*) > 1""")

TAG_LISTS_OF_ALL_CHANNELS = TAGS_PER_LINE.replace(
    "SELECT dt, channel, line, list_filter(", "SELECT dt, channel, list_filter(")

TRADE_AREA_CELLS = f"""
WITH d AS (
  SELECT {_geohash("lat", "lng", 6)} AS geo, coalesce(city, '未知') AS city,
         coalesce(trade_area, '未知') AS trade_area
  FROM trade_areas
)
SELECT geo, min([city, trade_area])[1] AS city, min([city, trade_area])[2] AS trade_area
FROM d WHERE geo IS NOT NULL GROUP BY geo
"""

VALID_EVENTS_WITH_TRADE_AREA = CLASSIFIED_LINES + f"""
, cells AS ({TRADE_AREA_CELLS}),
e AS (
  SELECT dt, channel, eventid, "sessionId", CAST(ts AS BIGINT) AS timestamp,
         {_geohash("try_cast(lat AS DOUBLE)", "try_cast(lng AS DOUBLE)", 6)} AS geo6
  FROM c WHERE reject_reason IS NULL
)
SELECT e.*, coalesce(cells.trade_area, '未知') AS trade_area
FROM e LEFT JOIN cells ON cells.geo = e.geo6
"""

FIRST_GEO_DICTIONARY_ROWS = f"""
SELECT * FROM ({GEO_DICTIONARY_ROWS}) ORDER BY geo NULLS FIRST, area_id NULLS FIRST LIMIT 10
"""


_APP_ONLY = "WHERE reject_reason IS NULL AND channel = 'app' AND dt = (SELECT d FROM first_day)"
assert _APP_ONLY in _FIRST_DAY_APP_EVENTS

# Every channel of the first day: guid and area as for app lines, timestamps in whole
# epoch seconds.
FIRST_DAY_PROCESSED_EVENTS_ALL_CHANNELS = _recursive(_FIRST_DAY_APP_EVENTS.replace(
    _APP_ONLY, "WHERE reject_reason IS NULL AND dt = (SELECT d FROM first_day)") + f"""
, cells AS ({ONE_ROW_PER_GEO_CELL}),
g AS (
  SELECT e.*, {_geohash("try_cast(lat AS DOUBLE)", "try_cast(lng AS DOUBLE)", 5)} AS geo
  FROM e WHERE guid IS NOT NULL
)
SELECT g.guid, g.channel, g.eventid, g.uid, g.imei, g.mac, g.imsi,
       {", ".join(f"json_extract_string(g.line, '{path}') AS \"{name}\"" for name, path in _FLAT_TEXT.items())},
       g."androidId", g."deviceId", g.uuid, try_cast(g.lng AS DOUBLE) AS longitude,
       try_cast(g.lat AS DOUBLE) AS latitude, g."sessionId", {_SECONDS} AS timestamp,
       coalesce(cells.province, '未知') AS province, coalesce(cells.city, '未知') AS city,
       coalesce(cells.district, '未知') AS district
FROM g LEFT JOIN cells USING (geo)
""")

# Type-2 member versions: the latest load per member and day, rows that change nothing
# dropped, each version valid until the next one starts.
MEMBER_VERSIONS = """
WITH k AS (
  SELECT * FROM member_changes
  QUALIFY row_number() OVER (PARTITION BY user_id, effective_date
                             ORDER BY loaded_at DESC, change_id DESC) = 1
), d AS (
  SELECT *, lag(user_name) OVER w AS prev_name, lag(user_cellphone) OVER w AS prev_phone,
         row_number() OVER w AS n
  FROM k WINDOW w AS (PARTITION BY user_id ORDER BY effective_date)
), v AS (
  SELECT * FROM d
  WHERE n = 1 OR user_name IS DISTINCT FROM prev_name OR user_cellphone IS DISTINCT FROM prev_phone
)
SELECT user_id, user_name, user_cellphone, effective_date AS effective_from_date,
       coalesce(lead(effective_date) OVER w, DATE '9999-12-31') AS effective_to_date,
       CASE WHEN lead(effective_date) OVER w IS NULL THEN 1 ELSE 0 END AS flag
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY effective_date)
"""


VALID_APP_EVENT_KEYS = CLASSIFIED_LINES + """
SELECT dt, eventid, uid, "deviceId", "sessionId", CAST(ts AS BIGINT) AS timestamp
FROM c WHERE reject_reason IS NULL AND channel = 'app'
"""

# Member n is the uid 'u' followed by exactly the digits of n; an event takes the member
# version valid on its local event day.
MEMBER_VERSION_OF_EVENTS = CLASSIFIED_LINES + f"""
, ev AS (
  SELECT dt, channel, uid, "sessionId", {_local_day(_SECONDS)} AS event_day,
         CASE WHEN regexp_full_match(uid, 'u[0-9]+')
                   AND 'u' || CAST(try_cast(substr(uid, 2) AS BIGINT) AS VARCHAR) = uid
              THEN try_cast(substr(uid, 2) AS BIGINT) END AS member
  FROM c WHERE reject_reason IS NULL
), h AS ({MEMBER_VERSIONS})
SELECT ev.dt, ev.channel, ev.uid, ev.event_day, ev."sessionId", h.user_name, h.user_cellphone
FROM ev LEFT JOIN h ON h.user_id = ev.member AND h.effective_from_date <= ev.event_day
                   AND ev.event_day < h.effective_to_date
WHERE ev.member IS NOT NULL
"""


NEAREST_PLACES_OF_AREA_POINTS = """
WITH located AS (
  SELECT area_id, place_id,
         pow(sin(radians(p.lat - a.bd09_lat) / 2), 2)
           + cos(radians(a.bd09_lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - a.bd09_lng) / 2), 2) AS half
  FROM area_points a CROSS JOIN poi_places p
  WHERE a.bd09_lat BETWEEN -90 AND 90 AND a.bd09_lng BETWEEN -180 AND 180
    AND p.lat BETWEEN -90 AND 90 AND p.lng BETWEEN -180 AND 180)
SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY half, place_id) AS rank, place_id
FROM located QUALIFY rank <= 5
"""


ORACLE_SQL: dict[str, str] = {
    "scan_log_lines": ALL_LOG_LINES,
    "scan_area_table": ALL_AREA_POINTS,
    "scan_contact_records": CONTACT_RECORD_FIELDS,
    "classify_rejects": CLASSIFY_REJECTS,
    "reject_reason_counts": REJECT_COUNTS_BY_DAY_CHANNEL_REASON,
    "drop_malformed": LINES_PASSING_STRUCTURE_CHECKS,
    "quarantine_rejected_lines": REJECTED_LINES_WITH_REASON,
    "duplicate_line_report": LINES_DELIVERED_MORE_THAN_ONCE,
    "build_geo_dictionary": GEO_DICTIONARY_ROWS,
    "write_dictionary": GEO_DICTIONARY_ROWS,
    "dedupe_dictionary": ONE_ROW_PER_GEO_CELL,
    "geo_cell_conflicts": CELLS_WITH_SEVERAL_AREAS,
    "valid_events_by_province": VALID_APP_EVENTS_PER_PROVINCE,
    "tag_vertices": ONE_VERTEX_PER_TAG_ID,
    "pair_edges": PAIRS_PER_LINE,
    "edge_support": PAIR_SUPPORT_PER_DAY,
    "frequent_edges": FREQUENT_PAIRS_PER_DAY,
    "chain_edges": CONTACT_CHAIN_LINKS,
    "normalize_timestamps": VALID_EVENTS_WITH_EPOCH_SECONDS,
    "late_arrival_report": LATE_LINES_PER_DAY_CHANNEL,
    "enrich_geo": VALID_EVENTS_WITH_AREA,
    "unknown_area_rate": UNKNOWN_AREA_SHARE,
    "page_views_by_page": PAGE_VIEWS_PER_DAY_AND_PAGE,
    "extract_id_tags": TAGS_PER_LINE,
    "nearby_places_by_prefix": PLACES_SHARING_A_CELL,
    "nearest_places": NEAREST_PLACES_OF_AREA_POINTS,
    "flatten_app_log": FLATTENED_EVENT_LEAVES,
    "require_any_id": EVENTS_WITH_AN_IDENTIFIER,
    "require_key_fields": EVENTS_WITH_KEY_FIELDS,
    "build_id_mapping_first_day": FIRST_DAY_TAG_GUIDS,
    "connected_components": FIRST_DAY_COMPONENTS,
    "backfill_guid": FIRST_DAY_APP_EVENTS_WITH_GUID,
    "preprocess_app_log_day": FIRST_DAY_PROCESSED_APP_EVENTS,
    "group_members": FIRST_DAY_MEMBER_LISTS,
    "expand_members": FIRST_DAY_MEMBERS,
    "mapping_to_graph": FIRST_DAY_STAR_EDGES,
    "build_graph": FIRST_DAY_GRAPH_VERTICES,
    "hub_identifier_report": HUB_TAGS_PER_DAY,
    "giant_component_guard": DAILY_HUB_GUARD,
    "resolve_contact_records": CONTACT_RECORD_GROUPS,
    "label_records": CONTACT_RECORD_LABELS,
    "hash_collision_report": TAG_IDS_WITH_SEVERAL_TEXTS,
    "union_channels": TAG_LISTS_OF_ALL_CHANNELS,
    "build_trade_area_dictionary": TRADE_AREA_CELLS,
    "enrich_business_area": VALID_EVENTS_WITH_TRADE_AREA,
    "preview_rows": FIRST_GEO_DICTIONARY_ROWS,
    "preprocess_all_channels_day": FIRST_DAY_PROCESSED_EVENTS_ALL_CHANNELS,
    "build_member_history": MEMBER_VERSIONS,
    "write_day_partition": VALID_APP_EVENT_KEYS,
    "member_as_of_lookup": MEMBER_VERSION_OF_EVENTS,
}
