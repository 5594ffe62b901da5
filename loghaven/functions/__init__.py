"""Column expressions shared by the operators."""

from loghaven.functions.geohash import geohash
from loghaven.functions.hashing import java_string_hash, java_string_hash_expr, tag_id
from loghaven.functions.text import any_identifier, is_blank, not_blank, tag_or_null, usable_tag
from loghaven.functions.timecols import floor_div, local_day, local_wall_time, to_epoch_seconds

__all__ = [
    "any_identifier", "floor_div", "geohash", "is_blank", "java_string_hash",
    "java_string_hash_expr", "local_day", "local_wall_time", "not_blank", "tag_id",
    "tag_or_null", "to_epoch_seconds", "usable_tag",
]
