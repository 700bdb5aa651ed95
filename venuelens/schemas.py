"""Declared schemas of the five raw feeds and the field lists that drive cleaning.

Every feed is read with the schema declared here instead of inferring one, so a
field that is absent from a whole delivery reads as null instead of failing the
job, and no extra pass over the input is spent on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 business attribute fields, in the column order of the cleaned business table.
ATTRIBUTE_FIELDS = [
    "AcceptsInsurance", "AgesAllowed", "Alcohol", "Ambience", "BYOB", "BYOBCorkage",
    "BestNights", "BikeParking", "BusinessAcceptsBitcoin", "BusinessAcceptsCreditCards",
    "BusinessParking", "ByAppointmentOnly", "Caters", "CoatCheck", "Corkage",
    "DietaryRestrictions", "DogsAllowed", "DriveThru", "GoodForDancing", "GoodForKids",
    "GoodForMeal", "HairSpecializesIn", "HappyHour", "HasTV", "Music", "NoiseLevel",
    "Open24Hours", "OutdoorSeating", "RestaurantsAttire", "RestaurantsCounterService",
    "RestaurantsDelivery", "RestaurantsGoodForGroups", "RestaurantsPriceRange2",
    "RestaurantsReservations", "RestaurantsTableService", "RestaurantsTakeOut", "Smoking",
    "WheelchairAccessible", "WiFi",
]

# Attributes whose values arrive as quoted enums (u'free', 'free'); ingest unquotes them.
QUOTED_ENUM_ATTRIBUTES = ["Alcohol", "NoiseLevel", "RestaurantsAttire", "WiFi"]

# Dict-valued attributes that ingest expands into one column per key, with their keys
# in output order.
EXPANDED_DICT_KEYS = {
    "BusinessParking": ["garage", "street", "validated", "lot", "valet"],
    "Ambience": ["romantic", "intimate", "touristy", "hipster", "divey", "classy", "trendy",
                 "upscale", "casual"],
    "GoodForMeal": ["dessert", "latenight", "lunch", "dinner", "brunch", "breakfast"],
}

# Every attribute whose value is Python-style dict text.
DICT_ATTRIBUTES = ["BusinessParking", "Ambience", "GoodForMeal", "BestNights", "Music",
                   "DietaryRestrictions", "HairSpecializesIn"]

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The 11 member compliment counters, in feed order.
COMPLIMENT_FIELDS = ["compliment_hot", "compliment_more", "compliment_profile",
                     "compliment_cute", "compliment_list", "compliment_note",
                     "compliment_plain", "compliment_cool", "compliment_funny",
                     "compliment_writer", "compliment_photos"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, D = T.StringType(), T.LongType(), T.DoubleType()

BUSINESS_FEED = _struct([
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", L),
    ("attributes", _struct([(a, S) for a in ATTRIBUTE_FIELDS])),
    ("categories", S),
    ("hours", _struct([(d, S) for d in WEEKDAYS])),
])

REVIEW_FEED = _struct([
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("useful", L),
    ("funny", L), ("cool", L), ("text", S), ("date", S),
])

CHECKIN_FEED = _struct([("business_id", S), ("date", S)])

MEMBER_FEED = _struct(
    [("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("useful", L),
     ("funny", L), ("cool", L), ("elite", S), ("friends", S), ("fans", L),
     ("average_stars", D)]
    + [(c, L) for c in COMPLIMENT_FIELDS]
)

TIP_LINES_FEED = _struct([("line_no", L), ("line", S)])

# Fields read from each JSON tip object; names are case-sensitive.
TIP_RECORD = _struct([("business_id", S), ("compliment_count", L), ("date", S),
                      ("text", S), ("user_id", S)])

FEED_SCHEMAS = {
    "businesses": BUSINESS_FEED,
    "reviews": REVIEW_FEED,
    "checkins": CHECKIN_FEED,
    "members": MEMBER_FEED,
    "tip_lines": TIP_LINES_FEED,
}
