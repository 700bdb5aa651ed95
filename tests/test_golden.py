"""A small hand-worked delivery run through every cleaning step and report.

The feed rows below are invented for this test; expected rows were worked out by
hand from the cleaning and report rules.
"""

import json

import pytest

from tests.helpers import normalise
from venuelens.plans import ingest, reports
from venuelens.sources.feeds import FeedSet
from venuelens.sources.tables import read_table

BUSINESSES = [
    {"business_id": " b1 ", "name": " Alder Cafe ", "address": "1 Main St", "city": "Reno ",
     "state": "NV", "postal_code": "08950", "latitude": 39.5, "longitude": -119.8, "stars": 4.5,
     "review_count": 99, "is_open": 1, "categories": "Cafes, Food",
     "attributes": {"WiFi": "u'free'", "Alcohol": "'none'", "Smoking": "u'no'",
                    "BusinessParking": "{'garage': False, 'street': True, 'lot': None}",
                    "Ambience": "None"},
     "hours": {"Monday": "8:0-17:0"}},
    {"business_id": "b2", "name": "Birch Bar", "address": None, "city": "reno", "state": "NV",
     "postal_code": "", "stars": 2.0, "is_open": 0, "categories": None, "attributes": None,
     "hours": None},
    {"business_id": "b3", "name": "Cedar Deli", "address": "3 Oak St", "city": "Reno",
     "state": None, "postal_code": None, "stars": 3.0, "is_open": 1, "categories": "Food,,food",
     "attributes": {"WiFi": "None", "Alcohol": "'menu'", "BusinessParking": "{u'garage': True}",
                    "Ambience": "{'casual': True}",
                    "GoodForMeal": "{'lunch': True, 'tea': True}"}},
    {"business_id": "b4", "name": "Dune Grill", "address": "4 Elm St", "city": "Boise",
     "state": "ID", "postal_code": "83702", "stars": 5.0, "is_open": 1, "categories": "Food",
     "attributes": {"WiFi": "'no'", "BusinessParking": "{}"}},
]
REVIEWS = [
    {"review_id": " r1 ", "business_id": "b1", "user_id": "u1 ", "date": " 2020-01-01 10:00:00",
     "stars": 2.0, "text": "good  good food", "cool": 0, "funny": 1, "useful": 2},
    {"review_id": "r2", "business_id": " b1", "user_id": "u2", "stars": 3.0,
     "text": "Good food.\nAgain"},
    {"review_id": "r3", "business_id": "b2", "user_id": "u1", "stars": 1.0, "text": None},
    {"review_id": "r4", "business_id": "b9", "user_id": "u3", "stars": 5.0, "text": " orphan "},
    {"review_id": None, "business_id": "b4", "user_id": "u4", "stars": None, "text": "fine"},
]
CHECKINS = [
    {"business_id": "b1 ", "date": "2019-01-01 09:00:00, 2019-01-01 09:00:00, "
                                   "2019-12-30 10:00:00, 2021-01-01 11:00:00"},
    {"business_id": "b2", "date": "2020-06-15 12:00:00, oops"},
    {"business_id": "b3", "date": "2020-06-15 12:00:00"},
    {"business_id": "b4", "date": None},
]
MEMBERS = [
    {"user_id": " u1", "name": " Ash ", "elite": " 2018,2019 ",
     "member_since": "2015-03-01 08:00:00 ", "average_stars": 3.5, "fans": 2,
     "friends": "u2, u3, u2"},
    {"user_id": "u2", "name": "Bo", "elite": "", "friends": "None"},
    {"user_id": "u3", "name": "Cy", "friends": None},
    {"user_id": "u4", "name": "Di", "friends": ""},
]
# The second tip line is deliberately broken JSON.
TIP_LINES = [json.dumps({"business_id": " b1", "user_id": "u1 ", "date": " 2020-02-02 12:00:00 ",
                         "text": " try the soup ", "compliment_count": 1}), "{broken"]


@pytest.fixture(scope="module")
def feed_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden_feeds")
    for name, rows in [("businesses", BUSINESSES), ("reviews", REVIEWS), ("checkins", CHECKINS),
                       ("members", MEMBERS)]:
        (folder / f"{name}.json").write_text("\n".join(json.dumps(r) for r in rows) + "\n")
    (folder / "tip_lines.json").write_text("\n".join(TIP_LINES) + "\n")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, feed_folder):
    feeds = FeedSet(spark, feed_folder, fmt="json")
    return ingest.feed_tables(feeds) | ingest.business_dimensions(feeds.businesses)


def rows(df, columns=None):
    if columns:
        df = df.select(*columns)
    return normalise([tuple(r) for r in df.collect()])


def test_tips(tables):
    assert rows(tables["tip"]) == normalise([("b1", 1, "2020-02-02 12:00:00", " try the soup ", "u1"),
                                             (None, None, None, None, None)])


def test_business_table(tables):
    business = tables["business"]
    assert len(business.columns) == 75
    assert business.columns[:12] == ["business_id", "city", "name", "postal_code", "state",
                                     "address", "categories", "is_open", "latitude", "longitude",
                                     "review_count", "stars"]
    assert business.columns[-20:-15] == ["BusinessParking_garage", "BusinessParking_street",
                                         "BusinessParking_validated", "BusinessParking_lot",
                                         "BusinessParking_valet"]
    cols = ["business_id", "address", "latitude", "WiFi", "Alcohol", "Smoking", "hours_Monday",
            "BusinessParking_garage", "BusinessParking_street", "BusinessParking_lot",
            "BusinessParking_valet", "Ambience_casual", "GoodForMeal_lunch"]
    expected = [("b1", "1 Main St", 39.5, "free", "none", "u'no'", "8:0-17:0", "False", "True",
                 "False", None, None, None),
                ("b2", "0", None, "0", "0", "0", "0", None, None, None, None, None, None),
                ("b3", "3 Oak St", None, "None", "men", "0", "0", None, None, None, None, "True",
                 "True"),
                ("b4", "4 Elm St", None, "no", "0", "0", "0", None, None, None, None, None, None)]
    assert rows(business, cols) == normalise(expected)


def test_dimensions(tables):
    assert rows(tables["business_categories"]) == normalise(
        [("Cafes",), ("Food",), ("food",), ("",), ("0",)])
    assert rows(tables["business_postal_code"]) == normalise([("08950",), ("",), ("0",), ("83702",)])
    assert rows(tables["business_city"]) == normalise([("Reno",), ("reno",), ("Boise",)])
    assert rows(tables["business_state"]) == normalise([("NV",), ("0",), ("ID",)])


def test_checkins_reviews_users_friends(tables):
    assert rows(tables["checkin"]) == normalise([
        ("b1", "2019-01-01 09:00:00"), ("b1", "2019-01-01 09:00:00"), ("b1", "2019-12-30 10:00:00"),
        ("b1", "2021-01-01 11:00:00"), ("b2", "2020-06-15 12:00:00"), ("b2", "oops"),
        ("b3", "2020-06-15 12:00:00")])
    assert rows(tables["review"], ["review_id", "business_id", "user_id", "date", "text"]) == normalise([
        ("r1", "b1", "u1", "2020-01-01 10:00:00", "good  good food"),
        ("r2", "b1", "u2", None, "Good food.\nAgain"), ("r3", "b2", "u1", None, None),
        ("r4", "b9", "u3", None, " orphan "), (None, "b4", "u4", None, "fine")])
    user = tables["user"]
    assert len(user.columns) == 21 and "friends" not in user.columns
    assert rows(user, ["user_id", "name", "elite", "member_since", "fans"]) == normalise([
        ("u1", "Ash", "2018,2019", "2015-03-01 08:00:00", 2), ("u2", "Bo", "", None, None),
        ("u3", "Cy", None, None, None), ("u4", "Di", None, None, None)])
    assert rows(tables["user_friends"]) == normalise([
        ("u1", "u2"), ("u1", "u3"), ("u1", "u2"), ("u2", "None"), ("u4", "")])


def test_reports(tables):
    business, review, checkin = tables["business"], tables["review"], tables["checkin"]
    ordered = [tuple(r) for r in reports.review_counts(business, review).collect()]
    assert ordered == [("b2", 1, "Birch Bar", 0), ("b1", 2, "Alder Cafe", 1),
                       ("b4", 1, "Dune Grill", 1)]
    assert rows(reports.review_word_counts(business, review)) == normalise([
        ("b1", "good", 2, "Alder Cafe", 1, 4.5, "08950", "Cafes, Food", "free"),
        ("b1", "", 1, "Alder Cafe", 1, 4.5, "08950", "Cafes, Food", "free"),
        ("b1", "food", 1, "Alder Cafe", 1, 4.5, "08950", "Cafes, Food", "free"),
        ("b1", "Good", 1, "Alder Cafe", 1, 4.5, "08950", "Cafes, Food", "free"),
        ("b1", "food.\nAgain", 1, "Alder Cafe", 1, 4.5, "08950", "Cafes, Food", "free"),
        ("b4", "fine", 1, "Dune Grill", 1, 5.0, "83702", "Food", "no")])
    means = reports.average_stars(review)
    assert rows(means) == normalise([("b1", 3.0), ("b2", 1.0), ("b9", 5.0), ("b4", None)])
    daily = reports.checkin_report(business, checkin, means, "daily")
    assert rows(daily) == normalise([
        ("2019-01-01", "b1", 2, "Alder Cafe", "Reno", "1 Main St", 4.5, 3.0),
        ("2019-12-30", "b1", 1, "Alder Cafe", "Reno", "1 Main St", 4.5, 3.0),
        ("2021-01-01", "b1", 1, "Alder Cafe", "Reno", "1 Main St", 4.5, 3.0),
        ("2020-06-15", "b2", 1, "Birch Bar", "reno", "0", 2.0, 1.0),
        (None, "b2", 1, "Birch Bar", "reno", "0", 2.0, 1.0)])
    weekly = reports.checkin_report(business, checkin, means, "weekly")
    assert rows(weekly, ["week_of_year", "business_id", "count"]) == normalise([
        (1, "b1", 3), (53, "b1", 1), (25, "b2", 1), (None, "b2", 1)])
    monthly = reports.checkin_report(business, checkin, means, "monthly")
    assert rows(monthly, ["month", "business_id", "count"]) == normalise([
        ("2019-01", "b1", 2), ("2019-12", "b1", 1), ("2021-01", "b1", 1), ("2020-06", "b2", 1),
        (None, "b2", 1)])


def test_stage_jobs_write_tables_and_reruns_replace_them(spark, feed_folder, tmp_path):
    clean, out = str(tmp_path / "clean"), str(tmp_path / "reports")
    first = dict(ingest.run_ingest(FeedSet(spark, feed_folder, "json"), clean).collect())
    again = dict(ingest.run_ingest(FeedSet(spark, feed_folder, "json"), clean).collect())
    assert first == again
    assert first == {"tip": 2, "business": 4, "business_categories": 5, "business_postal_code": 4,
                     "business_city": 3, "business_state": 3, "checkin": 7, "review": 5,
                     "user": 4, "user_friends": 5}
    counts = dict(reports.run_reports(spark, clean, out).collect())
    assert counts == dict(reports.run_reports(spark, clean, out).collect())
    assert counts == {"review_count": 3, "business_closed_words": 6, "business_stars_avg": 4,
                      "business_checkin_daily_stars_compare": 5,
                      "business_checkin_weekly_stars_compare": 4,
                      "business_checkin_monthly_stars_compare": 5}
    written = [tuple(r) for r in read_table(spark, out, "review_count").collect()]
    assert sorted(written) == sorted([("b2", 1, "Birch Bar", 0), ("b1", 2, "Alder Cafe", 1),
                                      ("b4", 1, "Dune Grill", 1)])


def test_sql_form_of_checkin_report_matches(spark, tables):
    business, review, checkin = tables["business"], tables["review"], tables["checkin"]
    means = reports.average_stars(review)
    for grain in ("daily", "weekly", "monthly"):
        assert rows(reports.checkin_report_sql(spark, business, checkin, means, grain)) == rows(
            reports.checkin_report(business, checkin, means, grain))


def test_optional_rules(spark, feed_folder, tables):
    feeds = FeedSet(spark, feed_folder, fmt="json")
    anchored = ingest.clean_businesses(feeds.businesses, fill_value="", anchored_unquote=True)
    got = {r.business_id: (r.Alcohol, r.address) for r in anchored.collect()}
    assert got["b3"] == ("menu", "3 Oak St") and got["b2"] == ("", "")
    edges = ingest.friend_edges(feeds.members, exclude=("None", ""))
    assert rows(edges) == normalise([("u1", "u2"), ("u1", "u3"), ("u1", "u2")])
    business, review, checkin = tables["business"], tables["review"], tables["checkin"]
    kept = reports.checkin_report(business, checkin, reports.average_stars(review), "monthly",
                                  how="left")
    assert ("2020-06", "b3") in {(r.month, r.business_id) for r in kept.collect()}
