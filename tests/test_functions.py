"""Column functions on small hand-built inputs, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from venuelens.functions.dicts import dict_entries, dict_text_to_json, parse_flags
from venuelens.functions.text import (space_tokens, split_items, trim_spaces, unquote_enclosing,
                                      unquote_everywhere, utf8_byte_sum, word_tokens)
from venuelens.functions.time import (day_text, iso_week, iso_year, leading_date, month_text,
                                      valid_date, valid_timestamp)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_removes_only_plain_spaces(spark):
    got = one_col(spark, ["  a b  ", "\ta\t", " a ", None, ""], trim_spaces)
    assert got == ["a b", "\ta\t", " a ", None, ""]


def test_unquote_everywhere_matches_ingest_rule(spark):
    got = one_col(spark, ["u'free'", "'free'", "free", "None", "'menu'", None], unquote_everywhere)
    assert got == ["free", "free", "free", "None", "men", None]


def test_unquote_enclosing_only_strips_whole_quotes(spark):
    got = one_col(spark, ["u'free'", "'menu'", "True", "{'a': True}", "it's"], unquote_enclosing)
    assert got == ["free", "menu", "True", "{'a': True}", "it's"]


def test_split_items_keeps_empty_items(spark):
    got = one_col(spark, ["a, b,", "", None, "x,,y"], lambda c: split_items(c, ","))
    assert got == [["a", "b", ""], [""], None, ["x", "", "y"]]


def test_space_tokens_keep_case_punctuation_and_empty_tokens(spark):
    got = one_col(spark, ["good  good food", "Good food.\nAgain"], space_tokens)
    assert got == [["good", "", "good", "food"], ["Good", "food.\nAgain"]]


def test_word_tokens_lower_and_strip_edge_punctuation(spark):
    got = one_col(spark, ["(Hi!) 'there' ... Don't", "  "], word_tokens)
    assert got == [["hi", "there", "don't"], []]


def test_utf8_byte_sum(spark):
    got = one_col(spark, ["abc", "é", "", None], utf8_byte_sum)
    assert got == [294, 0xC3 + 0xA9, 0, None]


def test_valid_dates(spark):
    values = ["2019-12-30 10:00:00", "2021-01-01", "2019-02-30 10:00:00", "oops", "",
              "2017/05/04 10:11:12", "2020-06-15 24:00:00", "2013-07-05 22:42:54\t", None]
    got = one_col(spark, values, valid_date)
    assert got == [dt.date(2019, 12, 30), dt.date(2021, 1, 1), None, None, None, None, None,
                   None, None]
    assert one_col(spark, values[:3], day_text) == ["2019-12-30", "2021-01-01", None]
    assert one_col(spark, values[:3], month_text) == ["2019-12", "2021-01", None]
    ts = one_col(spark, ["2019-12-30 10:00:01", "2021-01-01"], valid_timestamp)
    assert ts == [dt.datetime(2019, 12, 30, 10, 0, 1), dt.datetime(2021, 1, 1)]


def test_week_bucket_reads_leading_date_even_with_bad_time(spark):
    values = ["2019-12-30 10:00:00", "2021-01-01 11:00:00", "2020-06-15 99:99:99", "2020-06-15x",
              "2019-02-30"]
    assert one_col(spark, values, lambda c: iso_week(leading_date(c))) == [1, 53, 25, None, None]
    assert one_col(spark, values, lambda c: iso_year(leading_date(c))) == [2020, 2020, 2020,
                                                                         None, None]


def test_dict_text_parsing_follows_ingest_rules(spark):
    keys = ["garage", "street", "lot", "valet"]
    values = ["{'garage': False, 'street': True, 'lot': None}", "None", "{u'garage': True}", "{}",
              None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_flags(dict_text_to_json("v"), keys).alias("p")).collect()
    flags = [None if r.p is None else tuple(r.p) for r in rows]
    assert flags[0] == ("False", "True", "False", None)
    assert flags[1] in (None, (None, None, None, None))
    assert flags[2] in (None, (None, None, None, None))
    assert flags[3] == (None, None, None, None)
    assert flags[4] is None


def test_dict_entries_reads_every_key(spark):
    values = ["{'garage': False, u'Street': None, 'lot': True}", "{}", "None", None, "{'a': True",
              "{u'casual': True}"]
    got = one_col(spark, values, dict_entries)
    as_pairs = [[(e["key"], e["flag"]) for e in row] for row in got]
    assert as_pairs == [[("garage", "False"), ("Street", None), ("lot", "True")], [], [], [], [],
                        [("casual", "True")]]
