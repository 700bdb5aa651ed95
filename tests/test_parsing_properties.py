"""Text parsing checked against plain Python on generated inputs."""

import ast
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from venuelens.functions.dicts import dict_entries
from venuelens.functions.text import space_tokens, split_items, word_tokens
from venuelens.plans.curation import business_hours_parsed, elite_years
from venuelens.plans.ingest import clean_tips
from venuelens.schemas import WEEKDAYS

keys = st.text(alphabet="abcXYZ_ 0", min_size=0, max_size=6)
values = st.sampled_from(["True", "False", "None"])
entries = st.lists(st.tuples(st.booleans(), keys, values), max_size=5)


def render(items, spaced):
    sep = ", " if spaced else ","
    body = sep.join(("u" if u else "") + f"'{k}'" + (": " if spaced else ":") + v
                    for u, k, v in items)
    return "{" + body + "}"


def python_entries(text):
    """Expected (key, flag) pairs, in order and with repeats, of dict text read as a
    Python literal of string keys and True/False/None values."""
    try:
        node = ast.parse(text, mode="eval").body
    except SyntaxError:
        return []
    if not isinstance(node, ast.Dict):
        return []
    pairs = []
    for k, v in zip(node.keys, node.values):
        if not (isinstance(k, ast.Constant) and isinstance(k.value, str)
                and isinstance(v, ast.Constant) and v.value in (True, False, None)):
            return []
        pairs.append((k.value, None if v.value is None else str(v.value)))
    return pairs


broken = st.sampled_from(["None", "{", "{'a': True", "'a': True}", "{'a' True}", "",
                          "{'a': maybe}", "[True]"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.builds(render, entries, st.booleans()), broken),
                min_size=30, max_size=80))
def test_dict_entries_match_python_literals(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [[(e["key"], e["flag"]) for e in row[0]] for row in df.select(dict_entries("t")).collect()]
    for text, row in zip(texts, got):
        assert row == python_entries(text), text


tokens_text = st.text(alphabet=st.sampled_from(list("ab C.,!'\n\t ")), max_size=40)


@settings(max_examples=5, deadline=None)
@given(st.lists(tokens_text, min_size=20, max_size=60))
def test_token_splits_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(space_tokens("t"), word_tokens("t"), split_items("t", ",")).collect()
    punct = ".,!?:;)(\"'"
    for text, (spaced, words, items) in zip(texts, rows):
        assert spaced == [p.strip(" ") for p in text.split(" ")]
        assert items == [p.strip(" ") for p in text.split(",")]
        expected_words = [p.strip(" ").strip(punct) for p in text.lower().split(" ")]
        assert words == [w for w in expected_words if w]


text_values = st.one_of(st.none(), st.integers(-5, 5), st.text(alphabet="ab é\n", max_size=4))
count_values = st.one_of(st.none(), st.integers(-5, 5), st.sampled_from(["1", "x"]),
                         st.sampled_from([2.5, 1.0]))
records = st.fixed_dictionaries({}, optional={
    "business_id": text_values, "user_id": text_values, "date": text_values, "text": text_values,
    "compliment_count": count_values, "likes": text_values, "Text": text_values})


def tip_line(record, cut):
    line = json.dumps(record)
    return line[:cut] if cut is not None and cut < len(line) else line


def python_tip(line):
    """Expected cleaned tip row of one line (None for a blank line)."""
    if not line.strip():
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5

    def text(k):
        v = obj.get(k)
        if v is None:
            return None
        return json.dumps(v) if not isinstance(v, str) else v

    def trimmed(k):
        v = text(k)
        return v.strip(" ") if v is not None else None
    count = obj.get("compliment_count")
    count = count if isinstance(count, int) and not isinstance(count, bool) else None
    return (trimmed("business_id"), count, trimmed("date"), text("text"), trimmed("user_id"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(records, st.one_of(st.none(), st.integers(0, 30))),
                min_size=20, max_size=60))
def test_tip_lines_parse_like_python_json(spark, items):
    lines = [tip_line(r, cut) for r, cut in items] + ["", "junk", "[1, 2]"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = [tuple(r) for r in clean_tips(df).collect()]
    expected = [row for row in (python_tip(line) for line in lines) if row is not None]
    assert got == expected


hours = st.builds(lambda a, b, c, d: f"{a}:{b}-{c}:{d}", st.integers(0, 30), st.integers(0, 70),
                  st.integers(0, 30), st.integers(0, 70))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(hours, st.sampled_from(["", "closed", "8:0-17", None])),
                min_size=7, max_size=7))
def test_hours_parse_like_python(spark, texts):
    hours_struct = "struct<" + ",".join(f"{d}:string" for d in WEEKDAYS) + ">"
    df = spark.createDataFrame([("b1", tuple(texts))],
                               f"business_id string, hours {hours_struct}")
    got = sorted(tuple(r) for r in business_hours_parsed(df).collect())
    want = set()
    for day, text in zip(WEEKDAYS, texts):
        m = re.fullmatch(r"(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})", text or "")
        if m:
            h1, m1, h2, m2 = map(int, m.groups())
            if h1 <= 23 and m1 <= 59 and h2 <= 23 and m2 <= 59:
                o, c = 60 * h1 + m1, 60 * h2 + m2
                want.add(("b1", day, o, c, c <= o))
    assert got == sorted(want)


def python_elite_years(text):
    """Years 2004-2030 of a packed elite list; '20,20' is read as 2020."""
    items = re.sub(r"\s+", "", text).split(",")
    out, i = [], 0
    while i < len(items):
        if items[i] == "20" and i + 1 < len(items) and items[i + 1] == "20":
            out.append("2020")
            i += 2
        else:
            out.append(items[i])
            i += 1
    return {int(x) for x in out if re.fullmatch(r"\d{4}", x) and 2004 <= int(x) <= 2030}


elite_items = st.sampled_from(["2019", "20", "2020", " 2018", "1999", "2031", "", "x", "20 "])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(elite_items, max_size=6).map(",".join), min_size=10, max_size=40))
def test_elite_years_match_python(spark, lists):
    members = spark.createDataFrame([(f"u{i}", text) for i, text in enumerate(lists)],
                                    "user_id string, elite string")
    got = {r.year: r.elite_members for r in elite_years(members).collect()}
    want = {}
    for text in lists:
        for year in python_elite_years(text):
            want[year] = want.get(year, 0) + 1
    assert got == want
