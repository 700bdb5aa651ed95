import gzip

from venuelens.llm.warc import (normalise_archives, payload_digest, read_index, read_records,
                                warc_record, write_archives)

PAGES = "page_id long, url string, html string, archive string, sha string"


def make(spark, rows):
    return spark.createDataFrame([(*r, None, None) for r in rows], PAGES).repartition(3)


def round_trip(pages, folder):
    written = write_archives(pages, f"{folder}/a")
    seekable = normalise_archives(written, f"{folder}/a", f"{folder}/b")
    return read_records(read_index(seekable, f"{folder}/b"), f"{folder}/b").collect()


def test_every_page_comes_back(spark, tmp_path):
    rows = [(1, "http://a/ b", "<p>é😀"), (2, "http://b", "same"), (9, "http://c", "same"), (3, None, None),
            (4, "http://d", ""), (5, "http://e", "\r\n\r\nWARC/1.1\r\n" * 40_000), (None, "http://f", "lone"),
            (7, "http://g", "same"), (2, "http://b", "same")]
    got = round_trip(make(spark, rows), tmp_path)
    assert len(got) == len(rows)
    expected = sorted(((i if i is not None else -1), len((h or "").encode()), payload_digest((h or "").encode()))
                      for i, _, h in rows)
    assert sorted((r.page_id if r.page_id is not None else -1, r.payload_bytes, r.payload_digest)
                  for r in got) == expected
    kind = {r.page_id: (r.record_type, r.refers_to) for r in got}
    assert kind[2] == ("response", None) and kind[7] == kind[9] == ("revisit", 2)
    assert kind[3] == ("response", None) and kind[4] == ("revisit", 3) and kind[None][0] == "response"
    payload = {r.page_id: r.payload for r in got}
    assert bytes(payload[1]).decode() == "<p>é😀" and payload[9] is None and len(payload[5]) == 14 * 40_000


def test_small_payloads_are_not_revisits(spark, tmp_path):
    written = write_archives(make(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]),
                             f"{tmp_path}/a", min_revisit_bytes=3)
    again = normalise_archives(written, f"{tmp_path}/a", f"{tmp_path}/b")
    got = read_records(read_index(again, f"{tmp_path}/b"), f"{tmp_path}/b").collect()
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: None, 4: 3}


def test_each_record_is_a_member_of_its_own(spark, tmp_path):
    one = b"".join(warc_record(i, "http://a", b"x" * i) for i in range(5))
    two = gzip.compress(warc_record(7, None, b"y")) + gzip.compress(warc_record(8, None, b"", refers_to=7))
    for name, data in (("one.gz", gzip.compress(one)), ("two.gz", two)):
        (tmp_path / name).write_bytes(data)
    archives = spark.createDataFrame([("one.gz", 5), ("two.gz", 2)], "archive string, records long")
    seekable = normalise_archives(archives, str(tmp_path), f"{tmp_path}/out")
    index = read_index(seekable, f"{tmp_path}/out").collect()
    assert len(index) == 7
    for r in index:
        member = (tmp_path / "out" / r.archive).read_bytes()[r.offset:r.offset + r.length]
        assert gzip.decompress(member).lower().count(b"warc-record-id") == 1


def test_empty_table(spark, tmp_path):
    assert round_trip(make(spark, []), tmp_path) == []
