"""ARC records by version, and WARC records written and read back.  The archives are made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotebook.llm.archives import arc_records, archive_summary, read_arc, read_warc, warc_date, warc_record, warc_records, write_warc
from quotebook.session import new_work_dir

V1 = (b"filedesc://a.arc 0.0.0.0 19960923142103 text/plain 30\n1 0 X\nURL IP-address Archive\n\n"
      b"http://a/ 1.2.3.4 19961104142103 text/html 24\nHTTP/1.0 200 OK\r\n\r\nbody!\n"
      b"http://b/ 1.2.3.4 1997 text/plain 5\nbody!\n")
V2 = (b"filedesc://b.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 b.arc 6\n2 0 X\n\n"
      b"http://c/ 1.2.3.4 19970101000000 text/html 404 - - 80 b.arc 0\n\n")


def test_versions():
    assert [(f["url"], f["date"], c) for _, f, c in arc_records(V1)] == [
        ("http://a/", "19961104142103", b"HTTP/1.0 200 OK\r\n\r\nbody!"), ("http://b/", "1997", b"body!")]
    assert [(f["status"], c) for _, f, c in arc_records(V2)] == [("404", b"")]
    for damaged in (V1[:-3], V1.replace(b"1 0 X", b"7 0 X"), V2.replace(b" 404", b""), V1[V1.index(b"http"):]):
        with pytest.raises(ValueError):
            list(arc_records(damaged))


def test_dates_and_records():
    assert [warc_date(d) for d in ("19961104142103", "1997", "199713", "x", "")] == [
        "1996-11-04T14:21:03Z", "1997-01-01T00:00:00Z", *["1970-01-01T00:00:00Z"] * 3]
    data = warc_record({"WARC-Type": "response"}, b"a\r\n\r\nb") + warc_record({"WARC-Type": "x"}, b"")
    assert [(f["WARC-Type"], b) for f, b in warc_records(memoryview(data))] == [("response", b"a\r\n\r\nb"), ("x", b"")]


def test_equal_payloads_are_stored_once(spark):
    files = spark.createDataFrame([("a.arc", bytearray(V1)), ("b.arc", bytearray(V2)), ("none", None)], "path string, content binary")
    for least, types in ((0, ["response", "response", "revisit"]), (6, ["response"] * 3)):
        folder = new_work_dir(spark, "warc")
        names = write_warc(read_arc(files), folder, least_bytes=least)
        records = read_warc(names, folder)
        assert sorted(r.record_type for r in records.collect()) == types
        assert sorted(r.payload_bytes for r in archive_summary(records, "X-Key").collect()) == [0, 5, 5]
    assert write_warc(read_arc(files.limit(0)), new_work_dir(spark, "warc")).count() == 0


def test_another_attempt_leaves_every_record_once(spark):
    """A repeated task that sees its rows in another order cuts them into other files; readers see one attempt only."""
    archive = V1[:V1.index(b"http://a/")] + b"".join(b"http://%d/ 1.2.3.4 1997 text/plain 9\nbody %04d\n" % (i, i) for i in range(40))
    records = read_arc(spark.createDataFrame([("a.arc", bytearray(archive))], "path string, content binary"))
    folder = new_work_dir(spark, "warc")
    attempts = [write_warc(records.coalesce(1).sortWithinPartitions(order), folder, file_bytes=50)
                for order in (F.asc("offset"), F.desc("offset"))]
    for names in attempts:
        assert names.count() > 3
        assert sorted(bytes(r.payload) for r in read_warc(names, folder).collect()) == [b"body %04d" % i for i in range(40)]
