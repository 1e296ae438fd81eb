"""Archives written, damaged and audited; records against the bytes written."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from barsmith.llm.fixity import damaged_records
from barsmith.llm.warc import RecordReader, page_record, read_records

PAGES = [(i, f"http://x.org/{i}", f"<p>{i}</p>" * (i % 40)) for i in range(300)]
PAGES += [(900, None, None), (901, "a\r\nb", "one\r\n\r\ntwo\r\n\r\n"), (902, "", ""), (903, "u", "\r\n\r\nWARC/1.0\r\n\r\n"), (904, "é", "漢字" * 40000)]
PAGES += [(905, "same", "same")] * 2


def write(spark, pages, path):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    text = rows.select(page_record(F.col("page_id"), F.col("url"), F.col("html")))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(str(path))
    return read_records(spark, str(path))


def test_records_are_found_where_they_were_written(spark, tmp_path):
    records = write(spark, PAGES, tmp_path / "a").collect()
    (file,) = (tmp_path / "a").glob("*.gz")
    data = gzip.decompress(file.read_bytes())
    assert len(records) == len(PAGES)
    for r, (page_id, _, html) in zip(sorted(records, key=lambda r: r.offset), PAGES):
        record = data[r.offset : r.offset + r.length]
        assert record.endswith((html or "").encode()) and hashlib.sha256(record).hexdigest() == r.digest
        assert r.record_id == f"<urn:page:{page_id}>" and r.file == "part-00000"


def test_damage_is_located(spark, tmp_path):
    original = write(spark, PAGES, tmp_path / "a")
    copy = [p for p in PAGES if p[0] != 50]
    copy[10] = (10, "http://x.org/10", "changed")
    copy.insert(100, (7000, "new", "new"))
    found = damaged_records(original, write(spark, copy, tmp_path / "b")).select("record_id", "status").collect()
    assert sorted(map(tuple, found)) == [("<urn:page:10>", "changed"), ("<urn:page:50>", "missing"), ("<urn:page:7000>", "added")]
    assert damaged_records(original, write(spark, PAGES, tmp_path / "c")).count() == 0
    one_less = damaged_records(original, write(spark, PAGES[:-1], tmp_path / "d")).collect()
    assert [(r.record_id, r.status) for r in one_less] == [("<urn:page:905>", "missing")]


def test_empty_archive(spark, tmp_path):
    records = write(spark, PAGES[:3], tmp_path / "a")
    none = records.limit(0)
    assert damaged_records(none, none).count() == 0
    assert {r.status for r in damaged_records(records, none).collect()} == {"missing"}


@pytest.mark.parametrize("stated", [3, 40])
def test_reader_goes_on_after_a_wrong_length(stated):
    # The first header deliberately states a wrong length.
    head = "WARC/1.0\r\nWARC-Record-ID: <{}>\r\nContent-Length: {}"
    reader, out = RecordReader(), []
    for part in (head.format("a", stated), "hello", head.format("b", 2), "ok", head.format("c", 2), "ok"):
        out += reader.add(part.encode())
    out += reader.end()
    assert [r[0] for r in out] == ["<a>", "<b>", "<c>"]
