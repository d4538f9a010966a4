"""Archives of made-up pages: a round trip, and the file format by hand."""

import base64
import glob
import gzip
import hashlib
import random

import pytest

from tripleframe.llm import archives


def expected_rows(pages, min_bytes):
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    for page_id, _, html in pages:
        data = (html or "").encode()
        again = len(data) >= min_bytes and page_id != first.get(html or "", page_id)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        yield page_id, len(data), digest, "revisit" if again else "response", first[html or ""] if again else None


@pytest.mark.parametrize("min_bytes", [0, 6])
def test_pages_survive_a_round_trip(spark, min_bytes):
    rng = random.Random(2)
    parts = ["\r\n", "\r", "\n", "\r\n\r\n", "é", "🙂", "<p>", "WARC/1.1\r\n", "Content-Length: 3\r\n\r\n"]
    pages = [(i, f"http://x.example/{i} a\r\nb" if i % 7 else None, "".join(rng.choices(parts, k=rng.randint(0, 5)))) for i in range(400)]
    pages += [(900, "u", None), (901, "u", ""), (902, "v", "long " * 200_000), (903, "w", "long " * 200_000), (None, "n", "no id"), (5, *pages[5][1:])]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    found = archives.archive_pages(frame, min_bytes)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected_rows(pages, min_bytes), key=repr)
    assert archives.archive_pages(frame.limit(0)).count() == 0


def test_records_follow_the_format(spark, tmp_path):
    pages = spark.createDataFrame([(2, "http://b.example/", "same"), (1, "http://a.example/", "same")], "page_id long, url string, html string")
    archives.write_archives(pages.coalesce(1), str(tmp_path / "out"))
    data = b"".join(gzip.open(f).read() for f in glob.glob(str(tmp_path / "out/*.gz")))
    records = {}
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[size:size + 4] == b"\r\n\r\n"
        records[fields["WARC-Type"]] = fields, data[:size]
        data = data[size + 4:]
    response, revisit = records["response"], records["revisit"]
    assert response[1].endswith(b"\r\n\r\nsame") and revisit[1].endswith(b"\r\n\r\n")
    assert revisit[0]["WARC-Refers-To"] == response[0]["WARC-Record-ID"]
    assert revisit[0]["WARC-Refers-To-Target-URI"] == "http://a.example/"
    assert response[0]["WARC-Payload-Digest"] == revisit[0]["WARC-Payload-Digest"]
