"""Archives: exact round trips, revisits, odd pages."""

import base64
import hashlib
import io
import random

from samples import prose

from shoptide.llm import warc


def test_archive_round_trip():
    draw = random.Random(3)
    payloads = [prose(draw, words=draw.randint(0, 400)).encode() for _ in range(300)] + [b"", b"\r\n\r\n", b"x" * 2_000_000]
    for some in (payloads, payloads[:1], []):
        file = io.BytesIO()
        assert warc.write_archive(file, iter([warc.record(i, "http://a b\r\n/é", p, None) for i, p in enumerate(some)])) == len(some)
        file.seek(0)
        got = list(warc.read_archive(file))
        assert [b.partition(b"\r\n\r\n")[2] for _, b in got] == some
        if len(some) > 1:
            assert file.getvalue()[:4] == b"\x5d\x2a\x4d\x18"


def test_pages_come_back(spark, scratch_dir):
    html = {1: "<p>é</p>", 2: "same", 3: None, 4: "", 5: "same", 6: "same", 7: "\r\n\r\n", 8: "long " * 100_000}
    rows = [(i, None if i % 2 else f"http://x/{i}", h, "clash") for i, h in html.items()] + [(None, None, "lone", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3).write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: r for r in warc.archived_pages(spark, scratch_dir).collect()}
    assert len(got) == len(rows)
    for i, h in html.items():
        raw = (h or "").encode()
        assert got[i].payload_bytes == len(raw) and got[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        first = min(k for k, other in html.items() if (other or "") == (h or ""))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert warc.archived_pages(spark, scratch_dir).count() == 0
