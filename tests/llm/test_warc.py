import base64
import gzip
import hashlib
import time
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerstar.llm import warc
from ledgerstar.llm.warc import archived_pages, read_warc, write_warc
from ledgerstar.operators.publishing import PUBLISH_MODE_KEY

PAGES_SCHEMA = "page_id long, url string, html string, payload string"


def record(block):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def make_expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def test_sample_pages_round_trip(spark, sample_dir):
    first_id_by_html, expected = {}, []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        expected.append(
            make_expected_record(
                page["page_id"], page["html"], first_id_by_html.get(page["html"])
            )
        )
        first_id_by_html.setdefault(page["html"], page["page_id"])
    assert sorted(map(tuple, archived_pages(spark, sample_dir).collect())) == expected


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    # Synthetic data: a page containing a nested archive, and a URL that attempts header injection.
    nested = record(b"inner").decode() * 3
    long_page = "é" * 3_000_000
    rows = [
        (5, "u", nested),
        (2, "u\r\nContent-Length: 0\r\n\r\n", nested),
        (None, "u", nested),
        (3, None, None),
    ]
    rows += [
        (4, "u", ""),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (7, "u" * 2_000_000, long_page),
        (8, "u", "\r\n\r\n"),
    ]
    spark.createDataFrame(
        [(*row, "extra") for row in rows], PAGES_SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        make_expected_record(2, nested),
        make_expected_record(5, nested, 2),
        make_expected_record(None, nested, 2),
        make_expected_record(3, ""),
    ]
    expected += [
        make_expected_record(4, "", 3),
        *[make_expected_record(6, "twice")] * 2,
        make_expected_record(7, long_page),
        make_expected_record(8, "\r\n\r\n"),
    ]
    actual = archived_pages(spark, str(tmp_path), f"{tmp_path}/crawl 100%").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("compress", [False, True])
def test_output_is_readable_by_independent_parser(spark, tmp_path, compress):
    pages = [
        (1, "u", "tiny", ""),
        (2, "u", "tiny", ""),
        (3, "u", "large enough", ""),
        (4, "u", "large enough", ""),
    ]
    files_df = write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        f"{tmp_path}/out",
        min_revisit_bytes=5,
        compress=compress,
    )
    actual = {}
    for path, count in files_df.collect():
        with (gzip.open if compress else open)(path, "rb") as archive:
            for _ in range(count):
                assert archive.readline() == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().strip().split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                payload = archive.read(int(headers["Content-Length"])).partition(
                    b"\r\n\r\n"
                )[2]
                assert archive.read(4) == b"\r\n\r\n"
                actual[int(headers["Page-ID"])] = headers["WARC-Type"], payload
            assert archive.read() == b""
    assert actual == {
        1: ("response", b"tiny"),
        2: ("response", b"tiny"),
        3: ("response", b"large enough"),
        4: ("revisit", b""),
    }
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), f"{tmp_path}/out")


def test_nested_records_are_ignored_in_every_split(spark, tmp_path):
    # Synthetic data: complete archives as payloads, one of which ends exactly where its outer record does.
    inner = [record(b"decoy %d" % i) for i in range(12)]
    blocks = [
        b"first",
        b"".join(inner),
        b"",
        b"".join(inner)[:-4],
        b"".join(map(gzip.compress, inner)),
        b"last",
    ] * 2
    records_by_file = {
        "a.warc": [record(block) for block in blocks],
        "b.warc.gz": [gzip.compress(record(block), 0) for block in blocks],
    }
    expected = []
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(b"".join(records))
        expected += [
            (name, offset, block)
            for offset, block in zip([0, *accumulate(map(len, records))], blocks)
        ]
    for split_bytes in (301, 1 << 20):
        rows = read_warc(spark, str(tmp_path), split_bytes).collect()
        assert (
            sorted(
                (row.path.rpartition("/")[2], row.offset, row.payload) for row in rows
            )
            == expected
        )


def test_corrupt_records_are_reported_as_damaged(spark, tmp_path):
    # Synthetic data: truncated archives, and a file that is not a valid archive.
    valid_record = record(b"x" * 500)
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:-9]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    rows = read_warc(spark, str(tmp_path), split_bytes=600).collect()
    assert sorted(
        (row.path.rpartition("/")[2], row.offset, row.record_type) for row in rows
    ) == [
        ("cut.warc", 0, "resource"),
        ("cut.warc", len(valid_record), "damaged"),
        ("cut.warc.gz", 0, "resource"),
        ("cut.warc.gz", len(gzip.compress(valid_record)), "damaged"),
        ("junk.warc", 0, "damaged"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("method", ["rename", "marker"])
def test_interrupted_write_is_not_published_and_can_be_retried(
    spark, tmp_path, monkeypatch, method
):
    session = spark.newSession()
    output_dir = f"{tmp_path}/archives"
    session.conf.set(PUBLISH_MODE_KEY, method)
    pages_df = session.range(0, 40, numPartitions=4).selectExpr(
        "id page_id", "'u' url", "string(id) html"
    )

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patched.setattr(
            warc,
            "chain",
            lambda *args: (_ for _ in ()).throw(
                ConnectionError("stopped for the test")
            ),
        )
        write_warc(pages_df, output_dir)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|not published"):
        read_warc(session, output_dir)
    files = write_warc(pages_df, output_dir).collect()
    assert read_warc(session, output_dir).count() == 40 and all(
        Path(file.path).is_file() for file in files
    )


@pytest.mark.parametrize(
    "filler", ["WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 5\r\n"]
)
def test_payload_with_repeated_magic_bytes_is_read_in_linear_time(
    spark, tmp_path, filler
):
    # Synthetic data: 4 MB of repeated text that looks like the start of a record.
    html = filler * (4_000_000 // len(filler))
    pages_df = spark.createDataFrame(
        [(1, "u", html), (2, "v", "plain")], "page_id long, url string, html string"
    )
    write_warc(pages_df, f"{tmp_path}/archives", compress=False)
    start = time.monotonic()
    payloads = [
        row.payload for row in read_warc(spark, f"{tmp_path}/archives").collect()
    ]
    assert (
        sorted(payloads) == [html.encode(), b"plain"] and time.monotonic() - start < 60
    )
