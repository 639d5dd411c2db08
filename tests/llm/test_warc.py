import gzip
import re
import shutil

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from duebook.llm import queries, warc_records
from duebook.llm.capture_index import IndexReader, url_key
from duebook.llm.definitions import ARCHIVED_RECORDS_SQL
from duebook.llm.task_files import SharedFolder
from duebook.llm.warc import WebArchive
from duebook.operators.frames import create_small_dataframe
from tests.llm.support import assert_matches_sql, add_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
HOT_URL = "http://hot.example.net/"
PAGES = [
    *((n, f"https://s{n % 7}.example.org/{n}", f"<p>page {n}</p>") for n in range(100)),
    *((n, HOT_URL, "<p>a copy</p>") for n in range(100, 160)),
    (160, None, None),
    (161, "no scheme", ""),
    # This URL and payload deliberately contain WARC headers and record delimiters.
    (162, "http://é.example/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (-5, "http://example.org/long", "😀" * 500_000),
    *[(163, "http://example.org/twice", "<p>a repeated row</p>")] * 2,
]


def make_urls_df(spark, *urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def folder(spread_spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    pages_df = create_small_dataframe(
        spread_spark, [*PAGES, (None, HOT_URL, "no id")], SCHEMA
    )
    pages_df = add_conflicting_columns(pages_df, "payload", "refers_to")
    WebArchive.write(pages_df, str(archive_dir), revisit_from_bytes=1, block_lines=4)
    return archive_dir


@pytest.fixture(scope="module")
def archive(spread_spark, folder):
    return WebArchive.open(spread_spark, str(folder))


def test_all_pages_round_trip(spread_spark, archive):
    urls_df = make_urls_df(
        spread_spark, "http://absent.example/", *(url for _, url, _ in PAGES)
    )
    rows = sorted(archive.read(archive.captures(urls_df)).collect())
    expected = [
        (page_id, url, (html or "").encode()) for page_id, url, html in sorted(PAGES)
    ]
    assert [(row.page_id, row.url, row.payload) for row in rows] == expected
    revisits = {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(100, 159), 159)


def test_writes_standard_warc_files_with_deduplicated_payloads(folder):
    record_types, payload_count = [], 0
    for file in folder.glob("records/*"):
        remaining = gzip.decompress(file.read_bytes())
        payload_count += remaining.count(b"a copy")
        while remaining:
            header = remaining[: remaining.index(b"\r\n\r\n") + 4].decode("ascii")
            assert header.startswith("WARC/1.1\r\n")
            record_types += re.findall(r"\nWARC-Type: (\w+)", header)
            remaining = remaining[
                len(header) + int(re.search(r"Content-Length: (\d+)", header)[1]) + 4 :
            ]
    assert (
        record_types.count("response"),
        record_types.count("revisit"),
        payload_count,
    ) == (len(PAGES) - 59, 59, 1)


def test_index_lookup_reads_few_blocks_and_hot_url_spans_shards(archive):
    reader = IndexReader(archive.index)
    lines = list(reader.find(""))
    assert lines == sorted(lines) and len(lines) == len(PAGES)
    assert len(list(reader.blocks("org,example,s3)/10 "))) <= 2
    assert len({block.file for block in reader.blocks("net,example,hot)/ ")}) > 1


def test_url_prefix_lookup_returns_matching_pages(spread_spark, archive):
    urls_df = make_urls_df(
        spread_spark, "http://www.S1.example.org/", "http://s1.example.org/1"
    )
    captures = archive.captures(urls_df, below=True).collect()
    assert sorted(row.page_id for row in captures) == list(range(1, 100, 7))


def test_url_key_reverses_host(spark):
    expected_keys = {
        "https://user@www.Example.org:443/A?b#c": "org,example)/A?b",
        "http://a.b.c:8080": "c,b,a:8080)/",
        "http://a/x y": "a)/x%20y",
        None: ")/",
    }
    assert (
        dict(
            make_urls_df(spark, *expected_keys)
            .select("url", url_key(col("url")))
            .collect()
        )
        == expected_keys
    )


def test_detects_corrupt_records(spark, folder, tmp_path):
    corrupt_dir = shutil.copytree(folder, tmp_path / "copy")
    for file in corrupt_dir.glob("records/*"):
        # Deliberately corrupt the file by reversing its bytes.
        file.write_bytes(file.read_bytes()[::-1])
    archive = WebArchive.open(spark, str(corrupt_dir))
    with pytest.raises(PythonException):
        archive.read(archive.captures(make_urls_df(spark, None))).collect()
    with pytest.raises(warc_records.CorruptRecordError):
        warc_records.parse_record(warc_records.render_record({}, b"content")[:-6])


def test_failed_write_leaves_no_file_at_final_path(tmp_path):
    shared_folder = SharedFolder(tmp_path.as_uri())
    with pytest.raises(InterruptedError), shared_folder.create("part.gz") as file:
        file.append(b"half")
        raise InterruptedError
    assert not (tmp_path / "part.gz").exists()
    with shared_folder.create("part.gz") as file:
        _ = file.append(b"one")
        second_range = file.append(b"two")
    assert shared_folder.read(second_range) == b"two"


def test_empty_input_creates_empty_archive(spark, tmp_path):
    archive = WebArchive.write(create_small_dataframe(spark, [], SCHEMA), str(tmp_path))
    assert archive.read(archive.captures(make_urls_df(spark, HOT_URL))).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample_dir), ARCHIVED_RECORDS_SQL, sample_dir
    )
