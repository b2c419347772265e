"""Test WARC round trips and fixity audits of deliberately corrupted replicas."""

import gzip
import random
import shutil
from pathlib import Path

import pytest

from tests.llm.support import create_documents_df, prose
from tests.support import rows
from tillstream.llm.fixity import MerkleTrees
from tillstream.llm.warc import read_extents, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"
DATE = "2024-06-19T00:00:00Z"
EDGE_CASE_PAGES = [
    (None, None, None),
    (1, "http://a.example/é x\r\n", ""),
    (1, "http://a.example/é x\r\n", ""),
]


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(15)
    bodies = [
        "WARC/1.1\r\n\r\n\r\n\r\n",
        prose(rng, 9_000),
        *(prose(rng, 30) for _ in range(400)),
    ]
    return [
        *EDGE_CASE_PAGES,
        *(
            (page_id, f"http://a.example/{page_id}", html)
            for page_id, html in enumerate(bodies, 2)
        ),
    ]


@pytest.fixture(scope="module")
def primary(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "first copy"
    index_df = write_archives(
        create_documents_df(spark, pages, PAGE_SCHEMA), str(archive_dir), DATE
    )
    return archive_dir, {row.page_id: row for row in index_df.collect()}


def replicas(primary_dir: Path, root_dir: Path, *names: str) -> dict[str, str]:
    return {
        "primary": str(primary_dir),
        **{name: str(shutil.copytree(primary_dir, root_dir / name)) for name in names},
    }


def corrupt_record_byte(archive_dir: Path, record, byte_offset: int) -> None:
    content = bytearray((archive_dir / record.archive).read_bytes())
    content[record.offset + byte_offset] ^= 0xFF
    (archive_dir / record.archive).write_bytes(content)


def test_pages_round_trip_through_valid_gzip_archives(spark, pages, primary):
    archive_dir, index = primary
    extents = read_extents(spark, str(archive_dir), blocks=True).collect()
    assert sorted(extent.block.decode() for extent in extents) == sorted(
        html or "" for _, _, html in pages
    )
    assert {(row.archive, row.offset, row.length) for row in index.values()} <= {
        extent[:3] for extent in extents
    }
    assert {"", "http://a.example/%C3%A9%20x%0D%0A"} <= {
        extent.url for extent in extents
    }
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_archives(
            create_documents_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA),
            str(archive_dir),
            DATE,
        )


def test_audit_of_identical_replicas_reads_only_merkle_roots(
    spark, primary, tmp_path, monkeypatch
):
    trees = MerkleTrees.build(
        spark, replicas(primary[0], tmp_path, "mirror"), str(tmp_path / "trees")
    )
    depths_read = []
    original_level = MerkleTrees.level
    monkeypatch.setattr(
        MerkleTrees,
        "level",
        lambda self, depth: depths_read.append(depth) or original_level(self, depth),
    )
    assert trees.audit().isEmpty() and depths_read == [0]


def test_audit_reports_location_and_replica_for_each_corruption_type(
    spark, primary, tmp_path
):
    archive_dir, index = primary
    replica_paths = replicas(archive_dir, tmp_path, "mirror", "tape")
    corrupt_record_byte(tmp_path / "mirror", index[3], 50_000)
    corrupt_record_byte(tmp_path / "mirror", index[200], 0)
    # The gzip checksum does not cover the header timestamp, so this record remains valid.
    corrupt_record_byte(tmp_path / "tape", index[300], 5)
    with (tmp_path / "tape" / index[402].archive).open("r+b") as file:
        file.truncate(index[402].offset + 10)

    def make_finding(replica, page_id, status, repair_from, length=None):
        record = index[page_id]
        return (
            replica,
            record.archive,
            record.offset,
            length or record.length,
            record.url,
            status,
            repair_from,
        )

    assert rows(
        MerkleTrees.build(spark, replica_paths, str(tmp_path / "trees")).audit()
    ) == [
        make_finding("mirror", 3, "corrupt", "primary"),
        make_finding("mirror", 200, "corrupt", "primary"),
        make_finding("tape", 300, "diverged", "mirror"),
        make_finding("tape", 402, "corrupt", "mirror", length=10),
        make_finding("tape", 403, "missing", "mirror"),
    ]


def test_audit_handles_tied_valid_versions_and_empty_replicas(spark, tmp_path):
    record = write_archives(
        create_documents_df(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA),
        str(tmp_path / "one"),
        DATE,
    ).first()
    assert write_archives(
        create_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none"), DATE
    ).isEmpty()
    replica_paths = {
        **replicas(tmp_path / "one", tmp_path, "mirror"),
        "empty": str(tmp_path / "none"),
    }
    corrupt_record_byte(tmp_path / "mirror", record, 5)
    audit_df = MerkleTrees.build(spark, replica_paths, str(tmp_path / "trees")).audit()
    assert rows(audit_df, "replica", "status", "repair_from") == [
        ("empty", "missing", None),
        ("mirror", "diverged", None),
        ("primary", "diverged", None),
    ]
    empty_replicas = dict.fromkeys("ab", str(tmp_path / "none"))
    assert (
        MerkleTrees.build(spark, empty_replicas, str(tmp_path / "bare"))
        .audit()
        .isEmpty()
    )
