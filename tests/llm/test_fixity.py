"""Tests for the Merkle tree audit of WARC replicas, using synthetic archives and injected corruption."""

import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from tests.llm.corpus import collect_rows
from ticklane.llm import fixity
from ticklane.llm.fixity import build_trees, locate_corruption
from ticklane.llm.warc import inspect_records, scan_records

FAULT_COLUMNS = ("replica", "file", "offset", "fault", "good_replica")


def make_record(record_id, size=300, packed=False):
    block = random.Random(record_id).randbytes(size)
    digest = hashlib.sha256(block).hexdigest()
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:{record_id}>\r\nWARC-Block-Digest: sha256:{digest}"
    record = (
        f"{header}\r\nContent-Length: {size}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )
    return gzip.compress(record, mtime=0) if packed else record


def flip_bit(data, offset=-20):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def offsets(records):
    return [0, *accumulate(map(len, records))]


def replicas(tmp_path, **files_by_replica):
    for replica, files in files_by_replica.items():
        (tmp_path / replica).mkdir()
        for name, records in files.items():
            (tmp_path / replica / name).parent.mkdir(exist_ok=True)
            (tmp_path / replica / name).write_bytes(b"".join(records))
    return {replica: str(tmp_path / replica) for replica in files_by_replica}


@pytest.mark.parametrize("name", ["a b/plain%20.warc", "packed.warc.gz"])
def test_scan_finds_all_records_regardless_of_split_size(spark, tmp_path, name):
    records = [
        make_record(record_id, size, name.endswith("gz"))
        for record_id, size in enumerate([0, 900, 2_500_000, 70, 70])
    ]
    replica_dir = replicas(
        tmp_path,
        one={name: [*records, records[-1]], "empty.warc": [], "notes.txt": [b"x"]},
    )["one"]
    expected = [
        (
            name,
            offset,
            hashlib.sha256(data).hexdigest(),
            f"<urn:{records.index(data)}>",
            None,
            True,
        )
        for offset, data in zip(offsets(records), [*records, records[-1]])
    ]
    for range_bytes in (sum(map(len, records[:3])), 400_000):
        result = inspect_records(scan_records(spark, replica_dir, range_bytes))
        columns = ("file", "offset", "digest", "record_id", "target_uri", "is_intact")
        assert collect_rows(result, *columns) == sorted(expected, key=repr)


def test_identical_replicas_have_same_root_and_no_faults(spark, tmp_path):
    files = {
        "a.warc": [make_record(1), make_record(1)],
        "b.warc.gz": [make_record(2, packed=True)],
    }
    trees = build_trees(spark, replicas(tmp_path, one=files, two=files))
    assert trees.roots()["one"] == trees.roots()["two"] is not None
    assert locate_corruption(trees).isEmpty()


def test_traversal_visits_only_differing_branches(spark, tmp_path, monkeypatch):
    records = [make_record(record_id, 8_000, packed=True) for record_id in range(200)]
    corrupted = [*records[:150], flip_bit(records[150]), *records[151:]]
    files = {"a.warc.gz": records, "b.warc.gz": records}
    trees = build_trees(
        spark, replicas(tmp_path, one=files, two={**files, "b.warc.gz": corrupted})
    )
    node_counts, original_fn = [], fixity._differing
    monkeypatch.setattr(
        fixity,
        "_differing",
        lambda nodes, arg: node_counts.append(nodes.count()) or original_fn(nodes, arg),
    )
    faults = collect_rows(locate_corruption(trees), *FAULT_COLUMNS, "record_id")
    assert faults == [
        ("two", "b.warc.gz", offsets(records)[150], "damaged", "one", "<urn:150>")
    ]
    assert len(node_counts) == len(trees.levels) and node_counts[-1] <= 18


def test_classifies_damaged_missing_and_outvoted_records(spark, tmp_path):
    first = make_record(1)
    second = make_record(2)
    other = make_record(3)
    intact = dict.fromkeys(
        ["cut.warc", "lost.warc", "swapped.warc", "header.warc"], [first, second]
    )
    corrupted = {
        "cut.warc": [first, second[:-9]],
        "swapped.warc": [first, other],
        "header.warc": [flip_bit(first, 2), second],
        "extra.warc": [first],
    }
    assert collect_rows(
        locate_corruption(
            build_trees(spark, replicas(tmp_path, a=intact, b=intact, c=corrupted))
        ),
        *FAULT_COLUMNS,
    ) == [
        ("c", "cut.warc", len(first), "damaged", "a"),
        ("c", "extra.warc", 0, "outvoted", None),
        ("c", "header.warc", 0, "damaged", "a"),
        ("c", "lost.warc", 0, "missing", "a"),
        ("c", "lost.warc", len(first), "missing", "a"),
        ("c", "swapped.warc", len(first), "outvoted", "a"),
    ]


def test_ties_between_two_replicas(spark, tmp_path):
    replica_dirs = replicas(
        tmp_path,
        a={"x.warc": [make_record(1)], "y.warc": [make_record(3)]},
        b={"x.warc": [make_record(2)]},
    )
    assert collect_rows(
        locate_corruption(build_trees(spark, replica_dirs)), *FAULT_COLUMNS
    ) == [
        ("a", "x.warc", 0, "disputed", None),
        ("b", "x.warc", 0, "disputed", None),
        ("b", "y.warc", 0, "missing", "a"),
    ]


def test_empty_replicas(spark, tmp_path):
    trees = build_trees(spark, replicas(tmp_path, a={}, b={"empty.warc": []}))
    assert (
        trees.roots() == {"a": None, "b": None} and locate_corruption(trees).isEmpty()
    )
