"""Folders of dump files: compression, paths, odd lines and damaged files."""

from __future__ import annotations

import gzip
import lzma

import pyarrow as pa

from attention_curves.sources import dump_folder
from attention_curves.sources.dump_folder import read_dump_folder

TEXT = "en Øre 1 0\n\n two  spaces \r\nlast without end".encode()
LINES = ["en Øre 1 0", "", " two  spaces \r", "last without end"]


def _write(root, name: str, data: bytes) -> None:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_compression_makes_no_difference(spark, tmp_path):
    month = "2014/2014-03/pagecounts-20140305-"
    _write(tmp_path, month + "010000", TEXT)
    _write(tmp_path, month + "020000.gz", gzip.compress(TEXT[:20]) + gzip.compress(TEXT[20:]))
    _write(tmp_path, month + "030000.xz", lzma.compress(TEXT))
    _write(tmp_path, month + "040000", b"")
    _write(tmp_path, "2014/2014-03/deeper/pagecounts-20140305-050000", TEXT)
    _write(tmp_path, "2014/2014-03/projectcounts-20140305-050000", TEXT)
    df = read_dump_folder(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() > 4
    rows = sorted(map(tuple, df.collect()))
    assert rows == [(month + name, n, line) for name in ("010000", "020000.gz", "030000.xz") for n, line in enumerate(LINES, 1)]
    assert read_dump_folder(spark, str(tmp_path), "2013/*").count() == 0
    assert read_dump_folder(spark, str(tmp_path), None).count() == 5 * len(LINES)


def test_damaged_files_are_left_out_whole(spark, tmp_path):
    long = b"".join(b"en Page%d 1 0\n" % i for i in range(100_000))
    _write(tmp_path, "a.gz", gzip.compress(long)[:-2000])  # deliberately cut short for the test
    _write(tmp_path, "b.xz", b"no XZ data")
    _write(tmp_path, "c", long)
    found = read_dump_folder(spark, str(tmp_path), "*").groupBy("file_name").count().collect()
    assert [tuple(r) for r in found] == [("c", 100_000)]


def test_files_are_decompressed_once(tmp_path, monkeypatch):
    opened, open_dump = [], dump_folder.open_dump
    monkeypatch.setattr(dump_folder, "open_dump", lambda path: opened.append(path) or open_dump(path))
    monkeypatch.setattr(dump_folder, "BUFFERED", 1000)  # less than the file holds
    _write(tmp_path, "a.xz", lzma.compress(b"en Page 1 0\n" * 500))
    _write(tmp_path, "b.gz", gzip.compress(TEXT)[:-9])  # deliberately cut short for the test
    paths = [f"file:{tmp_path / name}" for name in ("a.xz", "b.gz", "gone")]
    batches = [*dump_folder._lines([pa.RecordBatch.from_arrays([pa.array(paths), pa.array(["a", "b", "c"])], names=["path", "file_name"])])]
    assert [(b.column("file_name")[0].as_py(), b.num_rows) for b in batches] == [("a", 500)]
    assert opened == paths
