"""Copying remote files into storage every worker can read, and checking files.

The work runs on the executors, spread over tasks by URL, so no single machine handles
every file and each file is copied once.  A copy is streamed to a hidden temporary name
next to its target and renamed when it is complete, so a target is either whole or absent,
also when a task is retried.  A gzip file is unpacked on the way, without keeping the text: one that
was cut off or damaged is found before its hour is ranked, and is not put in place.

Sources can be ``http(s)://`` URLs or anything :class:`viewrank.sources.filesystems.Storage` opens.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame

from viewrank.sources.filesystems import Storage

_CHUNK = 8 * 1024 * 1024
_UNPACKED = 4 * 1024 * 1024  # unpacked bytes held at once

STAGED_DDL = "url STRING, datetime STRING, status STRING, bytes BIGINT, path STRING"
PROBED_DDL = "exists BOOLEAN, bytes BIGINT, file_time TIMESTAMP_NTZ"


class GzipCheck:
    """Follows the bytes of a gzip file and tells whether it is whole."""

    def __init__(self):
        self._member = None
        self._sound, self._some = True, False

    def feed(self, data: bytes) -> None:
        while data and self._sound:
            if self._member is None:  # files can hold several members, one after the other
                if self._some and not data.strip(b"\0"):
                    return  # padding
                self._member, self._some = zlib.decompressobj(31), True
            try:
                self._member.decompress(data, _UNPACKED)
            except zlib.error:
                self._sound = False
                return
            if self._member.eof:
                data, self._member = self._member.unused_data, None
            else:
                data = self._member.unconsumed_tail

    @property
    def whole(self) -> bool:
        return self._sound and self._some and self._member is None


def _open_source(url: str, storage: Storage):
    """An open binary stream for ``url``, or None when it does not exist."""
    if urlparse(url).scheme in ("http", "https"):
        import urllib.error
        import urllib.request

        try:
            return urllib.request.urlopen(url, timeout=600)
        except urllib.error.HTTPError as err:
            if err.code == 404:
                return None
            raise
    from pyarrow import fs

    filesystem, path = storage.open(url)
    if filesystem.get_file_info(path).type != fs.FileType.File:
        return None
    return filesystem.open_input_stream(path, compression=None)


def _copy_one(url: str, target_dir: str, storage: Storage) -> tuple[str, int | None, str | None]:
    source = _open_source(url, storage)
    if source is None:
        return "missing", None, None
    filesystem, directory = storage.open(target_dir)
    filesystem.create_dir(directory, recursive=True)
    name = os.path.basename(urlparse(url).path)
    temporary = f"{directory.rstrip('/')}/.{name}.{uuid.uuid4().hex}.tmp"
    size, declared = 0, getattr(source, "length", None)  # an HTTP response knows how much is to come
    check = GzipCheck() if name.endswith(".gz") else None
    try:
        with source, filesystem.open_output_stream(temporary, compression=None) as out:
            while chunk := source.read(_CHUNK):
                out.write(chunk)
                size += len(chunk)
                if check:
                    check.feed(chunk)
        if declared is not None and size != declared:
            raise OSError(f"{url}: {size} of {declared} bytes arrived")
        if check and not check.whole:
            filesystem.delete_file(temporary)
            return "damaged", size, None
        filesystem.move(temporary, f"{directory.rstrip('/')}/{name}")
    except BaseException:
        try:
            filesystem.delete_file(temporary)
        except OSError:
            pass
        raise
    return "copied", size, f"{target_dir.rstrip('/')}/{name}"


def _tasks(df: DataFrame, parallelism: int | None) -> int:
    return parallelism or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stage_files(manifest: DataFrame, target_dir: str, parallelism: int | None = None) -> DataFrame:
    """Copy every ``url`` of ``manifest`` (with its ``datetime``) into ``target_dir``.

    Returns one row per URL: ``url, datetime, status, bytes, path``, where status is ``copied``,
    ``missing`` or ``damaged`` (a gzip file that can't be read to its end).  Other I/O errors fail the
    task, which Spark retries.  ``parallelism`` is the number of copy tasks.
    """
    storage = Storage.of(manifest.sparkSession)

    def copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(url, key, *_copy_one(url, target_dir, storage)) for url, key in zip(batch["url"], batch["datetime"])]
            yield pd.DataFrame(rows, columns=["url", "datetime", "status", "bytes", "path"]).astype({"bytes": "Int64"})

    tasks = _tasks(manifest, parallelism)
    return manifest.select("url", "datetime").repartition(tasks, "url").mapInPandas(copy_batches, STAGED_DDL)


def _with_columns(manifest: DataFrame, ddl: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.schema.fields), ddl])


def probe_files(manifest: DataFrame, path_col: str, parallelism: int | None = None) -> DataFrame:
    """``manifest`` with ``exists``, ``bytes`` and ``file_time`` (last change, in UTC) of the file named in ``path_col``."""
    storage = Storage.of(manifest.sparkSession)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            exists, sizes, times = [], [], []
            for uri in batch[path_col]:
                info = None
                if uri is not None:
                    filesystem, path = storage.open(uri)
                    info = filesystem.get_file_info(path)
                found = info is not None and info.type == fs.FileType.File
                exists.append(found)
                sizes.append(info.size if found else None)
                times.append(pd.Timestamp(info.mtime_ns, unit="ns").floor("us") if found and info.mtime_ns else pd.NaT)
            times = pd.Series(times, index=batch.index, dtype="datetime64[us]")
            yield batch.assign(exists=exists, bytes=pd.array(sizes, dtype="Int64"), file_time=times)

    tasks = _tasks(manifest, parallelism)
    return manifest.repartition(tasks, path_col).mapInPandas(probe, _with_columns(manifest, PROBED_DDL))


def check_files(manifest: DataFrame, path_col: str, parallelism: int | None = None) -> DataFrame:
    """``manifest`` with ``readable``: the file exists and, if it is a gzip file, is whole."""
    storage = Storage.of(manifest.sparkSession)

    def whole(uri: str | None) -> bool:
        source = _open_source(uri, storage) if uri else None
        if source is None:
            return False
        with source:
            if not urlparse(uri).path.endswith(".gz"):
                return True
            check = GzipCheck()
            while chunk := source.read(_CHUNK):
                check.feed(chunk)
        return check.whole

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(readable=[whole(uri) for uri in batch[path_col]])

    tasks = _tasks(manifest, parallelism)
    return manifest.repartition(tasks, path_col).mapInPandas(run, _with_columns(manifest, "readable BOOLEAN"))
