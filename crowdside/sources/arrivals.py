"""Arrival manifests, which collectors use to announce landed files.

Each collector numbers its manifests consecutively from 1 and publishes each one atomically, after
the files it lists have been written. Each line is a file path relative to the landing folder.
Manifests are stored at::

    <folder>/arrivals/<collector>/0000000001.txt

``ArrivalSource`` streams the announced files. Its offset is the last manifest number per collector,
so micro-batches need no file listing or per-file state, and late-arriving files are never dropped.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from crowdside.sources.folder import (
    Folder,
    TemporaryFolder,
    find_last_file_number,
    read_bytes,
)

ARRIVALS = "arrivals"

_FILES_PER_MANIFEST = 10_000
_BATCH_BYTES = 8 << 20

# Bounds on manifest bytes per task, equivalent to between a few dozen and 2,000 files.
_LEAST_TASK_BYTES = 2 << 10
_MOST_TASK_BYTES = 128 << 10

Offset = dict[str, int]


def publish_manifests(paths_df: DataFrame, folder: str, collector: str) -> None:
    """Publish a column of paths relative to ``folder`` as the next manifests of ``collector``.

    Manifests are written on the executors. Each collector must have only one writer at a time.
    """
    spark = paths_df.sparkSession
    manifest_dir = Folder(spark, f"{folder}/{ARRIVALS}/{collector}")
    with TemporaryFolder(spark, manifest_dir / "_drafts") as staging_dir:
        paths_df.write.option("maxRecordsPerFile", _FILES_PER_MANIFEST).text(
            staging_dir.path, "none"
        )
        numbers = count(
            find_last_file_number(
                lambda number: manifest_dir.exists(_manifest_filename(number))
            )
            + 1
        )
        for name in staging_dir.list(""):
            if name.startswith("part-") and staging_dir.size(name):
                manifest_dir.rename(
                    (staging_dir / name).removeprefix(manifest_dir / ""),
                    _manifest_filename(next(numbers)),
                )


class ArrivalSource(DataSource):
    """Streaming source of ``path`` and ``raw_bytes`` for every announced file, even empty ones.

    Takes the landing folder's ``uri`` and the following options:

    * ``tasks``: target number of tasks per micro-batch;
    * ``since``: earliest day to read files from;
    * ``catchUp``: only process manifests that exist at startup;
    * ``filesPerBatch``: soft limit on files per micro-batch; manifests are never split across
      batches. Spark does not pass a restarted query's offset to the source, so the source
      persists it in the file at ``markUri``;
    * ``ignoreMissingFiles``: skip announced files that no longer exist instead of failing.
    """

    @classmethod
    def name(cls) -> str:
        return "crowdside_arrivals"

    def schema(self) -> str:
        return "path string, raw_bytes binary"

    def streamReader(self, schema: object) -> ArrivalReader:
        return ArrivalReader(self.options)


class ArrivalReader(DataSourceStreamReader):
    """Plans micro-batches from new manifests' sizes; tasks read the manifests and their files."""

    def __init__(self, options: dict[str, str]):
        self.system, self.root = fs.FileSystem.from_uri(options["uri"])
        self._tasks = int(options.get("tasks", 1))
        self._since = options.get("since", "")
        self._catches_up = options.get("catchUp") == "true"
        self._ignores_missing = options.get("ignoreMissingFiles") == "true"
        self._limit = int(options.get("filesPerBatch", 0))
        self._mark = options.get("markUri")
        self._published: Offset | None = None

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        if self._published is None or not self._catches_up:
            self._published = self._last_manifests(self._published or {})
        if not self._mark:
            return self._published
        filesystem, offset_path = fs.FileSystem.from_uri(self._mark)
        saved_offset = (
            json.loads(read_bytes(filesystem, offset_path))
            if filesystem.get_file_info(offset_path).is_file
            else {}
        )
        offset = self._one_batch_after(saved_offset) if self._limit else self._published
        if offset != saved_offset:
            with filesystem.open_output_stream(
                tmp_path := f"{offset_path}.{uuid.uuid4().hex}"
            ) as stream:
                stream.write(json.dumps(offset).encode())
            filesystem.move(tmp_path, offset_path)
        return offset

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        """Split the concatenated new manifests into equal byte ranges, one per partition."""
        paths = [
            self._path(c, n + 1) for c in end for n in range(start.get(c, 0), end[c])
        ]
        manifests = self.system.get_file_info(paths)
        if missing_paths := [
            manifest.path for manifest in manifests if not manifest.is_file
        ]:
            raise FileNotFoundError(missing_paths[0])
        split_size = math.ceil(
            sum(manifest.size for manifest in manifests) / self._tasks
        )
        split_size = min(max(split_size, _LEAST_TASK_BYTES), _MOST_TASK_BYTES)
        ranges_by_task, byte_offset = {}, 0
        for manifest in manifests:
            for task in range(
                byte_offset // split_size,
                math.ceil((byte_offset + manifest.size) / split_size),
            ):
                byte_range = range(
                    task * split_size - byte_offset,
                    (task + 1) * split_size - byte_offset,
                )
                ranges_by_task.setdefault(task, []).append((manifest.path, byte_range))
            byte_offset += manifest.size
        return [InputPartition(ranges) for ranges in ranges_by_task.values() or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = {"path": [], "raw_bytes": []}, 0
        for path in self._files(partition.value):
            if self._ignores_missing and not self.system.get_file_info(path).is_file:
                continue
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(buffer)
                buffer, n_bytes = {"path": [], "raw_bytes": []}, 0
            buffer["path"].append(path)
            buffer["raw_bytes"].append(content := read_bytes(self.system, path))
            n_bytes += len(content)
        if buffer["path"]:
            yield pa.record_batch(buffer)

    def _files(self, ranges: list[tuple[str, range]]) -> Iterator[str]:
        """Yield paths from manifest lines that start in ``ranges``, skipping non-document paths."""
        for manifest_path, byte_range in ranges:
            line_start = 0
            for line in read_bytes(self.system, manifest_path).splitlines(
                keepends=True
            ):
                segments = line.decode(errors="replace").strip().split("/")
                is_document = len(segments) == 4 and ".." not in segments
                if (
                    line_start in byte_range
                    and is_document
                    and segments[1] >= self._since
                ):
                    yield "/".join([self.root, *segments])
                line_start += len(line)

    def _last_manifests(self, known_offset: Offset) -> Offset:
        def find_last_number(collector: str) -> int:
            def exists(number: int) -> bool:
                return self.system.get_file_info(self._path(collector, number)).is_file

            return find_last_file_number(exists, known_offset.get(collector, 0))

        selector = fs.FileSelector(f"{self.root}/{ARRIVALS}", allow_not_found=True)
        collectors = {
            entry.base_name
            for entry in self.system.get_file_info(selector)
            if not entry.is_file
        }
        last_numbers = {
            collector: find_last_number(collector)
            for collector in sorted(collectors | known_offset.keys())
        }
        return {
            collector: number for collector, number in last_numbers.items() if number
        }

    def _one_batch_after(self, start_offset: Offset) -> Offset:
        """Return the next batch's end offset, reading collectors round-robin to avoid starvation."""
        offset, n_files = dict(start_offset), 0
        while n_files < self._limit:
            pending_collectors = [
                c for c, last in self._published.items() if offset.get(c, 0) < last
            ]
            if not pending_collectors:
                break
            for collector in pending_collectors:
                offset[collector] = offset.get(collector, 0) + 1
                manifest = read_bytes(
                    self.system, self._path(collector, offset[collector])
                )
                n_files += len(manifest.splitlines())
        return dict(sorted(offset.items()))

    def _path(self, collector: str, number: int) -> str:
        return f"{self.root}/{ARRIVALS}/{collector}/{_manifest_filename(number)}"


def _manifest_filename(number: int) -> str:
    return f"{number:010d}.txt"
