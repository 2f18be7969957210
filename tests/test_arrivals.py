"""Tests for the manifest-based streaming file source. All downloads are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crowdside.sources.arrival_audit import audit_arrivals
from crowdside.sources.arrivals import ArrivalReader
from crowdside.sources.folder import find_last_file_number
from crowdside.sources.landing import (
    announce_strays,
    parse_landing_paths,
    write_landing_folder,
)
from crowdside.sources.listing import walk_files
from crowdside.streaming.runner import Run
from tests.support import create_df, utc, collect_sorted_values


class RecordingFileSystem:
    """Local file system wrapper that records the paths and selectors passed to it."""

    def __init__(self):
        self.system, self.asked = fs.LocalFileSystem(), []

    def __getattr__(self, name):
        def wrapper(target, **kwargs):
            self.asked += target if isinstance(target, list) else [target]
            return getattr(self.system, name)(target, **kwargs)

        return wrapper


def write_files_and_manifest(folder, collector, manifest_number, payload_ids):
    """Simulate a collector outside Spark: write the data files first, then their manifest."""
    data_paths = [
        f"feed=ratios/2024-01-02/0/1_{payload_id}_0.doc" for payload_id in payload_ids
    ]
    manifest_path = f"arrivals/{collector}/{manifest_number:010d}.txt"
    for path, text in [
        *zip(data_paths, map(str, payload_ids)),
        (manifest_path, "\n".join(data_paths)),
    ]:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)


def read_ids_per_task(reader, start, end):
    tasks = (reader.read(partition) for partition in reader.partitions(start, end))
    return [
        [int(raw.as_py()) for batch in task for raw in batch["raw_bytes"]]
        for task in tasks
    ]


def test_find_last_file_number_uses_logarithmic_probe_count():
    for last, last_known in [(0, 0), (1, 0), (2, 2), (5, 1), (1_000_000, 0)]:
        probes = []
        assert (
            find_last_file_number(lambda n: probes.append(n) or n <= last, last_known)
            == last
        )
        assert len(probes) <= 1 + 2 * (last - last_known).bit_length()


def test_incremental_batch_does_not_access_files_of_earlier_batches(tmp_path):
    for number in range(1, 21):
        write_files_and_manifest(tmp_path, "a", number, [number])
    reader = ArrivalReader({"uri": tmp_path.as_uri()})
    start_offset = reader.latestOffset()
    write_files_and_manifest(tmp_path, "a", 21, [21])
    reader.system = recording_fs = RecordingFileSystem()
    assert read_ids_per_task(reader, start_offset, reader.latestOffset()) == [[21]]

    (selector,) = (
        target for target in recording_fs.asked if not isinstance(target, str)
    )
    accessed_files = {
        Path(target).name for target in recording_fs.asked if isinstance(target, str)
    }
    assert (selector.base_dir, selector.recursive) == (f"{tmp_path}/arrivals", False)
    assert accessed_files == {"0000000021.txt", "0000000022.txt", "1_21_0.doc"}


def test_skewed_manifests_are_balanced_across_tasks(tmp_path):
    write_files_and_manifest(tmp_path, "large", 1, range(1000, 1400))
    for number in range(1, 101):
        write_files_and_manifest(
            tmp_path, "tiny", number, [2000 + number] * (number % 2)
        )
    reader = ArrivalReader({"uri": tmp_path.as_uri(), "tasks": "5"})
    ids_per_task = read_ids_per_task(reader, {}, reader.latestOffset())
    assert sorted(sum(ids_per_task, [])) == [*range(1000, 1400), *range(2001, 2101, 2)]
    assert len(ids_per_task) == 5 and max(map(len, ids_per_task)) <= 92


def test_rate_limited_batches_resume_after_restart_without_starving_collectors(
    tmp_path,
):
    for number in (1, 2, 3):
        write_files_and_manifest(tmp_path, "busy", number, [number, 10 * number])
    write_files_and_manifest(tmp_path, "quiet", 1, [7])
    options = {
        "uri": tmp_path.as_uri(),
        "filesPerBatch": "2",
        "markUri": f"{tmp_path}/mark",
    }
    offsets = [ArrivalReader(options).latestOffset() for _ in range(4)]
    assert offsets == [{"busy": number, "quiet": 1} for number in (1, 2, 3, 3)]


def test_invalid_manifest_lines_are_skipped_but_missing_files_raise(tmp_path):
    write_files_and_manifest(tmp_path, "a", 1, [1])
    with (tmp_path / "arrivals/a/0000000001.txt").open("a") as manifest:
        manifest.write("\r\n\n../../../x\nnotes\nfeed=ratios/2024-01-01/0/1_2_0.doc\n")

    def read(**options):
        return read_ids_per_task(
            ArrivalReader({"uri": tmp_path.as_uri(), **options}), {}, {"a": 1}
        )

    with pytest.raises(FileNotFoundError):
        read()
    assert read(ignoreMissingFiles="true") == read(since="2024-01-02") == [[1]]


def test_stream_delivers_late_empty_and_unlisted_files_exactly_once_across_a_failure(
    spark, tmp_path
):
    folder = str(tmp_path / "a landing")
    run = Run(str(tmp_path / "checkpoint"), files_per_batch=1)
    batches = []

    def write_landing_file(payload_id, day, content, collector):
        files_df = create_df(
            spark, "landing_files", [(payload_id, 1, "ratios", utc(day), content)]
        )
        write_landing_folder(files_df, folder, collector=collector)

    def run_stream(write_batch):
        run.start_arrivals(
            parse_landing_paths(run.read_arrivals(spark, folder), "raw_bytes"),
            write_batch,
        )

    def record_batch(batch_df):
        batches.append(collect_sorted_values(batch_df, "payload_id", "raw_bytes"))

    write_landing_file(1, "2024-01-09", b"x", "a")
    write_landing_file(2, "2024-01-09", b"", "a")
    with pytest.raises(StreamingQueryException):
        run_stream(lambda batch_df: 1 / 0 if batches else record_batch(batch_df))
    write_landing_file(3, "1999-01-01", b"late", None)
    for _ in range(2):
        announce_strays(spark, folder)
    run_stream(record_batch)
    assert batches == [[(1, b"x")], [(2, b"")], [(3, b"late")]]


def test_audit_reports_why_a_file_is_not_streamed(spark, tmp_path):
    folder = tmp_path / "a landing"
    for number, payload_ids in [(1, [1, 2]), (2, []), (3, [3]), (6, [4, 5])]:
        write_files_and_manifest(folder, "a", number, payload_ids)
    write_files_and_manifest(folder, "b", 1, [2, 5])
    write_files_and_manifest(folder, "late starter", 2, [6])
    (folder / "feed=ratios/2024-01-02/0/1_7_0.doc").write_bytes(b"")
    missing_path = "feed=ratios/2024-01-02/0/1_8_0.doc"
    old_path = "feed=ratios/2024-01-01/0/1_9_0.doc"
    (folder / "arrivals/b/0000000002.txt").write_text(
        f" {missing_path}\r\n\n{old_path}\nnotes\n../{missing_path}"
    )
    (folder / "arrivals/b/0000000003.txt.draft").write_text(
        missing_path.replace("_8_", "_7_")
    )

    audit_df = audit_arrivals(spark, str(folder), since=date(2024, 1, 2))
    assert collect_sorted_values(
        audit_df, "payload_id", "size", "status", "waiting_for"
    ) == [
        (1, 1, "announced", None),
        (2, 1, "repeated", None),
        (3, 1, "announced", None),
        (4, 1, "blocked", "arrivals/a/0000000004.txt"),
        (5, 1, "announced", None),
        (6, 1, "blocked", "arrivals/late starter/0000000001.txt"),
        (7, 0, "stray", None),
        (8, None, "missing", None),
    ]


def test_walk_files_distributes_subfolders_of_a_single_parent_across_tasks(
    spark, tmp_path
):
    visible_paths = [
        tmp_path / "top",
        *(tmp_path / f"trunk/{number}/file" for number in range(30)),
    ]
    for path in [*visible_paths, tmp_path / "trunk/_drafts/file", tmp_path / ".lock"]:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    files_df = walk_files(spark, fs.LocalFileSystem(), str(tmp_path))
    rows = collect_sorted_values(
        files_df.withColumn("task", F.spark_partition_id()), "path", "size", "task"
    )
    assert [row[:2] for row in rows] == sorted((str(path), 0) for path in visible_paths)
    assert len({task for _, _, task in rows}) > min(
        2, spark.sparkContext.defaultParallelism
    )
