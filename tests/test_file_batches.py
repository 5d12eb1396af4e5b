"""Check that Python processes file contents in small batches, regardless of the number of files per task."""

import tracemalloc

import pyarrow as pa

from starloom.sources import task_files
from starloom.sources.stores import FileStore


def test_files_are_written_in_batches_of_bounded_size(spark, tmp_path, monkeypatch):
    write_files = task_files.write_files
    oversized_count = spark.sparkContext.accumulator(0)

    def write_files_spy(root, batches):
        for batch in batches:
            oversized_count.add(int(batch.nbytes > 2 * 2**20))
            yield from write_files(root, [batch])

    monkeypatch.setattr(task_files, "write_files", write_files_spy)
    objects_df = spark.range(200).selectExpr(
        "'site/' || id AS object_key", "repeat('x', 100000) AS content"
    )
    FileStore(spark, str(tmp_path)).write(objects_df, tasks=1)
    assert oversized_count.value == 0
    assert [file.stat().st_size for file in (tmp_path / "site").iterdir()] == [
        100_000
    ] * 200


def test_file_listing_memory_stays_bounded_as_site_history_grows(tmp_path):
    def measure_peak_bytes(site, days):
        missing = {
            f"{site}/archive/batch_date={day}/run_id=r/{name}.csv"
            for day in range(days)
            for name in range(100)
        }
        for key in missing:
            (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / key).touch()
        prefixes = [pa.record_batch({"prefix": [site]})]
        tracemalloc.start()
        try:
            for batch in task_files.list_files(f"file:{tmp_path}", prefixes):
                for key in batch["object_key"].to_pylist():
                    missing.remove(key)
            assert not missing
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    short_history_peak = measure_peak_bytes("young", 50)
    long_history_peak = measure_peak_bytes("old", 200)
    assert long_history_peak < 1.5 * short_history_peak
