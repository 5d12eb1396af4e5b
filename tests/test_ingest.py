"""Tests for ingesting CSV files into staging. All file contents are synthetic, and some are intentionally malformed."""

import hashlib
import json
import random
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from starloom.plans.landing_audit import audit_archived_files, write_ingest_manifests
from starloom.sources.literals import create_literal_df
from starloom.sources.stores import FileStore, TableStore
from starloom.sources.strict_csv import split_into_records, with_fields
from starloom.tables import TEXT
from tests.helpers import at, day, collect_multiset, uid


def usage_csv(*durations):
    return "header\n" + "".join(
        f"{uid(n)},,,f1,2026-03-01 12:00:00,{n}\n" for n in durations
    )


def tenants_csv(*names):
    return "header\r\n" + "".join(f"{uid('t').upper()},{name},,,\r\n" for name in names)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def manifests(root):
    return [
        json.loads(path.read_text())
        for path in sorted(Path(root).glob("*/manifests/batch_date=*/run_id=*.json"))
    ]


def record(root, batch_day, files, run_id="run", archived=None):
    """Write a site ``a`` manifest for ``files`` (path to content) and write ``archived`` files to the run's archive."""
    entries = [
        dict(
            s3_key=f"a/incoming/batch_date={day(batch_day)}/{path}",
            relative_path=path,
            sha256=sha256(content),
        )
        for path, content in files.items()
    ]
    objects = {
        f"a/manifests/batch_date={day(batch_day)}/run_id={run_id}.json": json.dumps(
            dict(files=entries), indent=2
        )
    }
    for path, content in (archived or {}).items():
        objects[f"a/archive/batch_date={day(batch_day)}/run_id={run_id}/{path}"] = (
            content
        )
    for key, content in objects.items():
        Path(root, key).parent.mkdir(parents=True, exist_ok=True)
        Path(root, key).write_bytes(content.encode())


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "landing area")


@pytest.mark.parametrize("longest_record", [10_000, 60])
def test_small_block_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, longest_record
):
    monkeypatch.setattr("starloom.sources.stores.BLOCK_BYTES", 23)
    monkeypatch.setattr("starloom.sources.stores._BLOCKS_PER_TASK", 200)
    monkeypatch.setattr("starloom.sources.strict_csv.MAX_RECORD_BYTES", longest_record)
    rng = random.Random(5)
    fragments = ["a", "é", ",", '"', '""', "\n", "\r\n", "\r", "x" * 40]
    texts = [
        "",
        "h\n,,,1\r",
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(60)),
    ]
    df = create_literal_df(
        spark,
        [(f"s/{n}", text) for n, text in enumerate(texts)],
        dict(object_key=TEXT, content=TEXT),
    )
    file_store = FileStore(spark, str(tmp_path))
    file_store.write(df)
    with ExitStack() as stack:
        from_files, from_table = (
            store.objects(F.lit(True), stack)
            for store in (file_store, TableStore(df, "table"))
        )
        assert collect_multiset(from_files.measures) == collect_multiset(
            from_table.measures
        )
        blockwise_df, whole_file_df = (
            objects.records(df.select("object_key"))
            for objects in (from_files, from_table)
        )
        assert collect_multiset(with_fields(blockwise_df, 4)) == collect_multiset(
            with_fields(whole_file_df, 4)
        )
        assert (
            blockwise_df.selectExpr("max(octet_length(record))").first()[0]
            <= longest_record + 2
        )


def test_multi_megabyte_field_is_not_truncated(spark):
    value = 'a "quoted", line\r\n' * 200_000
    content = 'header\n1,"' + value.replace('"', '""') + '"\n'
    records_df = split_into_records(
        create_literal_df(spark, [(content,)], dict(content=TEXT))
    )
    assert with_fields(records_df, 2).collect() == [(1, "1", value, 2)]


def test_each_written_manifest_has_a_unique_run_id(spark, awkward_dir):
    runs = collect_multiset(
        write_ingest_manifests(spark, awkward_dir), "run_id", "site", "batch_date"
    )
    assert (
        len({uuid.UUID(run_id) for run_id, *_ in runs})
        == len({tuple(batch) for _, *batch in runs})
        == len(runs)
    )
