"""End-to-end CLI tests on a small warehouse, from CSV landing files to a report. All files are synthetic."""

from pathlib import Path

from starloom import tables
from starloom.cli import main
from starloom.plans.flow import FLOW_LOG
from tests.helpers import (
    at,
    to_multiset,
    day,
    write_landing_file,
    collect_multiset,
    uid,
)

TENANT, USER = uid("tenant"), uid("user")


def drop(root, batch_day, role, event_day):
    write_landing_file(
        root,
        "eu",
        day(batch_day),
        "full/tenants.csv",
        f"h\n{TENANT},Acme,team,north,\n",
    )
    write_landing_file(
        root,
        "eu",
        day(batch_day),
        "full/users.csv",
        f"h\n{USER},{TENANT},a@x.example,{role},,\n",
    )
    event = f"{uid((batch_day, event_day))},{TENANT},{USER},f1,{at(event_day)},5"
    write_landing_file(
        root, "eu", day(batch_day), "incremental/feature_usage.csv", f"h\n{event}\n"
    )


def test_flow_stops_at_failed_quality_gate_and_resumes_from_that_batch(
    spark, warehouse, tmp_path, capsys
):
    landing, crm_csv, catalogue, report = (
        str(tmp_path / name) for name in ("landing", "crm.csv", "features.csv", "out")
    )
    Path(crm_csv).write_text(
        f"a,b,c,d,e,f,g\n{TENANT.upper()},Acme Ltd,midsize,,,2025-01-31,\n"
    )
    Path(catalogue).write_text("a,b,c,d\nf1,Boards,Planning,2025-01-01 00:00:00\n")
    drop(landing, 1, "viewer", event_day=1)
    drop(landing, 2, "admin", event_day=1)
    drop(landing, 4, "admin", event_day=4)
    flow_args = [
        "flow",
        warehouse.root,
        landing,
        "eu",
        str(day(1)),
        "--last",
        str(day(9)),
        "--catalogue",
        catalogue,
    ]

    assert (
        main(["init", warehouse.root])
        == main(["sync-crm", warehouse.root, crm_csv, "--strict"])
        == 0
    )
    assert main(flow_args) == 1 and "stopped at the gate" in capsys.readouterr().err
    log = collect_multiset(warehouse.read(FLOW_LOG), "batch_date", "facts", "passed")
    assert log == to_multiset([(day(1), 1, True), (day(2), 2, False)])
    assert collect_multiset(
        warehouse.read(tables.STAGING_USER), "batch_date"
    ) == to_multiset([[day(2)]])
    assert [
        main(["gate", warehouse.root, str(day(batch_day))]) for batch_day in (1, 2)
    ] == [0, 1]

    drop(landing, 2, "admin", event_day=2)
    assert main([*flow_args, "--incremental"]) == 0
    log = collect_multiset(
        warehouse.read(FLOW_LOG), "batch_date", "staged_usage", "facts", "passed"
    )
    assert log == to_multiset(
        [(day(1), 1, 1, True), (day(2), 3, 3, True), (day(4), 4, 4, True)]
    )
    assert collect_multiset(
        warehouse.read(tables.RUN_LOG), "batch_date"
    ) == to_multiset([day(n)] for n in (1, 2, 2, 4))

    drop(landing, 3, "outdated", event_day=3)
    assert main([*flow_args, "--incremental"]) == 0
    assert collect_multiset(warehouse.read(tables.DIM_USER), "role") == to_multiset(
        [["viewer"], ["admin"]]
    )

    for command in ("replay", "rekey", "rollup", "export-wide", "repair-history"):
        assert main([command, warehouse.root]) == 0
    assert (
        main(["query", "usage_by_customer_type", warehouse.root, "--output", report])
        == 0
    )
    assert spark.read.parquet(report).collect() == [("midsize", 5, 1)]


def test_flow_fails_before_loading_when_landing_files_are_missing(
    warehouse, tmp_path, capsys
):
    assert (
        main(["flow", warehouse.root, str(tmp_path / "landing"), "eu", str(day(1))])
        == 1
    )
    assert (
        "no routed files" in capsys.readouterr().err
        and warehouse.read(tables.RUN_LOG).isEmpty()
    )


def test_flow_quarantines_catalogue_drift_without_failing(warehouse, tmp_path):
    landing = str(tmp_path / "landing")
    catalogue = tmp_path / "features.csv"
    catalogue.write_text("h\nf1,Boards,Planning,\n")
    drop(landing, 1, "viewer", event_day=1)
    write_landing_file(
        landing, "eu", day(1), "full/features.csv", "h\nf1,Renamed,Planning,\n"
    )
    assert (
        main(
            [
                "flow",
                warehouse.root,
                landing,
                "eu",
                str(day(1)),
                "--catalogue",
                str(catalogue),
            ]
        )
        == 0
    )
    payload = '{"feature_id":"f1","name":"Renamed","category":"Planning","introduced_at":null}'
    rejected_rows = collect_multiset(
        warehouse.read(tables.REJECTED_ROWS), "reject_reason", "record_payload"
    )
    assert rejected_rows == to_multiset([("FEATURE_CHANGED", payload)])


def test_sync_crm_distinguishes_empty_strings_from_nulls(warehouse, tmp_path):
    crm_csv = tmp_path / "crm.csv"
    crm_csv.write_text(f'h\n{TENANT},"",,,,"",\n')
    assert [
        main(["sync-crm", warehouse.root, str(crm_csv), *flags])
        for flags in (["--strict"], [])
    ] == [1, 0]
    assert collect_multiset(
        warehouse.read(tables.STAGING_CUSTOMER), "customer_name", "country"
    ) == to_multiset([("", None)])
