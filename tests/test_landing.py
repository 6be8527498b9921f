import json
from datetime import date
from pathlib import Path

from lendmart.functions.dates import utc_now
from lendmart.plans import jobs
from tests.builders import make_df, collect_sorted_rows, write_extracts

RESPONSE_BODY = '[{"loan_number": "IBRD1", "disbursed_amount": 1.500}]'
OBJECT_KEY = "loan-snapshots/ibrd/2025-06-10/ibrd_1_06-10-2025.json"


def read_landed_files(warehouse) -> dict[str, str]:
    landing_dir = Path(warehouse.root, "landing")
    return {
        str(path.relative_to(landing_dir)): path.read_text()
        for path in landing_dir.rglob("*")
        if path.is_file()
    }


def test_landing_is_idempotent_and_preserves_body(spark, tmp_path, warehouse):
    # The truncated body is synthetic.
    files = [
        ("ibrd_1_06-10-2025.json", RESPONSE_BODY),
        ("ida_1_06-10-2025.json", "[{"),
        ("notes.txt", RESPONSE_BODY),
    ]
    data_dir = write_extracts(tmp_path, loan_files=files)
    document = f'{{"snapshot_date": "2025-06-10", "uploaded_at": "2025-06-20", "loans": {RESPONSE_BODY}}}'
    for run_day, status in [
        (date(2025, 6, 20), "landed"),
        (date(2025, 7, 1), "exists"),
    ]:
        report_df = jobs.land_loan_files(
            spark, data_dir, warehouse_dir=warehouse.root, run_day=run_day
        )
        assert [
            row[1] for row in collect_sorted_rows(report_df, "file_name", "status")
        ] == [status, "bad_body", "bad_name"]
        assert read_landed_files(warehouse) == {OBJECT_KEY: document}
    quarantine_df = warehouse.read("quarantine.loan_files")
    assert collect_sorted_rows(quarantine_df, "reason", "body") == [
        ("bad_body", "[{"),
        ("bad_name", RESPONSE_BODY),
    ]


def test_rerun_lands_only_missing_files(spark, tmp_path, warehouse):
    names = ["ibrd_1_06-10-2025.json", "ibrd_2_06-10-2025.json"]
    data_dir = write_extracts(
        tmp_path, loan_files=[(name, RESPONSE_BODY) for name in names]
    )
    jobs.land_loan_files(
        spark, data_dir, warehouse_dir=warehouse.root, file_names=names[:1]
    )
    assert list(read_landed_files(warehouse)) == [OBJECT_KEY]
    report_df = jobs.land_loan_files(spark, data_dir, warehouse_dir=warehouse.root)
    assert collect_sorted_rows(report_df, "file_name", "status") == list(
        zip(names, ["exists", "landed"])
    )


def test_lands_latest_valid_fx_response_per_second(spark, awkward_dir, warehouse):
    for _ in range(2):
        jobs.land_fx_responses(spark, awkward_dir, warehouse_dir=warehouse.root)
        assert {
            key: json.loads(text) for key, text in read_landed_files(warehouse).items()
        } == {
            "fx-rates/2025-03-09/fx_rates_2025-03-09_02-30-00.json": {
                "uploaded_at": "2025-03-09 02:30:00",
                "data": {"rates": {"AAD": 1.2}},
            },
            "fx-rates/2025-06-01/fx_rates_2025-06-01_23-59-59.json": {
                "uploaded_at": "2025-06-01 23:59:59",
                "data": None,
            },
        }
    assert collect_sorted_rows(
        warehouse.read("quarantine.fx_responses"), "request_id"
    ) == [(4,), (6,), (7,), (8,)]


def test_object_keys_round_trip_without_escaping_landing_zone(spark, warehouse):
    keys = [
        "a/plain.json",
        "a/_hidden",
        "a/.dotted",
        "a/../../out",
        "a/50% + [é]: *?.json",
        "a//b",
        "a/x._COPYING_",
    ]
    zone = warehouse.landing_zone()
    zone.put(
        make_df(
            spark,
            "object_key string, jsontext string",
            [(key, f'"{key}"') for key in keys],
        )
    )
    zone.put(
        make_df(
            spark, "object_key string, jsontext string", [(keys[0], "another text")]
        )
    )
    assert dict(collect_sorted_rows(zone.read(), "object_key", "jsontext")) == {
        key: f'"{key}"' for key in keys
    }
    assert len(read_landed_files(warehouse)) == len(keys)


def test_externally_written_file_uses_file_name_as_object_key(warehouse):
    zone = warehouse.landing_zone()
    Path(warehouse.root, "landing", "100% sure.json").write_text("{}")
    assert collect_sorted_rows(zone.read(), "object_key") == [("100% sure.json",)]


def test_uploaded_at_defaults_to_current_utc_date(spark, tmp_path, warehouse):
    start_date = utc_now().date()
    data_dir = write_extracts(
        tmp_path, loan_files=[(Path(OBJECT_KEY).name, RESPONSE_BODY)]
    )
    jobs.land_loan_files(spark, data_dir, warehouse_dir=warehouse.root)
    assert (
        start_date
        <= date.fromisoformat(
            json.loads(read_landed_files(warehouse)[OBJECT_KEY])["uploaded_at"]
        )
        <= utc_now().date()
    )


def test_lands_loads_and_stages_140_mb_statement(spark, tmp_path, warehouse):
    record_template = '{"loan_number": "L%d", "loan_type": "FSL", "disbursed_amount": 1.00499999999999999999, "note": "%s"}'
    body = (
        "["
        + ", ".join(record_template % (number, "x" * 100_000) for number in range(1400))
        + "]"
    )
    data_dir = write_extracts(tmp_path, loan_files=[(Path(OBJECT_KEY).name, body)])
    facts_df = jobs.loan_files_to_balances(
        spark, data_dir, warehouse_dir=warehouse.root
    )
    assert collect_sorted_rows(facts_df, "disbursed_amount_usd") == [(1,)] * 1400
    assert collect_sorted_rows(
        warehouse.read("audit.raw_loads"), "status", "item_count"
    ) == [("loaded", 1400)]
