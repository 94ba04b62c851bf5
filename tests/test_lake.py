"""Lake I/O: declared-schema reads, CSV round trips and idempotent zone writes."""

import math
import os

import pytest

from payflow.plans.zones import Lake, read_zone, screen_batches, zone_assignments
from payflow.sources import lake
from payflow.schemas import BUSINESS_COLUMNS
from rows import raw_frame

# Made-up landed lines with awkward text for the CSV round trip.
AWKWARD = [
    {"user_agent": 'Agent/1.0 (X11, "demo")', "response_message": "Tarjeta robada, señor"},
    {"response_code": "00", "status": " approved ", "country": "MX "},
    {"amount": float("nan"), "currency": None, "ip_address": ""},
    {"response_message": "x" * 600, "transaction_id": "T4"},
    {"transaction_id": "T4", "line_no": 4},
]


def test_csv_round_trip_keeps_rows(spark, workdir):
    raw = raw_frame(spark, AWKWARD)
    out = os.path.join(workdir, "csv")
    lake.write_csv_batches(raw, out)
    back = lake.read_csv_batches(spark, out)
    assert back.columns == BUSINESS_COLUMNS + ["batch_file", "line_no"]

    def norm(rows):
        res = []
        for r in rows:
            vals = tuple("NaN" if isinstance(v, float) and math.isnan(v)
                         else (None if v == "" else v) for v in r)
            res.append(vals)
        return sorted(res, key=repr)

    assert norm(back.collect()) == norm(raw.select(*back.columns).collect())


def test_rewriting_a_batch_replaces_its_folder(spark, workdir):
    raw = raw_frame(spark, AWKWARD)
    out = os.path.join(workdir, "csv")
    lake.write_csv_batches(raw, out)
    lake.write_csv_batches(raw, out)
    assert lake.read_csv_batches(spark, out).count() == len(AWKWARD)


def test_landed_csv_gets_file_name_and_line_numbers(spark, workdir):
    folder = os.path.join(workdir, "landed")
    os.makedirs(folder)
    header = ",".join(BUSINESS_COLUMNS)
    for name, ids in [("transactions_20240101_000000_n000.csv", ["A", "B", "C"]),
                      ("transactions_20240102_000000_n000.csv", ["D"])]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(header + "\n")
            for i in ids:
                fh.write(i + ",1,2,3.5,MXN,approved,2024-01-01 00:00:00" + "," * 18 + "\n")
    got = sorted((r.batch_file, r.line_no, r.transaction_id)
                 for r in lake.read_landed_csv(spark, folder).collect())
    assert got == [("transactions_20240101_000000_n000.csv", 1, "A"),
                   ("transactions_20240101_000000_n000.csv", 2, "B"),
                   ("transactions_20240101_000000_n000.csv", 3, "C"),
                   ("transactions_20240102_000000_n000.csv", 1, "D")]


def test_landed_csv_with_wrong_header_fails_naming_the_file(spark, workdir):
    folder = os.path.join(workdir, "bad")
    os.makedirs(folder)
    cols = list(BUSINESS_COLUMNS)
    cols[3] = "monto"
    with open(os.path.join(folder, "transactions_bad.csv"), "w") as fh:
        fh.write(",".join(cols) + "\nA,1,2,3.5" + "," * 21 + "\n")
    with pytest.raises(Exception, match="transactions_bad.csv"):
        lake.read_landed_csv(spark, folder).collect()


def test_parquet_with_wrong_columns_fails_naming_the_path(spark, workdir):
    path = os.path.join(workdir, "raw.parquet")
    raw_frame(spark, [{}]).withColumnRenamed("amount", "monto").write.parquet(path)
    with pytest.raises(lake.SchemaMismatch, match="raw.parquet"):
        lake.read_raw_batches(spark, path)


def test_screen_batches_routes_every_kept_line_once_and_reruns_cleanly(spark, workdir):
    rows = [{"amount": 5000.0}, {"timestamp": "not-a-date"}, {}, {"transaction_id": "TXN00000003"}]
    raw = raw_frame(spark, rows)
    z = Lake(os.path.join(workdir, "lake"))
    screen_batches(raw, z)
    screen_batches(raw, z)
    zones = sorted((r.line_no, r.zone) for r in zone_assignments(spark, z).collect())
    assert zones == [(1, "suspicious"), (2, "rejected"), (3, "processed")]
    assert "suspicion_reason" not in read_zone(spark, z, "processed").columns
    m = read_zone(spark, z, "metrics").first()
    assert (m.loaded, m.deduplicated, m.rejected, m.cleaned, m.suspicious, m.normal) == (
        4, 3, 1, 2, 1, 1)


def test_batches_one_at_a_time_equal_one_run(spark, workdir):
    from pyspark.sql import functions as F
    day1a, day1b = "transactions_20240101_100000_n000.csv", "transactions_20240101_110000_n000.csv"
    day2 = "transactions_20240102_100000_n000.csv"
    rows = ([{"batch_file": day1a, "amount": 5000.0}, {"batch_file": day1a}]
            + [{"batch_file": day1b, "timestamp": "bad"}, {"batch_file": day1b}]
            + [{"batch_file": day2}])
    raw = raw_frame(spark, rows)
    one = Lake(os.path.join(workdir, "one"))
    screen_batches(raw, one)
    each = Lake(os.path.join(workdir, "each"))
    for name in (day1b, day2, day1a, day1b):
        screen_batches(raw, each, batches=raw.filter(F.col("batch_file") == name))
    a = sorted(zone_assignments(spark, one).collect())
    b = sorted(zone_assignments(spark, each).collect())
    assert a == b and len(a) == 5


def test_per_batch_layout_gives_the_same_zones(spark, workdir):
    rows = [{"amount": 5000.0}, {"timestamp": "not-a-date"}, {},
            {"batch_file": "transactions_20240102_120000_n000.csv"}]
    raw = raw_frame(spark, rows)
    by_day = Lake(os.path.join(workdir, "day"))
    by_batch = Lake(os.path.join(workdir, "batch"))
    screen_batches(raw, by_day)
    screen_batches(raw, by_batch, partition_by="batch_file")
    screen_batches(raw, by_batch, partition_by="batch_file")
    assert sorted(zone_assignments(spark, by_day).collect()) == sorted(
        zone_assignments(spark, by_batch).collect())
    folders = sorted(f for f in os.listdir(by_batch.zone("processed")) if "=" in f)
    assert folders == ["batch_file=transactions_20240101_120000_n000.csv",
                       "batch_file=transactions_20240102_120000_n000.csv"]


def test_file_lacking_a_column_fails_with_the_file_named(spark, workdir):
    path = os.path.join(workdir, "landed")
    raw_frame(spark, [{}]).write.parquet(path)
    raw_frame(spark, [{}]).drop("user_agent").write.mode("append").parquet(path)
    with pytest.raises(lake.SchemaMismatch, match=r"\.parquet"):
        lake.read_raw_batches(spark, path)


def test_separate_runs_keep_each_others_batches(spark, workdir):
    day = [f"transactions_20240101_1{h}0000_n000.csv" for h in range(2)]
    parts = [raw_frame(spark, [{"batch_file": name, "amount": 5000.0}, {"batch_file": name}]) for name in day]
    apart, together = Lake(os.path.join(workdir, "apart")), Lake(os.path.join(workdir, "together"))
    for part in parts:
        screen_batches(part, apart)
    screen_batches(parts[0].union(parts[1]), together)
    found = [sorted(zone_assignments(spark, z).collect(), key=str) for z in (apart, together)]
    assert found[0] == found[1] and len(found[0]) == 4


def test_other_rules_or_a_corrected_file_leave_no_line_in_two_zones(spark, workdir):
    from payflow.functions.rules import FraudRules
    z = Lake(os.path.join(workdir, "lake"))
    screen_batches(raw_frame(spark, [{"amount": 5000.0}, {"timestamp": "bad"}, {}]), z)
    screen_batches(raw_frame(spark, [{"amount": 5000.0}, {}, {}]), z, FraudRules(amount_threshold=1e6))
    assert sorted((r.line_no, r.zone) for r in zone_assignments(spark, z).collect()) == [
        (1, "processed"), (2, "processed"), (3, "processed")]
