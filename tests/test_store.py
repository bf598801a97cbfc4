from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from fundgauge.schemas import BAR_KEY, DATE, LONG, STRING, TIMESTAMP, struct
from fundgauge.store.files import ConcurrentWriteError, Folder, VersionLog
from fundgauge.store.store import Store
from fundgauge.store.table import IdempotencyKey, TableSpec
from fundgauge.store.tables import quarantine_of
from tests.builders import collect_column, make_df, collect_sorted_tuples

SPEC = TableSpec(
    "readings",
    struct(fund_symbol=STRING, date=DATE, value=LONG, created_at=TIMESTAMP),
    key=BAR_KEY,
    dated_by="date",
    bucketed_by="fund_symbol",
)
WINTER = date(2025, 1, 2)
SPRING = date(2025, 4, 2)
SUMMER = date(2025, 7, 2)
NEXT_WEEK = datetime(2025, 7, 5, 6)


@pytest.fixture
def readings(spark):
    return lambda *rows: make_df(
        spark, "fund_symbol string, date date, value long", rows
    )


def reopen_store(store, **options):
    return Store(store.spark, store.folder.path, NEXT_WEEK, **options)


def test_new_table_is_empty_with_declared_schema(store):
    store.table(SPEC).create()
    df = reopen_store(store).read(SPEC)
    assert (df.schema, df.count()) == (SPEC.schema, 0)


def test_upsert_overwrites_with_nulls_and_preserves_created_at(store, readings):
    store.table(SPEC).upsert(readings(("A", WINTER, 1), ("A", SPRING, 2)))
    for _ in range(2):
        reopen_store(store).table(SPEC).upsert(
            readings(("A", SPRING, None), ("A", SUMMER, 3))
        )
        assert collect_column(store.read(SPEC), "value") == [1, None, 3]
        assert collect_column(store.read(SPEC), "created_at") == [
            store.run_time,
            store.run_time,
            NEXT_WEEK,
        ]


def test_upsert_can_ignore_stale_rows_and_delete_keys(store, readings):
    table = store.table(SPEC)
    table.append(readings(("A", WINTER, 5), ("B", WINTER, 5), ("C", SPRING, 5)))
    updates_df = readings(
        ("A", WINTER, 4), ("B", WINTER, 6), ("C", SPRING, 9), ("D", SUMMER, 9)
    )
    table.upsert(updates_df, newer_by=["value"], delete_when="value = 9")
    assert collect_sorted_tuples(table.read(), "fund_symbol", "value") == [
        ("A", 5),
        ("B", 6),
    ]


def test_random_upserts_match_in_memory_model(store, readings, monkeypatch):
    monkeypatch.setattr("fundgauge.store.table.MAX_WRITES", 2)
    table, rng, expected = reopen_store(store, buckets=2).table(SPEC), Random(1), {}
    keys = [(symbol, day) for symbol in "ABCDEFGH" for day in (WINTER, SPRING, SUMMER)]
    for _ in range(8):
        updates = {key: rng.randrange(20) for key in rng.sample(keys, 6)}
        updates_df = readings(*((*key, value) for key, value in updates.items()))
        table.upsert(updates_df, newer_by=["value"], delete_when="value % 4 = 0")
        expected |= {
            key: value
            for key, value in updates.items()
            if value >= expected.get(key, 0)
        }
        expected = {key: value for key, value in expected.items() if value % 4}
        actual = collect_sorted_tuples(table.read(), *BAR_KEY, "value")
        assert actual == sorted((*key, value) for key, value in expected.items())


def test_upserts_and_reads_touch_only_matching_partitions(store, readings):
    table = reopen_store(store, buckets=4).table(SPEC)
    table.append(
        readings(*((f"F{n}", day, n) for n in range(40) for day in (WINTER, SPRING)))
    )
    files_before = set(table.read().inputFiles())
    store.table(SPEC).upsert(readings(("F7", SPRING, -1)))
    files_after = set(table.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        8,
        8,
        1,
    )
    assert collect_column(table.read_fund("F7"), "value") == [7, -1]
    assert len(table.read_fund("F7").inputFiles()) == 2
    (superseded_dir,) = table.superseded_folders()
    assert superseded_dir in (files_before - files_after).pop()


def test_files_are_sorted_by_key(store, readings):
    rows = [
        (f"F{n}", WINTER + timedelta(days), n)
        for n in range(30)
        for days in (1, 0, 100)
    ]
    store.table(SPEC).upsert(readings(*reversed(rows)))
    for path in Path(store.folder.path).rglob("*.parquet"):
        keys = pq.ParquetFile(path).read(BAR_KEY)
        assert keys == keys.sort_by([(name, "ascending") for name in BAR_KEY])


def test_upsert_appends_new_rows_and_skips_unchanged_rows(store, readings):
    table = store.table(SPEC)
    table.upsert(readings(("A", WINTER, 1), ("B", WINTER, None)))
    files_before = set(table.read().inputFiles())
    unchanged_df = readings(
        ("A", WINTER, 1), ("B", WINTER, None), ("ABSENT", WINTER, 9)
    )
    reopen_store(store, on_event=pytest.fail).table(SPEC).upsert(
        unchanged_df, delete_when="value = 9"
    )
    table.upsert(readings(("A", WINTER, 1), ("C", WINTER, 3)))
    assert files_before < set(table.read().inputFiles())
    assert collect_column(table.read(), "value") == [1, None, 3]


def test_empty_upsert_writes_nothing(store, readings):
    store.table(SPEC).upsert(readings())
    assert not store.folder.exists()


def test_reads_have_snapshot_isolation(store, readings):
    table = store.table(SPEC)
    table.append(readings(("A", WINTER, 1)))
    snapshot_df = table.read()
    table.replace(readings(("B", WINTER, 2)))
    assert (
        collect_column(snapshot_df, "value"),
        collect_column(table.read(), "value"),
    ) == ([1], [2])


def test_append_is_applied_once_per_idempotency_key(store, readings):
    for idempotency_key in (
        IdempotencyKey("a", 0),
        IdempotencyKey("a", 1),
        IdempotencyKey("a", 1),
        IdempotencyKey("a", 0),
        IdempotencyKey("b", 0),
        None,
    ):
        reopen_store(store).table(SPEC).append(
            readings(("A", WINTER, 1)), idempotency_key
        )
    assert store.read(SPEC).count() == 4


def test_small_appends_are_compacted(store, readings, monkeypatch):
    monkeypatch.setattr("fundgauge.store.table.MAX_WRITES", 3)
    for i in range(5):
        store.table(SPEC).append(readings((f"F{i}", WINTER, i)))
    assert collect_column(store.read(SPEC), "value") == [0, 1, 2, 3, 4]
    assert len(store.read(SPEC).inputFiles()) == 2


def test_concurrent_write_fails_second_committer(store, readings):
    def append_concurrently(event):
        if event == "readings written":
            store.table(SPEC).append(readings(("FAST", WINTER, 1)))

    with pytest.raises(ConcurrentWriteError):
        reopen_store(store, on_event=append_concurrently).table(SPEC).append(
            readings(("SLOW", WINTER, 1))
        )
    assert collect_column(store.read(SPEC), "fund_symbol") == ["FAST"]


def test_attached_files_are_read_but_never_modified(store, readings, tmp_path):
    external_dir = tmp_path / "given"
    df = readings(("A", WINTER, 1), ("B", SPRING, 2))
    df.selectExpr("*", "timestamp_ntz '2020-01-01' AS created_at").write.parquet(
        str(external_dir)
    )
    original_contents = {path: path.read_bytes() for path in external_dir.iterdir()}
    table = store.table(SPEC)
    table.attach(str(external_dir))
    table.append(readings(("C", SUMMER, 3)))
    table.upsert(readings(("A", WINTER, 9)))
    assert collect_column(table.read(), "value") == [9, 2, 3]
    assert {
        path: path.read_bytes() for path in external_dir.iterdir()
    } == original_contents
    with pytest.raises(ValueError, match="rows already"):
        table.attach(str(external_dir))


def test_schema_mismatch_is_rejected(store, readings):
    with pytest.raises(TypeError, match="readings.value must be bigint but is missing"):
        store.table(SPEC).append(readings().drop("value"))
    store.table(SPEC).create()
    with pytest.raises(TypeError, match="holds"):
        reopen_store(store).read(TableSpec("readings", struct(value=STRING)))


def test_quarantine_is_idempotent_and_preserves_duplicate_rows(spark, store):
    rejected_df = make_df(
        spark, quarantine_of("x").schema, [("1", "too_long", "{}")] * 2
    )
    for _ in range(2):
        store.quarantine("x", rejected_df)
    assert store.read(quarantine_of("x")).count() == 2


def test_completed_step_is_skipped_only_within_same_run(store):
    assert store.run_step("count", lambda: 1) == 1
    same_instant = store.run_time.replace(hour=8, tzinfo=timezone(timedelta(hours=2)))
    assert (
        Store(store.spark, store.folder.path, same_instant).run_step("count", lambda: 2)
        == 1
    )
    assert reopen_store(store).run_step("count", lambda: 3) == 3


def test_version_log_finds_latest_version(spark, tmp_path):
    writer = VersionLog(Folder(spark, tmp_path))
    for version in range(1, 14):
        writer.publish(version, {"n": version})
        reader = VersionLog(Folder(spark, tmp_path))
        assert (reader.last_number(), reader.latest()) == (version, {"n": version})


def test_read_raises_when_first_version_is_missing(store, readings):
    for value in (1, 2):
        store.table(SPEC).append(readings(("A", WINTER, value)))
    min(Path(store.folder.path, "readings", "versions").glob("0*.json")).unlink()
    with pytest.raises(FileNotFoundError, match="lost"):
        reopen_store(store).read(SPEC)


def test_reads_prune_partitions_by_date_or_bucket(spark, store, readings):
    table = reopen_store(store, buckets=64).table(SPEC)
    table.append(readings(*((s, d, 1) for s in "AB" for d in (WINTER, SPRING, SUMMER))))
    start_dates_df = make_df(
        spark, "fund_symbol string, since date", [("A", SUMMER), ("B", SPRING)]
    )
    for df, expected in (
        (table.read_between(SPRING, date(2025, 6, 30)), [("A", SPRING), ("B", SPRING)]),
        (
            table.read_since(start_dates_df),
            [("A", SUMMER), ("B", SPRING), ("B", SUMMER)],
        ),
    ):
        assert (collect_sorted_tuples(df, *BAR_KEY), len(df.inputFiles())) == (
            expected,
            len(expected),
        )
    assert table.read_between(SPRING + timedelta(1), SUMMER - timedelta(1)).count() == 0
    assert sorted(len(table.read_buckets([n]).inputFiles()) for n in range(64))[
        -3:
    ] == [0, 3, 3]


def test_store_supports_uri_with_spaces(spark, readings, tmp_path):
    store = Store(spark, f"file:{tmp_path}/my store")
    store.table(SPEC).append(readings(("A", WINTER, 1)))
    assert store.read(SPEC).count() == 1
    assert Path(tmp_path, "my store", "readings").is_dir()
