import gzip
import os
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from marketlens.session import SHUFFLE_PARTITIONS, settings
from marketlens.sources.schemas import ITEMS, ORDERS, ORDER_UPDATES, REVIEWS, Table
from marketlens.sources.stored_table import StoredTable
from marketlens.streaming.csv_ingest import (
    start_csv_ingest_stream,
    ingested,
    stream_csv_ingest,
)
from marketlens.streaming.locations import stream_zip_centroids
from marketlens.streaming.revenue import stream_daily_revenue
from marketlens.streaming.reviews import (
    current_reviews,
    start_latest_reviews_stream,
    start_seller_alerts_stream,
    seller_alerts,
    stream_latest_reviews,
    stream_seller_review_alerts,
)
from marketlens.streaming.runner import Pace, start_stream
from marketlens.streaming.sinks import BatchId, LiveTable, hash_bucket
from marketlens.streaming.updates import (
    start_overdue_orders_stream,
    start_hourly_updates_stream,
    hourly_updates,
    overdue_orders,
    stream_overdue_orders,
    stream_update_windows,
    too_late_updates,
)
from tests.support import (
    ALL_TABLES,
    assert_same_rows,
    run_reference_sql,
    make_df,
    run_sql,
    write_tables,
)


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, folder, table: Table):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.table = table
        self.stream = spark.readStream.schema(table.schema).parquet(self.folder)

    def deliver(self, *rows) -> None:
        make_df(self.spark, self.table, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        yield


@pytest.fixture
def crash(spark, awkward_dir, tmp_path, stop_at):
    """Return a helper that fails a streaming job in its second micro-batch, just before it commits to `table`."""

    def run_until_failure(job, table: str) -> None:
        stop_at(table, commit=2)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(spark, awkward_dir, str(tmp_path))

    return run_until_failure


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_csv_ingest, "order_items_quarantine"),
        (stream_latest_reviews, "current_reviews"),
        (stream_zip_centroids, "zip_centroids"),
        (stream_daily_revenue, "daily_revenue"),
        (stream_update_windows, "hourly_updates"),
        (stream_overdue_orders, "overdue_orders"),
        (stream_seller_review_alerts, "seller_alerts"),
    ],
)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, crash, job, table
):
    crash(job, table)
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)),
        run_reference_sql(awkward_dir, job.__name__),
    )


@pytest.mark.parametrize(
    ("job", "growing"),
    [
        (stream_csv_ingest, ["raw_csv_records"]),
        (stream_latest_reviews, ["order_reviews"]),
        (stream_zip_centroids, ["geolocation"]),
        (stream_daily_revenue, ["marketplace_orders", "order_items"]),
        (stream_update_windows, ["order_updates"]),
        (stream_overdue_orders, ["order_updates"]),
        (stream_seller_review_alerts, ["order_reviews"]),
    ],
)
def test_rerun_processes_new_source_rows(spark, awkward_dir, tmp_path, job, growing):
    for table in ALL_TABLES:
        rows = pq.read_table(f"{awkward_dir}/{table.name}.parquet")
        pq.write_table(
            rows[::2] if table.name in growing else rows,
            tmp_path / f"{table.name}.parquet",
        )
    job(spark, str(tmp_path), f"{tmp_path}/live")
    assert_same_rows(
        job(spark, awkward_dir, f"{tmp_path}/live"),
        run_reference_sql(awkward_dir, job.__name__),
    )


def test_rerun_rejects_modified_source_rows(spark, tmp_path):
    def run_job(name: str, **tables):
        return stream_seller_review_alerts(
            spark, write_tables(tmp_path / name, **tables), f"{tmp_path}/live"
        )

    run_job("first", order_reviews=[(1, "r", "o1", 5)])
    with pytest.raises(ValueError, match="changed or gone"):
        run_job("rescored", order_reviews=[(1, "r", "o1", 4)])
    with pytest.raises(ValueError, match="changed since the stream began"):
        run_job(
            "more_items",
            order_reviews=[(1, "r", "o1", 5)],
            order_items=[("o1", 1, "p", "s")],
        )


def test_existing_table_rejects_writes_from_new_checkpoint(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "reviews", REVIEWS)
    table = current_reviews(spark, str(tmp_path))
    source.deliver({"order_id": "o1"})
    start_stream(
        source.stream, "append", table.upsert, f"{tmp_path}/first", Pace()
    ).awaitTermination()
    with pytest.raises(
        StreamingQueryException, match="filled under another checkpoint"
    ):
        start_stream(
            source.stream, "append", table.upsert, f"{tmp_path}/second", Pace()
        ).awaitTermination()


def test_csv_stream_accepts_and_rejects_same_files_as_batch_load(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "packed.csv.gz").write_bytes(
        gzip.compress(b"header\no1,1,,,,,\n")
    )
    start_csv_ingest_stream(spark, f"{tmp_path}/in", str(tmp_path)).awaitTermination()
    (tmp_path / "in" / "stray.csv").write_text('header\no2,1,7",,,,\no3,1,,,,,\n')
    with pytest.raises(
        StreamingQueryException, match="stray.csv has an unpaired quote"
    ):
        start_csv_ingest_stream(
            spark, f"{tmp_path}/in", str(tmp_path)
        ).awaitTermination()
    assert_same_rows(
        ingested(spark, str(tmp_path), ITEMS)[0].read().select("order_id"), [("o1",)]
    )


def test_csv_stream_resumes_when_rejected_file_is_skipped(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # The unpaired quote is synthetic test data.
    (tmp_path / "in" / "stray 1.csv").write_text('header\no1,1,7",,,,\n')
    (tmp_path / "in" / "sound.csv").write_text("header\no2,1,,,,,\n")
    with pytest.raises(StreamingQueryException) as exc_info:
        start_csv_ingest_stream(
            spark, f"{tmp_path}/in", str(tmp_path)
        ).awaitTermination()
    rejected_files = re.findall(r"The CSV file (\S+) has", str(exc_info.value))

    (tmp_path / "in" / "mended.csv").write_text("header\no1,1,7,,,,\n")
    start_csv_ingest_stream(
        spark, f"{tmp_path}/in", str(tmp_path), skip=rejected_files
    ).awaitTermination()
    accepted = ingested(spark, str(tmp_path), ITEMS)[0].read()
    assert_same_rows(
        accepted.select("order_id", "file_name"),
        [("o1", "mended.csv"), ("o2", "sound.csv")],
    )


def test_late_updates_are_quarantined_exactly_once(spark, awkward_dir, tmp_path, crash):
    crash(stream_update_windows, "too_late_updates")
    stream_update_windows(spark, awkward_dir, str(tmp_path))
    expected = run_sql(
        awkward_dir,
        "SELECT DISTINCT * FROM order_updates WHERE sent_at > changed_at + INTERVAL 7 DAYS",
    )
    assert_same_rows(too_late_updates(spark, str(tmp_path)).read(), expected)


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, modified_at in (
        ("new.csv", datetime(2024, 9, 1)),
        ("old.csv", datetime(2020, 1, 1)),
    ):
        (tmp_path / "in" / name).write_text("header\no1,1,,,,,\n")
        os.utime(tmp_path / "in" / name, (modified_at.timestamp(),) * 2)
        start_csv_ingest_stream(
            spark, f"{tmp_path}/in", str(tmp_path)
        ).awaitTermination()
    accepted, _ = ingested(spark, str(tmp_path), ITEMS)
    assert_same_rows(accepted.read().select("file_name"), [("new.csv",), ("old.csv",)])


def test_updates_are_deduplicated_regardless_of_arrival_time(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", ORDER_UPDATES)
    old_update, new_update = (
        {
            "update_id": year,
            "changed_at": datetime(year, 1, 1, 9, 59),
            "sent_at": datetime(year, 1, 8, 9, 59),
        }
        for year in (2020, 2024)
    )
    for batch in ([old_update, old_update], [new_update], [old_update]):
        source.deliver(*batch)
        start_hourly_updates_stream(source.stream, str(tmp_path)).awaitTermination()
    week_seconds = 7 * 24 * 3600
    expected = [
        (datetime(year, 1, 1, 9), None, 1, 0, week_seconds) for year in (2020, 2024)
    ]
    assert_same_rows(hourly_updates(spark, str(tmp_path)).read(), expected)


def test_overdue_alert_fires_for_order_without_updates_and_clears_on_delivery(
    spark, tmp_path
):
    due = datetime(2024, 9, 10)
    orders = make_df(
        spark, ORDERS, [{"order_id": "quiet", "order_estimated_delivery_date": due}]
    )
    source = FileStreamSource(spark, tmp_path / "feed", ORDER_UPDATES)

    def get_alerts_after(day: int, order_id: str, **fields):
        source.deliver(
            {
                "update_id": day,
                "order_id": order_id,
                "changed_at": datetime(2024, 9, day),
                **fields,
            }
        )
        start_overdue_orders_stream(
            orders, source.stream, str(tmp_path)
        ).awaitTermination()
        return (
            overdue_orders(spark, str(tmp_path))
            .read()
            .select("order_id", "overdue_days")
        )

    assert_same_rows(get_alerts_after(10, "other"), [])
    assert_same_rows(get_alerts_after(13, "other"), [("quiet", 3)])
    assert_same_rows(get_alerts_after(2, "straggler"), [("quiet", 3)])
    assert_same_rows(
        get_alerts_after(14, "quiet", order_delivered_customer_date=due), []
    )


def test_positive_reviews_clear_seller_alert(spark, tmp_path):
    items = make_df(spark, ITEMS, [("o1", 1, "p", "s"), ("o1", 2, "p", "s")])
    source = FileStreamSource(spark, tmp_path / "reviews", REVIEWS)

    def get_alerts_after(*scores: int):
        monday_review = {
            "order_id": "o1",
            "review_answer_timestamp": datetime(2024, 1, 29),
        }
        source.deliver(*({**monday_review, "review_score": score} for score in scores))
        start_seller_alerts_stream(
            source.stream, items, str(tmp_path)
        ).awaitTermination()
        return seller_alerts(spark, str(tmp_path)).read()

    expected_window_alerts = [
        ("s", date(2024, 1, day), 10, 3, 3.9) for day in (8, 15, 22, 29)
    ]
    assert_same_rows(get_alerts_after(1, 1, 2, *[5] * 7), expected_window_alerts)
    assert_same_rows(get_alerts_after(5), [])


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    source = FileStreamSource(spark, tmp_path / "reviews", REVIEWS)
    query = start_latest_reviews_stream(
        source.stream, str(tmp_path), Pace("100 milliseconds", partitions=2)
    )
    try:
        for score, day in ((5, 2), (1, 1)):
            source.deliver(
                {
                    "order_id": "o1",
                    "review_score": score,
                    "review_creation_date": datetime(2024, 1, day),
                }
            )
            query.processAllAvailable()
        assert (
            "rocksdbGetCount"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
    assert_same_rows(
        current_reviews(spark, str(tmp_path)).read(),
        [("o1", 5, datetime(2024, 1, 2), 2)],
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("old_rows", [0, 20_000])
def test_upsert_table_preserves_rows_across_replays_and_compactions(
    spark, tmp_path, old_rows
):
    table = LiveTable(spark, str(tmp_path), ["key"], lit("only"), writes_per_part=2)
    table.upsert(
        spark.range(old_rows).selectExpr(
            "if(id = 0, 'b', string(id)) AS key", "0 AS n"
        ),
        BatchId(-1),
    )
    initial_dirs = StoredTable(spark, tmp_path).folders()
    batches = [
        [("a", 1), (None, 1)],
        [("b", -1)],
        [("a", -1), (None, 3)],
        [("c", 4)],
        [("a", 6)],
    ]
    for batch_number, rows in enumerate(batches):
        for _ in range(2):
            changes = spark.createDataFrame(rows, "key string, n int").coalesce(1)
            assert_same_rows(
                table.upsert(
                    changes, BatchId(batch_number, "stream"), keep=col("n") > 0
                ),
                rows,
            )
    assert_same_rows(
        table.read().where("key IS NULL OR key >= 'a'"), [("a", 6), ("c", 4), (None, 3)]
    )
    final_dirs = StoredTable(spark, tmp_path).folders()
    assert len(final_dirs) <= 3 and set(initial_dirs) <= set(final_dirs)


def test_single_key_upsert_reads_only_matching_partition(spark, tmp_path):
    table = LiveTable(
        spark, str(tmp_path), ["id"], hash_bucket("id"), writes_per_part=2
    )
    table.upsert(spark.range(20_000).withColumn("n", lit(0)), BatchId(0))
    key_df = spark.range(7, 8)
    target_partition = f"part={key_df.select(hash_bucket('id')).first()[0]}"
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != target_partition:
            file.write_text("deliberately ruined for the test")
    for batch_number in range(1, 4):
        table.upsert(
            table.read_matching(key_df, ["id"]).withColumn("n", col("n") + 1),
            BatchId(batch_number),
        )
    assert_same_rows(table.read_matching(key_df, ["id"]), [(7, 3)])
