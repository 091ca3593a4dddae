"""Stream jobs over several files and restarts give the batch answers."""

import os

import pyarrow.parquet as pq
import pytest

from tests.oracle import duck, norm, rows_equal
from tickwise.operators import ingest as ing
from tickwise.operators import late, validate
from tickwise.plans import ingest as batch_ingest
from tickwise.plans import metrics as batch_metrics
from tickwise.sources import tables
from tickwise.sources.topic import read_topic_stream
from tickwise.streaming import windows as swin
from tickwise.streaming.ingest import IngestJob
from tickwise.streaming.tables import MetricsTable, TradeStore
from tickwise.streaming.windows import WindowJob

DRAIN = {"availableNow": True}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def topic_dir(folder, tmp_path_factory):
    """The message table cut into 4 files in arrival order, as a topic folder."""
    out = tmp_path_factory.mktemp("topic")
    t = pq.read_table(os.path.join(folder, "trade_messages.parquet"))
    t = t.sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    step = (t.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(t.slice(i * step, step), str(out / f"part-{i}.parquet"))
    return str(out)


def _run(job, spark, topic, files, checkpoint):
    q = job.start(read_topic_stream(spark, topic, "part-*.parquet", max_files_per_trigger=1), checkpoint, DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    return q


def _as_set(df):
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def test_watermark_job_over_batches_matches_sql(spark, folder, topic_dir, tmp_path):
    work = str(tmp_path / "w")
    job = WindowJob(spark, work, MetricsTable(spark, f"{work}/table"), policy="drop", emit="closed",
                    keep_emitted=True)
    _run(job, spark, topic_dir, 4, f"{work}/ck")
    assert job.last_batch == 3
    rows_equal(job.emitted(), duck(folder), swin.STREAM_TUMBLING_SQL)


def test_flush_job_restarted_mid_stream(spark, folder, topic_dir, tmp_path):
    # First run sees two files, the restart from the same checkpoint sees all four.
    partial_dir = tmp_path / "topic"
    partial_dir.mkdir()
    for i in range(2):
        os.link(os.path.join(topic_dir, f"part-{i}.parquet"), partial_dir / f"part-{i}.parquet")
    work = str(tmp_path / "w")
    sink = MetricsTable(spark, f"{work}/table")
    _run(WindowJob(spark, work, sink, policy="drop", emit="all"), spark, str(partial_dir), 2, f"{work}/ck")
    for i in range(2, 4):
        os.link(os.path.join(topic_dir, f"part-{i}.parquet"), partial_dir / f"part-{i}.parquet")
    job = WindowJob(spark, work, sink, policy="drop", emit="all")
    _run(job, spark, str(partial_dir), 4, f"{work}/ck")
    assert job.last_batch == 3
    expected = batch_metrics.late_drop_metrics(spark, folder)
    assert _as_set(sink.read().drop("created_at")) == _as_set(expected)


def test_fold_job_flushes_the_open_window(spark, folder, topic_dir, tmp_path):
    work = str(tmp_path / "w")
    sink = MetricsTable(spark, f"{work}/table")
    job = WindowJob(spark, work, sink, policy="fold", emit="closed")
    _run(job, spark, topic_dir, 4, f"{work}/ck")
    before = sink.read().count()
    job.flush()
    expected = batch_metrics.late_fold_metrics(spark, folder)
    assert sink.read().count() > before
    assert _as_set(sink.read().drop("created_at")) == _as_set(expected)


def test_ingest_replayed_batch_adds_no_duplicate(spark, folder, tmp_path):
    work = str(tmp_path / "ingest")
    store = TradeStore(spark, [tables.table_path(folder, "trades")], f"{work}/appended")
    job = IngestJob(spark, store, work)
    batch = tables.messages_table(spark, folder)
    job.process(batch, 0)
    first = store.read().count()
    job.process(batch, 0)  # the same batch again, as after a failure before the commit
    stored = store.read()
    assert stored.count() == first
    assert stored.select("trade_id").distinct().count() == first
    expected = ing.new_trades(batch_ingest.validate_trades(spark, folder), tables.trades_table(spark, folder))
    cols = [c for c in expected.columns if c != "created_at"]
    assert _as_set(store.batch_rows(0).select(*cols)) == _as_set(expected.select(*cols))
    rejected = job.rejects().count()
    assert rejected == batch_ingest.rejected_messages(spark, folder).count()


def test_upsert_is_idempotent_and_keeps_created_at(spark, folder, tmp_path):
    sink = MetricsTable(spark, str(tmp_path / "m"), tables.table_path(folder, "stock_metrics"))
    new = batch_ingest.streamed_metrics(spark, folder)
    sink.upsert(new)
    once = _as_set(sink.read())
    sink.upsert(new)
    assert _as_set(sink.read()) == once
    stored = {(r[0], r[1], r[2]): r[9] for r in tables.metrics_table(spark, folder).collect()}
    for r in sink.read().collect():
        if (r[0], r[1], r[2]) in stored:
            assert r["created_at"] == stored[(r[0], r[1], r[2])]


def test_late_counts_add_up(spark, folder):
    counts = batch_metrics.late_row_counts(spark, folder).collect()
    valid = batch_ingest.validate_trades(spark, folder).count()
    assert sum(r["valid_rows"] for r in counts) == valid
    classified = late.classify(validate.valid_trades(tables.messages_table(spark, folder)))
    assert sum(r["dropped_rows"] for r in counts) == classified.where("dropped").count()


def test_commits_follow_the_stored_batches(spark, folder, tmp_path):
    from tickwise.operators import positions

    work = str(tmp_path / "ingest")
    store = TradeStore(spark, [tables.table_path(folder, "trades")], f"{work}/appended")
    job = IngestJob(spark, store, work)
    messages = tables.messages_table(spark, folder)
    job.process(messages, 0)
    commits = job.commits()
    ends = {(r["topic"], r["partition"]): r["m"] for r in
            messages.groupBy("topic", "partition").agg({"offset": "max"}).withColumnRenamed("max(offset)", "m").collect()}
    got = {(r["topic"], r["partition"]): r["committed_offset"] for r in commits.collect()}
    assert got == {k: v + 1 for k, v in ends.items()}
    # A consumer resumed from those positions has nothing left to read.
    assert positions.resume_from_commits(messages, commits, "trade-ingest").count() == 0


def test_create_tables_is_idempotent(spark, folder, tmp_path):
    from tickwise.streaming.tables import create_tables

    root = str(tmp_path / "db")
    store, metrics = create_tables(spark, root, [tables.table_path(folder, "trades")],
                                   tables.table_path(folder, "stock_metrics"))
    n = metrics.read().count()
    assert n == tables.metrics_table(spark, folder).count()
    _, again = create_tables(spark, root)
    assert again.read().count() == n
    assert store.read().count() == tables.trades_table(spark, folder).count()


def test_live_active_symbols_match_the_batch_counts(spark, folder, topic_dir, tmp_path):
    from tickwise.plans import ingest as plans
    from tickwise.streaming import basic

    out, ck = str(tmp_path / "active"), str(tmp_path / "ck")
    q = basic.start_active_symbols(read_topic_stream(spark, topic_dir, "part-*.parquet"), out, ck, trigger=DRAIN)
    q.awaitTermination()
    got = {r["window_start"]: (r["exact_trades"], r["approx_symbols"])
           for r in basic.read_active_symbols(spark, out).collect()}
    want = {r["window_start"]: (r["exact_trades"], r["approx_symbols"])
            for r in plans.approx_active_symbols(spark, folder).collect()}
    assert got == want


def test_dropped_count_survives_a_restart(spark, folder, topic_dir, tmp_path):
    partial_dir = tmp_path / "topic"
    partial_dir.mkdir()
    os.link(os.path.join(topic_dir, "part-0.parquet"), partial_dir / "part-0.parquet")
    work = str(tmp_path / "w")
    sink = MetricsTable(spark, f"{work}/table")
    _run(WindowJob(spark, work, sink), spark, str(partial_dir), 1, f"{work}/ck")
    for i in range(1, 4):
        os.link(os.path.join(topic_dir, f"part-{i}.parquet"), partial_dir / f"part-{i}.parquet")
    job = WindowJob(spark, work, sink)
    _run(job, spark, str(partial_dir), 4, f"{work}/ck")
    expected = late.classify(validate.valid_trades(tables.messages_table(spark, folder))).where("dropped").count()
    assert job.dropped == expected


def test_ingest_counters_over_batches_and_replay(spark, folder, topic_dir, tmp_path):
    from tests.oracle import duck as _duck
    from tickwise.streaming import basic

    work = str(tmp_path / "ingest")
    store = TradeStore(spark, [tables.table_path(folder, "trades")], f"{work}/appended")
    job = IngestJob(spark, store, work)
    _run(job, spark, topic_dir, 4, f"{work}/ck")
    # Replaying the last batch must not count it twice.
    batch = spark.read.parquet(os.path.join(topic_dir, "part-3.parquet"))
    job.process(batch, 3)
    got = job.counters().first()
    want = _duck(folder).execute(basic.STREAM_INGEST_COUNTS_SQL).fetchone()
    assert (got["trade_count"], got["anomaly_count"]) == tuple(want)


def test_only_old_snapshots_of_this_run_are_removed(spark, scratch):
    from tickwise.streaming.tables import Snapshots, exists

    folders = [f"{scratch}/state/{i}" for i in range(5)]
    for folder in folders:
        spark.range(1).write.parquet(folder)
    snapshots = Snapshots(spark, keep=2)
    for i in (1, 2, 3, 4, 4):
        snapshots.wrote(i, folders[i])
    assert [exists(spark, x) for x in folders] == [True, False, False, True, True]
