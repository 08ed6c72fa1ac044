"""Streaming jobs over files arriving in a folder, with a restart between arrivals."""

import datetime as dt
import json
import os
from quarry.streaming import orders as SO
from quarry.streaming import registers as SR
from quarry.streaming import routes as ST
from quarry.streaming.common import run


def write_updates(spark, folder, rows):
    data = [
        (uid, key, seq, dt.datetime(2026, 2, 1, 0, 0, t), dt.datetime(2026, 2, 1, 0, 0, t), payload)
        for uid, key, seq, t, payload in rows
    ]
    spark.createDataFrame(data, SR.UPDATE_SCHEMA).coalesce(1).write.parquet(folder)


def test_register_stream_survives_restart_and_replays(spark, scratch_dir):
    root = os.path.join(scratch_dir, "register-stream")
    src, table, acks, ck = (os.path.join(root, n) for n in ("src", "table", "acks", "ck"))
    write_updates(spark, f"{src}/c0", [(1, "a", 2, 1, json.dumps({"num": 20}))])

    def start():
        return SR.start_registers(spark, f"{src}/*", table, acks, ck)

    run(start())
    # After a restart: an older write to a, a new register b, a redelivery of update 1,
    # and a rejected write to b.
    write_updates(
        spark,
        f"{src}/c1",
        [
            (2, "a", 1, 5, json.dumps({"num": 10})),
            (3, "b", 3, 6, json.dumps({"num": 30})),
            (1, "a", 2, 7, json.dumps({"num": 20})),
        ],
    )
    run(start())
    write_updates(spark, f"{src}/c2", [(4, "b", 4, 8, json.dumps({"num": "x"}))])
    run(start())
    values = {r.key: (r.num, r.seq) for r in spark.read.parquet(table).collect()}
    assert values == {"a": (20, 2), "b": (30, 3)}
    acked = spark.read.schema("update_id bigint, num bigint, status string").parquet(acks).collect()
    assert sorted((r.update_id, r.status) for r in acked) == [(1, "ok"), (2, "ok"), (3, "ok"), (4, "error")]


def test_distance_refresh_stream_keeps_newest_graph(spark, scratch_dir):
    root = os.path.join(scratch_dir, "route-stream")
    src, table, rejected, ck = (os.path.join(root, n) for n in ("src", "table", "rejected", "ck"))

    def write(folder, rows):
        data = [(rid, dt.datetime(2026, 2, 1, 0, 0, t), json.dumps({"graph": g})) for rid, t, g in rows]
        spark.createDataFrame(data, ST.REQUEST_SCHEMA).coalesce(1).write.parquet(folder)

    def start():
        return ST.start_distance_refresh(spark, f"{src}/*", table, rejected, ck)

    write(f"{src}/c0", [(1, 1, "A->B,B->C"), (2, 2, "A->B->C")])
    run(start())
    assert spark.read.parquet(table).count() == 9
    # A late request older than the stored graph must not replace it; a newer one does.
    write(f"{src}/c1", [(3, 0, "Q->R")])
    run(start())
    assert spark.read.parquet(table).select("request_id").distinct().collect()[0][0] == 1
    write(f"{src}/c2", [(4, 9, "X->Y"), (5, 10, "")])
    run(start())
    rows = {(r.source, r.destination): r.distance for r in spark.read.parquet(table).collect()}
    assert rows == {("X", "X"): 0, ("X", "Y"): 1, ("Y", "X"): -1, ("Y", "Y"): 0}
    statuses = sorted(
        tuple(r) for r in spark.read.parquet(rejected).select("request_id", "status").collect()
    )
    assert statuses == [(2, "bad_edge"), (5, "bad_edge")]


def test_waiting_exports_are_filtered_in_one_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, "waiting-exports")
    os.makedirs(f"{root}/in")
    names = "OrderID,CustomerID,ProductName,Category,Price,OrderDate,Quantity,City,PaymentMethod,OrderStatus"
    for k in range(3):
        with open(f"{root}/in/{k}.csv", "w") as f:
            f.write(f"{names}\n{k},1,P,Electronics,400.0,2026-02-01,1,C,PayPal,Shipped\n{k},1,P,Books,400.0,2026-02-01,1,C,PayPal,Shipped\n")
    run(SO.start_order_filter(spark, f"{root}/in", f"{root}/out", f"{root}/ck"))
    assert sorted(r.OrderID for r in SO.read_filtered(spark, f"{root}/out").collect()) == [0, 1, 2]
    assert [n for n in os.listdir(f"{root}/out") if n.startswith("batch_id=")] == ["batch_id=0"]


def one_file_of_updates(spark, folder):
    """40 accepted writes in a single file, made up for the test."""
    write_updates(spark, folder, [(i, f"k{i % 3}", i, i, json.dumps({"num": i})) for i in range(1, 41)])


def test_payloads_of_one_large_file_are_read_by_many_tasks(spark, scratch_dir, capsys):
    root = os.path.join(scratch_dir, "register-one-file")
    src, table, acks, ck = (os.path.join(root, n) for n in ("src", "table", "acks", "ck"))
    one_file_of_updates(spark, f"{src}/c0")
    query = run(SR.start_registers(spark, f"{src}/*", table, acks, ck))
    query.explain()
    # Read from the bottom: rows are dealt out before their payloads are parsed.
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(update_id") == 1
    assert plan.rindex("Exchange hashpartitioning(update_id") > plan.rindex("Aggregate(")
    assert {r.key: r.num for r in spark.read.parquet(table).collect()} == {"k0": 39, "k1": 40, "k2": 38}


def test_register_state_is_kept_on_disk_and_settings_stay(spark, scratch_dir):
    root = os.path.join(scratch_dir, "register-state")
    src, table, acks, ck = (os.path.join(root, n) for n in ("src", "table", "acks", "ck"))
    one_file_of_updates(spark, f"{src}/c0")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    query = run(SR.start_registers(spark, f"{src}/*", table, acks, ck))
    state = [p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"]]
    assert any(name.startswith("rocksdb") for name in state[0]["customMetrics"])
    assert spark.conf.get(provider) == before
