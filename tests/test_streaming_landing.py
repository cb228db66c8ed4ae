"""Stock on hand from landed movement files arriving folder by folder, with a restart."""

from __future__ import annotations

import os
from decimal import Decimal

from quilha.sources.landing import read_landing_folder
from quilha.streaming import landing as L

HEADER = "id,product_variant_id,location_id,movement_type,quantity,reference_table,reference_id,employee_id,notes,occurred_at,created_at"

# Made-up movement files for three delivery folders; id 3 comes again later.
FOLDERS = {
    "batch_001": [
        "1,10,1,purchase,5,,,,,2026-01-01 10:00:00,2026-01-01 10:00:00",
        '2,10,1,sale,-2.000,orders,NF-1,,"caixa, ""lacrada""",2026-01-02 10:00:00,2026-01-02 11:00:00',
    ],
    "batch_002": [
        "3,11,2,purchase,7,,,,,2026-01-03 10:00:00,2026-01-03 10:00:00",
        "4,10,,purchase,9,,,,,2026-01-03 10:00:00,2026-01-03 10:00:00",
    ],
    "batch_003": [
        "3,11,2,purchase,700,,,,,2026-02-03 10:00:00,2026-02-03 10:00:00",
        "5,10,1,adjustment,NA,,,,,2026-01-05 10:00:00,2026-01-05 10:00:00",
        "6,10,1,transfer_in,1,,,,,2026-01-06 10:00:00,2026-01-06 10:00:00",
    ],
}


def _append_file(spark, feed, path, lines):
    rows = [(path, number, line) for number, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, L.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)


def _append_folder(spark, feed, folder):
    _append_file(spark, feed, f"landing/{folder}/stock_movements.csv", [HEADER, *FOLDERS[folder]])


def test_stock_on_hand_counts_first_occurrences_across_a_restart(spark, workdir):
    feed, out, ckpt = f"{workdir}/feed", f"{workdir}/stock", f"{workdir}/ckpt"
    stream = lambda: spark.readStream.schema(L.LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
    _append_folder(spark, feed, "batch_001")
    _append_folder(spark, feed, "batch_002")
    L.stock_on_hand_stream(stream(), out, ckpt)
    _append_folder(spark, feed, "batch_003")
    L.stock_on_hand_stream(stream(), out, ckpt)
    L.stock_on_hand_stream(stream(), out, ckpt)
    got = {(r.product_variant_id, r.location_id): r for r in L.read_stock_on_hand(spark, out).collect()}
    assert set(got) == {(10, 1), (11, 2)}
    assert got[(10, 1)].on_hand == Decimal("4.0000") and got[(10, 1)].movements == 3
    assert got[(11, 2)].on_hand == Decimal("7.0000") and got[(11, 2)].movements == 1
    assert str(got[(10, 1)].last_occurred_at) == "2026-01-06 10:00:00"


def test_bronze_stream_keeps_values_that_need_wider_columns(spark, workdir):
    feed, out, ckpt = f"{workdir}/feed", f"{workdir}/bronze", f"{workdir}/ckpt"
    for folder, text in (("b1", "id,code\n1,10"), ("b2", "id,code\n2,NF-77\n3,0044")):  # made-up files
        _append_file(spark, feed, f"landing/{folder}/notes.csv", text.split("\n"))
        L.bronze_ingest_stream(spark.readStream.schema(L.LINE_SCHEMA).parquet(feed), out, ckpt)
    rows = spark.read.parquet(f"{out}/notes").select("id", "code").collect()
    assert sorted(map(tuple, rows)) == [(1, "10"), (2, "NF-77"), (3, "0044")]
    assert [tuple(r) for r in L.bronze_ingest_summary(spark, out).collect()] == [("notes", 3, 2)]


def test_bronze_stream_reads_landed_files_in_splits(spark, workdir):
    folder, out, ckpt = f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/ckpt"
    os.makedirs(f"{folder}/b1")
    with open(f"{folder}/b1/pipes.csv", "w", encoding="utf-8") as handle:  # made-up file with a stray quote
        handle.write("id,name\n" + "".join(f'{n},Tubo 3" PVC {n}\n' for n in range(2000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        L.bronze_ingest_stream(L.read_landed_files(spark, folder), out, ckpt)
        numbered = read_landing_folder(spark, folder).orderBy("line_number").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.line_number, r.line.split(",")[0]) for r in numbered[1:]] == [(n + 2, str(n)) for n in range(2000)]
    rows = spark.read.parquet(f"{out}/pipes").select("id", "name").collect()
    assert sorted(map(tuple, rows)) == [(n, f'Tubo 3" PVC {n}') for n in range(2000)]
