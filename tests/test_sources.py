"""Delivered CSV files (Korean charset) keep file order; split writes replace only their split."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lanewatch.operators import prepare as P
from lanewatch.plans.prepare_jobs import prepare_delivered_files
from lanewatch.sources.readers import read_raw_csv
from lanewatch.sources.writers import write_splits

HEADER = "집계 일시,NODE_ID,ACSR_ID,LANE_NO,TRF_QNTY,AVG_SPD,OCPN_RATE\n"


def _write_feed(folder):
    # made-up detector rows for the test; "똠" is an extended Hangul character
    rows = []
    for f in range(3):
        lines = []
        for i in range(200):
            n = f * 200 + i
            marker = "오전" if (i // 12) % 2 == 0 else "오후"
            lines.append(f"2024-03-0{4 + f} {marker} {1 + i % 12}:{(i % 12) * 5}:0,{n % 7},{n % 5},{1 + n % 3},{n}.0,5{n % 9}.5,1.{n % 4}\n")
            rows.append(n)
        if f == 1:
            lines.insert(5, "똠 잘못된 값,1,1,1,,,\n")
        with open(os.path.join(folder, f"acsr_2024030{4 + f}.csv"), "w", encoding="cp949") as out:
            out.write(HEADER + "".join(lines))
    return rows


def test_raw_csv_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="lanewatch-csv-")
    _write_feed(folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_raw_csv(spark, folder, encoding="cp949")
        rows = df.orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.pos for r in rows] == list(range(601))
    assert rows[205].time_text == "똠 잘못된 값" and rows[205].volume is None
    volumes = [int(r.volume) for r in rows if r.volume is not None]
    assert volumes == list(range(600))
    parsed = P.parse_times(df, text_col="time_text").where(F.col("time").isNotNull()).count()
    assert parsed == 600


@pytest.mark.parametrize("block", [64, 333, 1 << 20])
def test_quoted_line_breaks_survive_file_splits(spark, block):
    """One file is read in blocks of any size, and some of them begin inside quoted text."""
    folder = tempfile.mkdtemp(prefix="lanewatch-quoted-")
    # made-up times: some span several lines, hold quotes and commas, or are longer than a block
    times = ["오전 1:00:00", "a\nb", 'say ""hi""\n\n, 똠', "x\n" * 60 + "y", "", "\n", "plain"]
    rows = [(times[i * i % 7], i) for i in range(300)]
    for name in ("b.csv", "a.csv"):
        with open(os.path.join(folder, name), "w", encoding="cp949") as out:
            out.write(HEADER + "\n" + "".join(f'"{t}",{i},5,1,,2.5,bad\n' + "\n" * (i % 3 == 0) for t, i in rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        df = read_raw_csv(spark, folder, multi_line=True)
        found = df.orderBy("pos").collect()
        blocks = spark.read.text(folder).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.pos for r in found] == list(range(600)) and (blocks > 50 or block > 64)
    assert [(r.time_text or "", r.node_id) for r in found] == [(t.replace('""', '"'), i) for t, i in rows] * 2
    assert {(r.link_id, r.lane, r.volume, r.speed, r.occupancy) for r in found} == {(5, 1, None, 2.5, None)}


def test_delivered_files_become_splits(spark):
    folder = tempfile.mkdtemp(prefix="lanewatch-delivered-")
    _write_feed(folder)
    with open(os.path.join(folder, "acsr_20240307.csv"), "w", encoding="cp949") as out:
        # made-up rows: a line break and quotes inside an unusable time, then an exact repeat
        out.write(HEADER + '"오전, ""1""\n:00",1,1,1,1.0,1.0,1.0\n' + "오후 11:50:00,1,1,1,600.0,1.0,\n" * 2)
    rows = prepare_delivered_files(spark, folder).collect()
    place = {split: sorted(int(r.volume) for r in rows if r.split == split) for split in ("train", "validation", "test")}
    assert place == {"train": list(range(420)), "validation": list(range(420, 540)), "test": list(range(540, 601))}


def test_write_splits_replaces_only_present_splits(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="lanewatch-split-"), "readings")
    first = spark.createDataFrame([(1, "train"), (2, "validation"), (3, "test")], "v long, split string")
    write_splits(first, out)
    write_splits(spark.createDataFrame([(9, "test")], "v long, split string"), out)
    got = sorted((r.v, r.split) for r in spark.read.parquet(out).collect())
    assert got == [(1, "train"), (2, "validation"), (9, "test")]


def test_prepared_csv_round_trip(spark):
    from lanewatch.sources.readers import read_prepared_csv

    folder = tempfile.mkdtemp(prefix="lanewatch-prepared-")
    # made-up model-input rows for the test; only two band columns are present
    with open(os.path.join(folder, "train.csv"), "w", encoding="utf-8") as out:
        out.write("LINK_ID,lane,date,VEHS(ALL),SPEEDAVGARITH(ALL),OCCUPRATE(ALL),TimeInt_0,TimeInt_2\n")
        out.write("35.0,1,2024-03-04 00:05:00,4.5,52.0,1.25,True,FALSE\n")
        out.write("35.0,2,2024-03-04 10:05:00,,48.0,2.5,yes,true\n")
    rows = read_prepared_csv(spark, folder).orderBy("lane").collect()
    assert [r.link_id for r in rows] == [35, 35]
    assert rows[0].volume == 4.5 and rows[1].volume is None
    assert [(r.band_0, r.band_1, r.band_2) for r in rows] == [(1.0, 0.0, 0.0), (0.0, 0.0, 1.0)]
    assert [r.label for r in rows] == [0, 0]
