"""Feeds, delay files, CSV export and all-or-nothing publication."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from delayscope.sources import archives
from delayscope.sources import feed as feed_module
from delayscope.sources.delays import ingest_delays
from delayscope.sources.export import read_csv, write_csv
from delayscope.sources.feed import MissingFeedMember, ingest_feed, read_feed_table
from delayscope.sources.publish import current_run_folder, new_run_folder, publish
from delayscope.sources.tables import TransitTables

# Made-up feed members: reordered columns, a byte-order mark, leading zeros,
# the name NA, doubled quotes, blanks and an extra column.
MEMBERS = {
    "routes.txt": "route_type,route_id,route_short_name,route_long_name,agency_id\n700,007,\" S4\",\"Ring \"\"Nord\"\"\",A\n3,R2,,,B\n",
    "trips.txt": "﻿trip_id,route_id,service_id\nT1,007,wk\nT2,R2,wk\n",
    "stops.txt": "stop_id,stop_name,stop_lat,stop_lon,platform_code\n0041,NA,52.5,13.4,1\n0042,\"Be ta \",,,\n",
    "stop_times.txt": "trip_id,arrival_time,stop_id,stop_sequence\nT1,08:00:00,0041,1\nT1,08:05:00,0042,2\nT1,08:05:00,0042,2\nT2, 7:00:00,0041,1\n",
}


def make_feed_dir(root: str, members: dict[str, str]) -> str:
    os.makedirs(root, exist_ok=True)
    for name, text in members.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(text)
    return root


def make_zip(path: str, members: dict[str, str]) -> str:
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode("utf-8"))
    return path


@pytest.mark.parametrize("kind", ["folder", "zip"])
def test_read_feed_table_keeps_text(spark, scratch, kind):
    feed = make_feed_dir(f"{scratch}/feed", MEMBERS) if kind == "folder" else make_zip(f"{scratch}/feed.zip", MEMBERS)
    routes = read_feed_table(spark, feed, "routes")
    assert routes.columns == ["route_type", "route_id", "route_short_name", "route_long_name", "agency_id"]
    got = {r.route_id: r for r in routes.collect()}
    assert got["007"].route_short_name == " S4" and got["007"].route_long_name == 'Ring "Nord"'
    assert got["R2"].route_short_name is None
    trips = read_feed_table(spark, feed, "trips")
    assert trips.columns[0] == "trip_id"
    stops = {r.stop_id: r for r in read_feed_table(spark, feed, "stops").collect()}
    assert stops["0041"].stop_name == "NA" and stops["0042"].stop_name == "Be ta "
    assert read_feed_table(spark, feed, "stop_times").count() == 4
    with pytest.raises(MissingFeedMember, match="calendar"):
        read_feed_table(spark, feed, "calendar")


@pytest.mark.parametrize("kind", ["folder", "zip"])
def test_ingest_feed(spark, scratch, kind):
    feed = make_feed_dir(f"{scratch}/feed", MEMBERS) if kind == "folder" else make_zip(f"{scratch}/feed.zip", MEMBERS)
    store = f"{scratch}/store"
    report = {r.table: (r.n_rows, r.n_columns) for r in ingest_feed(spark, feed, store).collect()}
    assert report == {"routes": (2, 5), "trips": (2, 3), "stops": (2, 5), "stop_times": (4, 4)}
    t = TransitTables(spark, store)
    assert dict(t.routes.dtypes)["route_type"] == "int" and dict(t.stops.dtypes)["stop_lat"] == "double"
    assert dict(t.stops.dtypes)["platform_code"] == "string"
    assert {r.stop_id for r in t.stops.collect()} == {"0041", "0042"}
    # A second ingest replaces the stored tables whole.
    smaller = dict(MEMBERS, **{"stop_times.txt": "trip_id,arrival_time,stop_id,stop_sequence\nT1,08:00:00,0041,1\n"})
    feed2 = make_feed_dir(f"{scratch}/feed2", smaller)
    ingest_feed(spark, feed2, store).collect()
    assert TransitTables(spark, store).stop_times.count() == 1


def test_parts_bind_by_their_own_header(spark, scratch):
    # Made-up parts of one member: other column orders, a byte-order mark, a missing column.
    parts = {
        "part 0.csv": "route_id,route_short_name,route_type\n1,one,3\n",
        "part-1.csv": "\ufeffroute_short_name,route_type,route_id\ntwo,3,2\n\"t\nwo\",3,22\n",
        "part-2.csv": "route_type,route_id\n3,3\n",
    }
    make_feed_dir(f"{scratch}/feed/routes.txt", parts)
    routes = read_feed_table(spark, f"{scratch}/feed", "routes")
    assert routes.columns == ["route_id", "route_short_name", "route_type"]
    assert sorted((r.route_id, r.route_short_name) for r in routes.collect()) == [("1", "one"), ("2", "two"), ("22", "t\nwo"), ("3", None)]


@pytest.mark.parametrize("kind", ["folder", "zip"])
def test_values_of_several_lines_stay_whole(spark, scratch, kind):
    # A made-up stop name with line breaks of both kinds.
    members = dict(MEMBERS, **{"stops.txt": 'stop_id,stop_name,stop_lat,stop_lon\n1,"Old\nTown, ""A""\r\nEast",1,2\n2,b,,\n'})
    feed = make_feed_dir(f"{scratch}/feed", members) if kind == "folder" else make_zip(f"{scratch}/feed.zip", members)
    got = {r.stop_id: r.stop_name for r in read_feed_table(spark, feed, "stops").collect()}
    assert got == {"1": 'Old\nTown, "A"\r\nEast', "2": "b"}


def test_text_that_is_no_number_fails_and_keeps_the_store(spark, scratch):
    head = "trip_id,arrival_time,stop_id,stop_sequence\n"
    store = f"{scratch}/store"
    good = dict(MEMBERS, **{"stop_times.txt": head + "T1,08:00:00,0041,1.0\nT1,08:05:00,0042, \n"})
    ingest_feed(spark, make_feed_dir(f"{scratch}/good", good), store)
    bad = dict(MEMBERS, **{"routes.txt": "route_id,route_type\n9,3\n", "stop_times.txt": head + "T1,08:00:00,0041,first\n"})
    with pytest.raises(Exception, match="stop_sequence holds text that is no int: first"):
        ingest_feed(spark, make_feed_dir(f"{scratch}/bad", bad), store)
    t = TransitTables(spark, store)
    assert t.routes.count() == 2 and sorted(r.stop_sequence or 0 for r in t.stop_times.collect()) == [0, 1]


def test_a_stop_between_two_tables_leaves_the_old_store(spark, scratch, monkeypatch):
    store = f"{scratch}/store"
    ingest_feed(spark, make_feed_dir(f"{scratch}/old", MEMBERS), store)
    reader = TransitTables(spark, store)
    assert reader.trips.count() == 2
    new = {name: text + (text.splitlines()[1] + "\n") * 5 for name, text in MEMBERS.items()}
    write, written = feed_module.typed_feed_table, []

    def stop_at_third(df, table):
        written.append(table)
        if len(written) == 3:
            raise RuntimeError("stopped")
        return write(df, table)

    monkeypatch.setattr(feed_module, "typed_feed_table", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest_feed(spark, make_feed_dir(f"{scratch}/new", new), store)
    assert [TransitTables(spark, store).table(t).count() for t in ("routes", "trips", "stops", "stop_times")] == [2, 2, 2, 4]
    monkeypatch.undo()
    ingest_feed(spark, f"{scratch}/new", store)
    assert [TransitTables(spark, store).table(t).count() for t in ("routes", "trips", "stops", "stop_times")] == [7, 7, 7, 9]
    # Who began to read before the switch goes on with the tables of that time.
    assert [reader.table(t).count() for t in ("routes", "stop_times")] == [2, 4]


def test_archive_members_are_read_block_by_block(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 1000)
    text = "a,b\n" + "".join(f"{i},é{i}\n" for i in range(3000))
    path = make_zip(f"{scratch}/feed 1.zip", {"stops.txt": text, "other/x.txt": "a\n1\n", "empty.txt": ""})
    assert archives.member_names(spark, path) == ["stops.txt", "other/x.txt", "empty.txt"]
    blocks = archives.read_members(spark, path, ["stops.txt", "empty.txt"])
    assert blocks.rdd.getNumPartitions() == 2
    rows = blocks.collect()
    assert b"\n".join(bytes(r.lines) for r in rows) + b"\n" == text.encode()
    assert read_feed_table(spark, path, "stops").count() == 3000


def test_ingest_feed_fails_on_missing_required_member(spark, scratch):
    members = {k: v for k, v in MEMBERS.items() if k != "stops.txt"}
    with pytest.raises(MissingFeedMember, match="stops.txt"):
        ingest_feed(spark, make_feed_dir(f"{scratch}/feed", members), f"{scratch}/store")


def test_ingest_delays_types_and_route_fill(spark, scratch):
    # Made-up delay file without a route_id column.
    text = (
        "service_date,trip_id,stop_id,planned_arrival,actual_arrival,delay_min,reason,recorded_at\n"
        "2025-11-03,T1,0041,08:00:00,08:01:30,1.5,Signal_Failure ,2025-11-03T08:05:00.123456\n"
        "2025-11-03,T1,0041,08:00:00,08:01:30,1.5,Signal_Failure ,2025-11-03T08:05:00.123456\n"
        "2025-11-04,TX,0042,24:10:00,,,,2025-11-05T01:00:00.000000\n"
    )
    path = f"{scratch}/delays.csv"
    with open(path, "w") as f:
        f.write(text)
    trips = spark.createDataFrame([("T1", "007")], "trip_id string, route_id string")
    stored = ingest_delays(spark, path, f"{scratch}/store", trips)
    assert stored.columns == ["service_date", "trip_id", "stop_id", "route_id", "planned_arrival", "actual_arrival", "delay_min", "reason", "recorded_at"]
    rows = sorted(stored.collect(), key=lambda r: r.trip_id)
    assert len(rows) == 3
    assert rows[0].service_date == dt.date(2025, 11, 3) and rows[0].delay_min == 1.5 and rows[0].route_id == "007"
    assert rows[0].reason == "Signal_Failure " and rows[0].recorded_at == dt.datetime(2025, 11, 3, 8, 5, 0, 123456)
    assert rows[2].route_id is None and rows[2].delay_min is None and rows[2].actual_arrival is None


def test_csv_round_trip(spark, scratch):
    rows = [("a", " lead", 'q"uote', 1.0000000001, dt.datetime(2025, 11, 3, 1, 2, 3, 456789), dt.date(2025, 11, 3), True),
            ("b", None, "", None, None, None, False), ("c", "two\nlines", "\r\n", None, None, None, True)]
    df = spark.createDataFrame(rows, "k string, s string, t string, x double, ts timestamp, d date, flag boolean")
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_publish_is_all_or_nothing(spark, scratch):
    root = f"{scratch}/outputs"
    assert current_run_folder(spark, root) is None
    first = new_run_folder(root)
    spark.range(3).write.parquet(f"{first}/a")
    publish(spark, root, first)
    assert current_run_folder(spark, root).endswith(first.rsplit("/", 1)[-1])
    unfinished = new_run_folder(root)
    spark.range(5).write.parquet(f"{unfinished}/a")
    assert current_run_folder(spark, root).endswith(first.rsplit("/", 1)[-1])
