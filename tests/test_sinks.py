"""Sink round trips through file-backed test doubles of the external stores."""

import glob
import json
import os

from rivulet.plans import sensors
from rivulet.sinks.custom import FolderWriter, write_with
from rivulet.sinks.stores import index_documents, write_hash
from rivulet.sinks.text import write_lines
from rivulet.sources.text import read_lines


class FileHashClient:
    """Stands in for a key-value client: each pipeline appends its HSET calls to a file."""

    def __init__(self, folder):
        self.folder = folder

    def pipeline(self):
        return self

    def hset(self, key, field, value):
        self.calls = getattr(self, "calls", []) + [(key, field, value)]

    def execute(self):
        path = os.path.join(self.folder, f"{os.getpid()}-{id(self)}.jsonl")
        with open(path, "a", encoding="utf-8") as f:
            for c in self.calls:
                f.write(json.dumps(c) + "\n")
        self.calls = []


def replay_hash(folder):
    store = {}
    for path in sorted(glob.glob(os.path.join(folder, "*.jsonl"))):
        for line in open(path, encoding="utf-8"):
            key, field, value = json.loads(line)
            store.setdefault(key, {})[field] = value
    return store


def test_hash_write_is_idempotent(spark, scratch):
    df = spark.createDataFrame([("sensor", "a", '{"vc":50}'), ("sensor", "b", '{"vc":30}')],
                               "hash_key string, field string, value string")
    write_hash(df, lambda: FileHashClient(scratch), batch=1)
    first = replay_hash(scratch)
    write_hash(df, lambda: FileHashClient(scratch), batch=1)
    assert replay_hash(scratch) == first == {"sensor": {"a": '{"vc":50}', "b": '{"vc":30}'}}


class FileIndexClient:
    """Stands in for a search-index client: bulk actions are appended to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"bulk-{os.getpid()}.jsonl")

    def bulk(self, actions):
        with open(self.path, "a", encoding="utf-8") as f:
            for a in actions:
                f.write(json.dumps(a) + "\n")


def test_index_documents_bulk(spark, scratch):
    df = spark.createDataFrame([("sensor", "a", "{}"), ("sensor", "b", "{}")], "index string, doc_id string, source string")
    index_documents(df, lambda: FileIndexClient(scratch), batch=10)
    docs = {}
    for path in glob.glob(os.path.join(scratch, "bulk-*.jsonl")):
        for line in open(path, encoding="utf-8"):
            a = json.loads(line)
            docs[(a["_index"], a["_id"])] = a["_source"]
    assert docs == {("sensor", "a"): "{}", ("sensor", "b"): "{}"}


def test_folder_writer_replaces_retried_output(spark, scratch):
    df = spark.range(100).repartition(4)
    target = os.path.join(scratch, "dest")
    write_with(df, lambda: FolderWriter(target))
    write_with(df, lambda: FolderWriter(target))
    back = spark.read.schema("id long").json(target)
    assert sorted(r.id for r in back.collect()) == list(range(100))


def test_text_lines_round_trip_keeps_carriage_returns(spark, scratch):
    # made-up lines with a carriage return, blanks, an empty line and non-ASCII text
    lines = ["a,1,2\r", "  b  ", "", "ünïcode,3"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "n long, text string")
    target = os.path.join(scratch, "text")
    write_lines(df.coalesce(1), "text", target)
    assert sorted(r.value for r in read_lines(spark, target).collect()) == sorted(lines)


def test_latest_readings_reach_hash_and_index(spark, data_dir, scratch):
    from rivulet.plans import sensors
    folder = os.path.join(data_dir, "odd")
    hash_dir, index_dir = os.path.join(scratch, "hash"), os.path.join(scratch, "index")
    os.makedirs(hash_dir)
    os.makedirs(index_dir)
    fields = sensors.send_latest_to_hash(spark, folder, lambda: FileHashClient(hash_dir))
    sensors.send_latest_to_hash(spark, folder, lambda: FileHashClient(hash_dir))
    want = {r.field: r.value for r in fields.collect()}
    assert replay_hash(hash_dir) == {"sensor": want}
    docs = sensors.index_latest(spark, folder, lambda: FileIndexClient(index_dir))
    indexed = {}
    for path in glob.glob(os.path.join(index_dir, "bulk-*.jsonl")):
        for line in open(path, encoding="utf-8"):
            a = json.loads(line)
            indexed[a["_id"]] = a["_source"]
    assert indexed == {r.doc_id: r.source for r in docs.collect()} and indexed == want


def test_loading_readings_twice_reports_each_refusal_once(spark, scratch):
    rows = [(1, "a", 10, 5), (2, "a", 10, 6), (3, "b", 10, 7), (4, None, 10, 8), (5, "c" * 21, 10, 9)]
    folder, table = f"{scratch}/tables", f"{scratch}/stored"
    spark.createDataFrame(rows, "seq long, id string, ts long, vc int").write.parquet(f"{folder}/water_readings.parquet")
    spark.createDataFrame([("z", 1, 1)], "id string, ts long, vc int").write.parquet(table)

    def load():
        refused = sensors.insert_new_readings(spark, folder, spark.read.parquet(table), lambda new: new.write.mode("append").parquet(table))
        return sorted(r.seq for r in refused.collect()), {(r.id, r.ts, r.vc) for r in spark.read.parquet(table).collect()}

    stored = {("z", 1, 1), ("a", 10, 5), ("b", 10, 7)}
    assert load() == ([2, 4, 5], stored)
    assert load() == ([1, 2, 3, 4, 5], stored)
    assert spark.read.parquet(table).count() == 3
