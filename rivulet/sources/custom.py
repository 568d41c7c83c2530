"""A user-defined source of feed lines, read in parallel partitions, for batch and streaming.

The source serves one feed of a line table (``feed, offset, line`` in Parquet files) as
``offset, line`` rows. A stream's position is the highest line offset delivered of its
feed. Each micro-batch reads the offsets after that position up to the feed's newest one.
Executors share the work by row groups, as they lie in the files, and leave out those whose
statistics rule out new lines. So a batch reads each row group once, however the lines are
ordered and whatever gaps their offsets have. Small tables are cut within their row groups
until there are ``partitions`` tasks. Positions are checkpointed by Spark, so a restarted
query resumes after the last committed offset.

A line that was shipped twice comes twice from the source itself, as its copies may lie in
different files. :func:`read_feed_lines` drops them from a table; the jobs in
:mod:`rivulet.streaming.jobs` drop them from a stream, with ``dropDuplicates``.

:func:`read_feed_lines` registers the source and returns the stream (or the table). By
hand: ``spark.dataSource.register(FeedLineSource)``, then
``spark.readStream.format("feed_lines").option("path", ...).option("feed", ...)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "offset bigint, line string"

# Rows of small row groups that one task reads together.
TASK_ROWS = 1_000_000


@dataclass
class Piece(InputPartition):
    """Row groups read by one task, or one of several equal ``shares`` of each."""

    groups: list[tuple[str, int]]  # file, number of the row group
    low: int   # exclusive
    high: int  # inclusive
    share: int = 0
    shares: int = 1


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _row_groups(path: str, feed: str) -> Iterator[tuple]:
    """Row groups that may hold ``feed``: file part, number, rows, lowest and highest offset (if known), and whether all rows are of the feed."""
    import pyarrow.dataset as ds

    for fragment in ds.dataset(_local(path), format="parquet").get_fragments(ds.field("feed") == feed):
        meta = fragment.metadata
        at_offset, at_feed = (meta.schema.names.index(name) for name in ("offset", "feed"))
        for number in range(meta.num_row_groups):
            group = meta.row_group(number)
            offsets, feeds = group.column(at_offset).statistics, group.column(at_feed).statistics
            known = feeds is not None and feeds.has_min_max
            if known and not feeds.min <= feed <= feeds.max:
                continue
            low, high = (offsets.min, offsets.max) if offsets is not None and offsets.has_min_max else (None, None)
            yield fragment, number, group.num_rows, low, high, known and feeds.min == feeds.max


def _max_offset(path: str, feed: str, cap: int | None) -> int:
    """Highest offset of ``feed`` in the table; every feed counts its lines on its own.

    Footers tell for row groups that hold one feed. Mixed ones are read, two columns each,
    from the highest offset down, until no other can hold a higher one.
    """
    import pyarrow.compute as pc
    import pyarrow.dataset as ds

    best, mixed = -1, []
    for fragment, number, _, _, high, pure in _row_groups(path, feed):
        if pure and high is not None:
            best = max(best, int(high))
        else:
            mixed.append((float("inf") if high is None else high, len(mixed), fragment, number))
    for high, _, fragment, number in sorted(mixed, reverse=True):
        if high <= best or (cap is not None and best >= cap):
            break
        group = fragment.subset(row_group_ids=[number])
        top = pc.max(group.to_table(columns=["offset"], filter=ds.field("feed") == feed)["offset"]).as_py()
        best = max(best, -1 if top is None else int(top))
    return best if cap is None else min(best, cap)


def _pieces(path: str, feed: str, low: int, high: int, parts: int) -> list[Piece]:
    """The offsets after ``low`` up to ``high``, dealt to at least ``parts`` tasks."""
    if high <= low:
        return []
    groups = [(fragment.path, number, rows) for fragment, number, rows, least, most, _ in _row_groups(path, feed)
              if least is None or (least <= high and most > low)]
    most_rows = min(TASK_ROWS, -(-sum(rows for *_, rows in groups) // parts))
    packed, room = [], 0
    for file, number, rows in groups:
        if rows > room:
            packed.append([])
            room = most_rows
        packed[-1].append((file, number))
        room -= rows
    shares = -(-parts // len(packed)) if packed else 1
    return [Piece(some, low, high, share, shares) for some in packed for share in range(shares)]


def _read_piece(feed: str, piece: Piece) -> Iterator[pa.RecordBatch]:
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    for path, number in piece.groups:
        with pq.ParquetFile(path) as file:
            rows = file.metadata.row_group(number).num_rows
            first, last = (rows * share // piece.shares for share in (piece.share, piece.share + 1))
            at = 0
            for batch in file.iter_batches(row_groups=[number], columns=["feed", "offset", "line"]):
                own = batch.slice(max(0, first - at), max(0, min(last - at, len(batch)) - max(0, first - at)))
                at += len(batch)
                offset = own["offset"]
                wanted = pc.and_(pc.equal(own["feed"], feed), pc.and_(pc.greater(offset, piece.low), pc.less_equal(offset, piece.high)))
                lines = own.filter(wanted)
                yield pa.RecordBatch.from_arrays([lines["offset"].cast(pa.int64()), lines["line"].cast(pa.string())], ["offset", "line"])
                if at >= last:
                    break


class _Options:
    def __init__(self, options: dict):
        self.path = options["path"]
        self.feed = options["feed"]
        self.partitions = int(options.get("partitions", "4"))
        self.start = int(options.get("start_after", "-1"))
        cap = options.get("max_offset")
        self.cap = int(cap) if cap is not None else None


class FeedLineSource(DataSource):
    """Lines of one feed, with their offsets."""

    @classmethod
    def name(cls) -> str:
        return "feed_lines"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return FeedLineBatchReader(_Options(self.options))

    def streamReader(self, schema):
        return FeedLineStreamReader(_Options(self.options))


class FeedLineBatchReader(DataSourceReader):
    """Reads the whole feed once."""

    def __init__(self, opts: _Options):
        self.opts = opts

    def partitions(self):
        top = _max_offset(self.opts.path, self.opts.feed, self.opts.cap)
        return _pieces(self.opts.path, self.opts.feed, self.opts.start, top, self.opts.partitions)

    def read(self, partition: Piece):
        yield from _read_piece(self.opts.feed, partition)


class FeedLineStreamReader(DataSourceStreamReader):
    """Reads the offsets after the last committed position, per micro-batch."""

    def __init__(self, opts: _Options):
        self.opts = opts

    def initialOffset(self) -> dict:
        return {"offset": self.opts.start}

    def latestOffset(self) -> dict:
        return {"offset": max(self.opts.start, _max_offset(self.opts.path, self.opts.feed, self.opts.cap))}

    def partitions(self, start: dict, end: dict):
        return _pieces(self.opts.path, self.opts.feed, int(start["offset"]), int(end["offset"]), self.opts.partitions)

    def read(self, partition: Piece):
        yield from _read_piece(self.opts.feed, partition)

    def commit(self, end: dict) -> None:
        pass


def read_feed_lines(spark, path: str, feed: str, stream: bool = True, partitions: int = 4,
                    max_offset: int | None = None, start_after: int = -1):
    """``offset, line`` rows of one feed through :class:`FeedLineSource`, as a stream or a table.

    ``max_offset`` caps what is visible (lines landed so far); ``start_after`` skips the
    offsets up to and including it. A table has each line once; a stream has repeated shipments too.
    """
    spark.dataSource.register(FeedLineSource)
    reader = spark.readStream if stream else spark.read
    reader = (reader.format(FeedLineSource.name()).option("path", path).option("feed", feed)
              .option("partitions", str(partitions)).option("start_after", str(start_after)))
    if max_offset is not None:
        reader = reader.option("max_offset", str(max_offset))
    if stream:
        return reader.load()
    tasks = len(_pieces(path, feed, start_after, _max_offset(path, feed, max_offset), partitions))
    return reader.load().repartition(max(partitions, tasks), "offset").dropDuplicates(["offset"])
