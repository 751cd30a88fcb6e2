"""The event log as a stream whose offsets are ``seq`` values.

The log is a Parquet file, or a folder that Parquet files are added to, in any
file system that Arrow can reach. A micro-batch is a range of ``seq``, so file
names and times do not matter, a restart goes on exactly where the checkpoint
ends, and a replay reads the same events again. Of each file only row groups
whose ``seq`` range is asked for are read.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from landmerge.sources import landing

# The reader runs in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEFORE_ALL = -(2**63)  # the offset of an empty log


class RowGroup(InputPartition):
    def __init__(self, path: str, number: int, after: int, upto: int):
        self.path, self.number, self.after, self.upto = path, number, after, upto


class ArrivalLogReader(DataSourceStreamReader):
    """Reads events with ``after < seq <= upto`` from the log at ``uri``."""

    def __init__(self, uri: str, columns: list[str], last: int | None = None):
        self.uri = uri
        self.columns = columns
        self.last = last
        self.ranges: dict[str, list[tuple[int, int]]] = {}  # files are written once

    def _row_groups(self) -> Iterator[tuple[str, int, int, int]]:
        """File, number, least and greatest ``seq`` of every row group."""
        import pyarrow.compute as pc
        import pyarrow.dataset as ds
        import pyarrow.parquet as pq

        log = ds.dataset(self.uri, format="parquet")
        for path in log.files:
            if path not in self.ranges:
                with log.filesystem.open_input_file(path) as file:
                    found, parquet = [], pq.ParquetFile(file)
                    for i in range(parquet.num_row_groups):
                        group = parquet.metadata.row_group(i)
                        at = next(c for c in range(group.num_columns) if group.column(c).path_in_schema == "seq")
                        known = group.column(at).statistics
                        if known is None or not known.has_min_max:
                            known = pc.min_max(parquet.read_row_group(i, columns=["seq"])["seq"]).as_py()
                            found.append((known["min"], known["max"]))
                        else:
                            found.append((known.min, known.max))
                    self.ranges[path] = found
            for i, (least, greatest) in enumerate(self.ranges[path]):
                if least is not None:
                    yield path, i, least, greatest

    def initialOffset(self) -> dict:
        return {"seq": BEFORE_ALL}

    def latestOffset(self) -> dict:
        newest = max((greatest for *_, greatest in self._row_groups()), default=BEFORE_ALL)
        return {"seq": newest if self.last is None else min(newest, self.last)}

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        after, upto = start["seq"], end["seq"]
        return [RowGroup(path, i, after, upto) for path, i, least, greatest in self._row_groups() if greatest > after and least <= upto]

    def read(self, partition: RowGroup) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.dataset as ds
        import pyarrow.parquet as pq

        with ds.dataset(self.uri, format="parquet").filesystem.open_input_file(partition.path) as file:
            parquet = pq.ParquetFile(file)
            for batch in parquet.iter_batches(row_groups=[partition.number], columns=self.columns):
                seq = batch.column("seq")
                new = batch.filter(pc.and_(pc.greater(seq, partition.after), pc.less_equal(seq, partition.upto)))
                # Some writers store instants in nanoseconds without a zone.
                instant = pa.timestamp("us", tz="UTC")
                yield pa.RecordBatch.from_arrays([
                    new.column(c).cast(instant, safe=False) if pa.types.is_timestamp(new.column(c).type) else new.column(c)
                    for c in self.columns], self.columns)


class ArrivalLog(DataSource):
    """``format("arrival_log").load(path)``; columns as in :func:`landmerge.schema.arrivals_schema`."""

    @classmethod
    def name(cls) -> str:
        return "arrival_log"

    def schema(self) -> str:
        return "seq bigint, received_at timestamp, event_id string, event_type string, payload string"

    def streamReader(self, schema: StructType) -> ArrivalLogReader:
        last = self.options.get("last")
        return ArrivalLogReader(self.options["uri"], schema.fieldNames(), None if last is None else int(last))


def arrivals_stream(spark: SparkSession, log: str, last: int | None = None) -> DataFrame:
    """Stream the events of ``log``, in order of ``seq``; up to the event ``last``, if one is given."""
    spark.dataSource.register(ArrivalLog)
    reader = spark.readStream.format("arrival_log").option("uri", landing.arrow_uri(log))
    return (reader if last is None else reader.option("last", last)).load()
