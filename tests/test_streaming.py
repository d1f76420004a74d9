"""Files that arrive in the landing folder, and what readers of the store see of them."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellload.sinks import CellStore
from cellload.streaming.stream_load import read_quarantine, stream_load
from cellload.tables import spec


def _arrive(spark, landing, shard, *lines):
    rows = [(shard, i, line) for i, line in enumerate(lines, 1)]
    path = f"{landing}/shard={shard}"
    spark.createDataFrame(rows, "shard int, line_no int, line string").drop("shard").coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_600_000_000 + shard,) * 2)


def _ids(store):
    return {r.row_key: bytes(r.value).decode() for r in store.visible("reason").where("qualifier = 'r_reason_id'").collect()}


def test_a_backlog_of_files_is_loaded_in_few_batches(spark, tmp_root):
    store, landing = CellStore(spark, f"{tmp_root}/store"), f"{tmp_root}/landing"
    for shard in range(8, 13):
        _arrive(spark, landing, shard, f"1|R{shard}|x", f"{shard}|S|x", f"{shard}|T{shard}|x")
    run = lambda: stream_load(spark, landing, spec("reason"), store, f"{tmp_root}/checkpoint", "reasons").awaitTermination()
    run()
    want = {"0b1": "R12"} | {f"0b{shard:b}": f"T{shard}" for shard in range(8, 13)}
    assert _ids(store) == want and len(store.loads("reason")) == 1
    _arrive(spark, landing, 13, "1|R13|x")
    run()
    assert _ids(store) == want | {"0b1": "R13"} and len(store.loads("reason")) == 2


def test_a_bad_file_stops_the_stream_after_the_files_before_it(spark, tmp_root):
    store, landing = CellStore(spark, f"{tmp_root}/store"), f"{tmp_root}/landing"
    # The line in shard 3 is malformed on purpose.
    for shard, lines in ((1, ["1|A|x"]), (2, ["2|B|x"]), (3, ["3|C|x", "y|C|x"]), (4, ["4|D|x"])):
        _arrive(spark, landing, shard, *lines)
    with pytest.raises(StreamingQueryException, match="bad line in reason: shard 3 line 2"):
        stream_load(spark, landing, spec("reason"), store, f"{tmp_root}/checkpoint", "reasons").awaitTermination()
    assert _ids(store) == {"0b1": "A", "0b10": "B"}


def test_many_small_files_do_not_take_a_task_each(spark, tmp_root):
    store, landing = CellStore(spark, f"{tmp_root}/store"), f"{tmp_root}/landing"
    os.makedirs(landing)
    kinds = pa.schema([("shard", pa.int32()), ("line_no", pa.int32()), ("line", pa.string())])
    for shard in range(1, 61):
        # Every tenth line is malformed on purpose.
        line = f"{shard}|R{shard}|x" if shard % 10 else "y|R|x"
        pq.write_table(pa.table([[shard], [1], [line]], schema=kinds), f"{landing}/{shard}.parquet")
    query = stream_load(spark, landing, spec("reason"), store, f"{tmp_root}/checkpoint", "reasons", f"{tmp_root}/quarantine")
    query.awaitTermination()
    assert _ids(store) == {f"0b{shard:b}": f"R{shard}" for shard in range(1, 61) if shard % 10}
    assert read_quarantine(spark, f"{tmp_root}/quarantine").count() == 6
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) < 20
