"""Training rows, sharded evenly across tasks and cached on executors for zero-copy reads from Python.

A fit scans the same rows thousands of times, and transferring them from Spark's cache to Python costs more than the
scan itself. Each task therefore writes its shard (:class:`Share`) to its executor's scratch directory once, as an Arrow
file that later tasks memory-map. Spark caches only the shard's metadata, which is enough to schedule those tasks on
that executor and to recompute the shard if the executor is lost. The files are only a cache: no result depends on them.
"""

import base64
import fcntl
import itertools
import math
import os
import pickle
import shutil
import tempfile
import time
import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import lru_cache, partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import (
    RDD,
    Accumulator,
    Broadcast,
    SparkContext,
    StorageLevel,
    TaskContext,
    cloudpickle,
)
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from thresher.functions.workers import prepare_for_short_tasks
from thresher.learner.blocks import (
    MAX_BLOCK_BYTES,
    Block,
    serialize_block,
    deserialize_blocks,
)
from thresher.learner.bundles import Bundle, joint_codes

Result = TypeVar("Result")

# Maximum number of slices per stored block. Each slice goes to a different task.
SLICES_PER_BLOCK = 16
# Each task merges its slices into blocks of about this many rows.
MERGED_BLOCK_ROWS = 2**17
# Job property that carries the aggregation request. Spark copies properties into every task and its event log.
REQUEST_PROPERTY = "thresher.question"
MAX_QUESTION_BYTES = 2**16
# Each memory-mapped shard uses one of the worker's file descriptors.
MAX_OPEN_SHARDS = 128


class Share(NamedTuple):
    """One task's shard of the table. ``rows`` and ``models`` hold the row and model counts of each segment.

    Each block's codes end with the joint codes of its segment's ``bundles``.
    """

    fit_id: str
    number: int
    rows: dict[int, int]
    models: dict[int, int]
    bundles: dict[int, list[Bundle]]
    mapped: list[tuple[Block, np.ndarray]] | None = None

    @property
    def folder(self) -> str:
        return f"{_scratch_folder(self.fit_id)}/{self.number}"

    def opened(self) -> "Share":
        """Return a copy of the shard with its files memory-mapped. They stay mapped while the copy is referenced."""
        mapped = []
        margin_buffer = np.asarray(np.memmap(f"{self.folder}/margins", float, "r+"))
        with pa.memory_map(f"{self.folder}/rows") as rows_file:
            for block in deserialize_blocks(pa.ipc.open_stream(rows_file)):
                size = self.models[block.segment] * (len(block.labels) + 1)
                mapped.append(
                    (
                        block,
                        margin_buffer[:size].reshape(self.models[block.segment], -1),
                    )
                )
                margin_buffer = margin_buffer[size:]
        return self._replace(mapped=mapped)

    def blocks(self) -> Iterator[tuple[Block, np.ndarray]]:
        """Yield each block with a writable margin cache per model, which persists across tasks (initially rows + 1 zeros).

        The file lock guards against a zombie attempt of an earlier task that may still be running.
        """
        with open(f"{self.folder}/rows", "rb") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            yield from self.mapped or self.opened().mapped


class SharedOutTable:
    """The ``column_indices`` code columns of ``blocks``, limited to the segments in ``models``, in ``tasks`` shards.

    The joint codes of each segment's ``bundles`` are stored too. Bundles identify features by their position in
    ``column_indices``. ``job_seconds`` accumulates the overhead of :meth:`fetch`, excluding the scans themselves.
    """

    def __init__(
        self,
        blocks: DataFrame,
        column_indices: Sequence[int],
        models: Mapping[int, int],
        bundles: Mapping[int, list[Bundle]],
        tasks: int,
    ):
        self.spark = blocks.sparkSession
        self.tasks = tasks
        self.job_seconds = 0.0
        self._cores = self.spark.sparkContext.defaultParallelism
        codes = F.transform(
            F.lit(list(column_indices)), lambda col_idx: F.col("codes")[col_idx]
        )
        selected_df = blocks.filter(F.col("segment").isin(list(models))).withColumn(
            "codes", codes
        )
        self._slices = selected_df.select(*Block._fields).rdd.mapPartitionsWithIndex(
            partial(_distribute_slices, tasks=tasks)
        )
        self._write = partial(
            _write_shard,
            fit_id=uuid.uuid4().hex,
            models=dict(models),
            bundles=dict(bundles),
        )
        self._not_found = self.spark.sparkContext.accumulator(
            (), AddingAccumulatorParam(())
        )
        self._shares = self._written(self._slices).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._scans: dict[Callable, Broadcast] = {}
        self._answers = self.spark.sparkContext.accumulator(
            (), AddingAccumulatorParam(())
        )
        self._names = None
        self._answering = None
        self._answering_for = None

    def fetch(
        self, scan: Callable[..., Iterable], lasting: tuple, dynamic_args: tuple
    ) -> list:
        """Collect ``scan(shard, *lasting, *dynamic_args)`` over all shards. Optimized for thousands of calls.

        Defining and collecting an RDD takes longer than scanning a million rows, so one RDD is reused while ``lasting``
        is unchanged. The plain values in ``dynamic_args`` are sent as a job property, and the results are returned
        through an accumulator. Falls back to :meth:`run` unless every shard responds to this specific request.
        """
        context = self.spark.sparkContext
        request_id = uuid.uuid4().hex
        responses = self._answers
        payload = base64.b64encode(
            zlib.compress(pickle.dumps((request_id, dynamic_args)), 1)
        ).decode()
        if len(payload) <= MAX_QUESTION_BYTES:
            if self._answering_for != (scan, lasting):
                handler = _get_handler_broadcast(context, scan)
                self._answering = self._bare_names().mapPartitionsWithIndex(
                    lambda no, partition_shards: handler.value(
                        no, partition_shards, lasting, responses
                    )
                )
                self._answering_for = scan, lasting
            responses.value, start_time = (), time.perf_counter()
            context.setLocalProperty(REQUEST_PROPERTY, payload)
            try:
                # Avoid blocking actions: their closure cleaning parses two of Spark's largest classes on every call.
                self._answering._jrdd.countAsync().get()
            finally:
                context.setLocalProperty(REQUEST_PROPERTY, None)
            by_partition = {
                idx: response
                for response_id, idx, *response in responses.value
                if response_id == request_id
            }
            if len(by_partition) == self.tasks:
                results, durations = zip(*by_partition.values())
                self.job_seconds += (
                    time.perf_counter()
                    - start_time
                    - max(*durations, sum(durations) / self._cores)
                )
                return list(itertools.chain(*results))
            self._forget_names()
        return self.run(scan, (*lasting, *dynamic_args), RDD.collect)

    def run(
        self,
        scan: Callable[..., Iterable],
        arguments: tuple,
        action: Callable[[RDD], Result],
    ) -> Result:
        """Apply ``action`` to the RDD of ``scan(shard, *arguments)`` results over all shards.

        ``scan`` is broadcast only once, so ``arguments`` should be plain values. If Spark schedules a task on an
        executor that lacks its shard, the job is retried and the shard is rebuilt where it is needed.
        """
        if scan not in self._scans:
            self._scans[scan] = self.spark.sparkContext.broadcast(
                _PicklableFunction(partial(_scan_shards, scan))
            )
        handler = self._scans[scan]
        not_found = self._not_found
        shards = self._shares
        missing_ids = set()
        while True:
            not_found.value = ()
            result = action(
                shards.mapPartitionsWithIndex(
                    lambda _, records: handler.value(records, arguments, not_found)
                )
            )
            if not not_found.value:
                return result
            if missing_ids.issuperset(not_found.value):
                raise OSError(
                    "The executors' scratch folders lose files as soon as they are written"
                )
            missing_ids.update(not_found.value)
            rebuilt = self._written(
                self._slices.filter(lambda keyed_slice: keyed_slice[0] in missing_ids)
            )
            shards = self._shares.filter(
                lambda shard: Share(*shard).number not in missing_ids
            ).union(rebuilt)

    def close(self) -> None:
        """Delete the shard files and release cached data. Spark removes any leftover files when their executor exits."""
        with suppress(Py4JError):
            self._shares.foreach(
                lambda shard: shutil.rmtree(
                    _scratch_folder(Share(*shard).fit_id), ignore_errors=True
                )
            )
        self._forget_names()
        self._shares.unpersist()
        for broadcast in self._scans.values():
            broadcast.destroy()

    def _bare_names(self) -> RDD:
        """Return shard metadata cached with the shards, checkpointed so Spark need not walk and send its lineage per job."""
        if self._names is None:
            self._names = self._shares.map(tuple).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
            self._names.checkpoint()
            self._names.count()
        return self._names

    def _forget_names(self) -> None:
        """Invalidate the checkpointed metadata, which cannot track a shard that is rebuilt on another executor."""
        if self._names is not None:
            self._names.unpersist()
        self._names, self._answering_for = None, None

    def _written(self, slices: RDD) -> RDD:
        return slices.partitionBy(self.tasks, int).mapPartitions(self._write)


class _PicklableFunction:
    """Wrap a function so that a broadcast, which uses plain pickle, can send it to executors without this package."""

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _scratch_folder(fit_id: str) -> str:
    """Return the fit's scratch directory, inside the spill directory that the executor gives its Python workers."""
    return f"{os.environ['SPARK_LOCAL_DIRS'].split(',')[0]}/thresher-{fit_id}"


def _distribute_slices(
    partition: int, rows: Iterable[Row], tasks: int
) -> Iterator[tuple[int, tuple]]:
    num_slices = min(tasks, SLICES_PER_BLOCK)
    round_robin = itertools.count(partition * num_slices)
    for segment, labels, draws, codes in itertools.starmap(Block.from_bytes, rows):
        size = math.ceil(len(labels) / num_slices)
        for start in range(0, len(labels), size):
            label_bytes, draw_bytes, *code_bytes = (
                array[start : start + size].tobytes()
                for array in (labels, draws, *codes)
            )
            yield next(round_robin) % tasks, (
                segment,
                label_bytes,
                draw_bytes,
                code_bytes,
            )


def _write_shard(
    slices: Iterable[tuple[int, tuple]],
    fit_id: str,
    models: dict[int, int],
    bundles: dict[int, list[Bundle]],
) -> Iterator[tuple]:
    """Write each shard to a temporary directory and rename it atomically, so no task reads a partial shard."""
    for shard_id, shard_slices in itertools.groupby(
        slices, lambda keyed_slice: keyed_slice[0]
    ):
        os.makedirs(_scratch_folder(fit_id), exist_ok=True)
        tmp_dir, row_counts = tempfile.mkdtemp(dir=_scratch_folder(fit_id)), Counter()
        schema = serialize_block(Block(0, np.empty(0), np.empty(0), [])).schema
        with pa.ipc.new_stream(f"{tmp_dir}/rows", schema) as writer, open(
            f"{tmp_dir}/margins", "wb"
        ) as margins_file:
            for block in _merge_slices(
                Block.from_bytes(*fields) for _, fields in shard_slices
            ):
                bundle_codes = (
                    [(block.codes[i], count) for i, count in bundle.items()]
                    for bundle in bundles[block.segment]
                )
                writer.write_batch(
                    serialize_block(
                        block._replace(
                            codes=[*block.codes, *map(joint_codes, bundle_codes)]
                        )
                    )
                )
                margins_file.write(
                    np.zeros((models[block.segment], len(block.labels) + 1))
                )
                row_counts[block.segment] += len(block.labels)
        shard = Share(
            fit_id,
            shard_id,
            *(
                {seg: values[seg] for seg in row_counts}
                for values in (row_counts, models, bundles)
            ),
        )
        if os.path.isdir(shard.folder):
            shutil.rmtree(tmp_dir)
        else:
            os.rename(tmp_dir, shard.folder)
        yield tuple(shard)


def _merge_slices(slices: Iterable[Block]) -> Iterator[Block]:
    def concat_blocks(parts: list[Block]) -> Block:
        segments, labels, draws, codes = zip(*parts)
        return Block(
            segments[0],
            np.concatenate(labels),
            np.concatenate(draws),
            [*map(np.concatenate, zip(*codes))],
        )

    buffers, row_counts = defaultdict(list), Counter()
    for block in slices:
        buffers[block.segment].append(block)
        row_counts[block.segment] += len(block.labels)
        if row_counts[block.segment] >= min(
            MERGED_BLOCK_ROWS,
            MAX_BLOCK_BYTES // sum(codes.itemsize for codes in block.codes),
        ):
            del row_counts[block.segment]
            yield concat_blocks(buffers.pop(block.segment))
    yield from map(concat_blocks, buffers.values())


def _scan_shards(
    scan: Callable, shares: Iterable[tuple], arguments: tuple, not_found: Accumulator
) -> Iterator:
    prepare_for_short_tasks()
    for shard in itertools.starmap(Share, shares):
        if os.path.isdir(shard.folder):
            yield from scan(shard, *arguments)
        else:
            not_found.add((shard.number,))


@lru_cache(maxsize=1)
def _get_handler_broadcast(context: SparkContext, scan: Callable) -> Broadcast:
    """Return one handler broadcast for all fits, since a worker evicts any broadcast its current task does not use."""
    return context.broadcast(_PicklableFunction(partial(_handle_request, scan, {})))


def _handle_request(
    scan: Callable,
    opened: dict,
    no: int,
    shares: Iterable,
    lasting: tuple,
    answers: Accumulator,
) -> list:
    """Scan the shards of partition ``no`` for the current request and add the results to ``answers``.

    The ``opened`` cache has the broadcast's lifetime, so a worker maps each shard once and releases it when it moves
    on to other work.
    """
    prepare_for_short_tasks()
    keyed_shards = [
        ((shard.folder, _file_id(shard.folder)), shard)
        for shard in itertools.starmap(Share, shares)
    ]
    payload = TaskContext.get().getLocalProperty(REQUEST_PROPERTY)
    if not payload or any(file_id is None for (_, file_id), _ in keyed_shards):
        return []
    request_id, dynamic_args = pickle.loads(zlib.decompress(base64.b64decode(payload)))
    results, start_time = [], time.perf_counter()
    for key, shard in keyed_shards:
        if key not in opened:
            if len(opened) >= MAX_OPEN_SHARDS or any(
                _file_id(folder) != file_id for folder, file_id in opened
            ):
                opened.clear()
            opened[key] = shard.opened()
        results += scan(opened[key], *lasting, *dynamic_args)
    answers.add(((request_id, no, results, time.perf_counter() - start_time),))
    return []


def _file_id(folder: str) -> int | None:
    """Return the inode of the shard's rows file, used to detect a rebuilt shard, or None if the file is missing."""
    with suppress(FileNotFoundError):
        return os.stat(f"{folder}/rows").st_ino
    return None
