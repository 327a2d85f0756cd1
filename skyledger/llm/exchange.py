"""Exchange clustering for class bigram models (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Symbol ids start at 0, and class 0 is reserved for symbol 0, the text boundary. Each sweep reassigns
half of the symbols, each to the class that maximises corpus likelihood with all other symbols held
fixed. Updating only half of them at a time prevents oscillation.

Symbols are assigned to blocks round-robin. The class table has one row per block, and the bigram
table has one row (a tile) per pair of blocks. Each sweep joins the two. If the class table is small
enough to broadcast, tiles are aggregated map-side; otherwise they are shuffled, with the same
result. The number of blocks grows with the symbol and bigram counts, so block size stays bounded.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    ARROW_BATCH_BYTES_KEY,
    batched_by_size,
    pack_runs,
    unpack_arrays,
)
from skyledger.runtime import setting, without_working_tables, materialize_to_parquet

_BLOCK_SYMBOLS = 1 << 13
_TILE_BIGRAMS = 1 << 19
# With up to 256 classes, a symbol's class takes one byte.
_BROADCAST_SYMBOLS = 1 << 25
# Each tile or block is one large row, so sweeps use small Parquet and Arrow batches.
_SWEEP_BATCH_ROWS = 8
_SWEEP_BATCH_BYTES = 1 << 20
# Symbols per gain computation, sized so that the gains fit in the CPU cache.
_MOVES_AT_ONCE = 1024

_CLASSES = "block long, classes binary"


def cluster_symbols(
    bigrams: DataFrame, symbol_count: int, class_count: int, sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the class ``label`` of each ``symbol`` and the matrix of class transition counts.

    ``bigrams`` has ``pairs`` and their ``counts`` as packed int64 arrays. Each symbol pair occurs
    once, encoded as ``left * symbol_count + right``. The result is the assignment with the highest
    likelihood across all sweeps.
    """
    bigram_count = bigrams.selectExpr("sum(octet_length(counts) div 8)").first()[0] or 0
    tiles_per_axis = math.sqrt(bigram_count / _TILE_BIGRAMS)
    blocks = math.ceil(max(symbol_count / _BLOCK_SYMBOLS, tiles_per_axis))
    tiles = _tiles(bigrams, symbol_count, blocks)
    history = []
    broadcast = symbol_count <= _BROADCAST_SYMBOLS

    def init_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            symbols = np.arange(block["block"], symbol_count, blocks)
            classes = np.where(symbols == 0, 0, 1 + (symbols - 1) % (class_count - 1))
            yield pa.RecordBatch.from_pylist(
                [block | {"classes": _pack_uints(classes)}]
            )

    def evaluate_assignment(classes: DataFrame) -> tuple[DataFrame, np.ndarray]:
        contexts = materialize_to_parquet(
            _build_contexts(tiles, classes, class_count, broadcast)
        )
        transitions = _collect_transitions(contexts, class_count)
        history.append((classes, transitions))
        return contexts.drop("transitions"), transitions

    @without_working_tables
    def run_sweep(classes: DataFrame, sweep: int) -> DataFrame:
        contexts, transitions = evaluate_assignment(classes)
        return contexts.mapInArrow(
            partial(_reassign_classes, transitions=transitions, sweep=sweep), _CLASSES
        )

    spark = bigrams.sparkSession
    classes = materialize_to_parquet(
        spark.range(blocks).toDF("block").mapInArrow(init_classes, _CLASSES)
    )
    with (
        setting(spark, "spark.sql.parquet.columnarReaderBatchSize", _SWEEP_BATCH_ROWS),
        setting(spark, ARROW_BATCH_BYTES_KEY, _SWEEP_BATCH_BYTES),
    ):
        for sweep in range(sweeps):
            classes = run_sweep(classes, sweep)
        evaluate_assignment(classes)
    classes, transitions = max(
        history, key=lambda assignment: log_likelihood(assignment[1])
    )
    labels = classes.mapInArrow(
        partial(_iter_symbol_labels, blocks=blocks), "symbol long, label long"
    )
    return materialize_to_parquet(labels), transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent term of the corpus log likelihood."""
    return _xlogx(transitions).sum() - 2 * _xlogx(transitions.sum(axis=1)).sum()


def move_gains(
    transitions: np.ndarray,
    current: int | np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: float | np.ndarray,
) -> np.ndarray:
    """Return the change in ``log_likelihood`` from moving a symbol from ``current`` to each class.

    ``after`` and ``before`` count its successors and predecessors by class, excluding the symbol
    itself. ``self_loops`` counts how often it follows itself. Batched inputs with one row per
    symbol produce one output row per symbol.
    """
    shape = after.shape
    after = np.atleast_2d(after)
    before = np.atleast_2d(before)
    current = np.atleast_1d(current)
    self_loops = np.reshape(self_loops, (-1, 1))
    current_idx = (np.arange(len(current)), current)

    # Removing a symbol changes only the row and the column of its class.
    row = transitions[current] - after
    column = transitions.T[current] - before
    diagonal = np.tile(transitions.diagonal(), (len(current), 1))
    diagonal[current_idx] = row[current_idx] = column[current_idx] = (
        row[current_idx] - before[current_idx] - self_loops[:, 0]
    )
    count = after.sum(axis=1, keepdims=True) + self_loops
    class_totals = np.tile(transitions.sum(axis=1), (len(current), 1))
    class_totals[current_idx] -= count[:, 0]

    gains = _row_gains(transitions, current_idx, after, row, column)
    gains += _row_gains(transitions.T, current_idx, before, column, row)
    # The target class's diagonal cell receives both the row and the column increment.
    gains += _xlogx_delta(diagonal + after, before + self_loops) - _xlogx_delta(
        diagonal, before
    )
    gains -= 2 * _xlogx_delta(class_totals, count)
    return (gains - gains[current_idx][:, None]).reshape(shape)


def _row_gains(
    transitions: np.ndarray,
    current_idx: tuple,
    increments: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
) -> np.ndarray:
    """Return the gain from adding ``increments`` to each row of the transition matrix.

    ``row`` and ``column`` first replace those of the current class, indexed by ``current_idx``.
    """
    gains = _xlogx_delta(column, increments[current_idx][:, None])
    other_increments = increments.copy()
    other_increments[current_idx] = 0
    for cells, counts in zip(transitions.T, other_increments.T, strict=True):
        # Most symbols share a few small counts, so deduplicating avoids most log evaluations.
        unique_counts, inverse = np.unique(counts, return_inverse=True)
        gains += _xlogx_delta(cells, unique_counts[:, None])[inverse]
    gains[current_idx] = _xlogx_delta(row, increments).sum(axis=1)
    return gains


def _xlogx_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _xlogx(counts + increments) - _xlogx(counts)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _pack_uints(numbers: np.ndarray) -> bytes:
    """Encode non-negative integers in the smallest unsigned dtype and append its byte width."""
    width = np.min_scalar_type(numbers.max()).itemsize
    return numbers.astype(f"<u{width}").tobytes() + bytes([width])


def _unpack_uints(data: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(data)[:-1], f"<u{data[-1]}")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def _tiles(bigrams: DataFrame, symbol_count: int, blocks: int) -> DataFrame:
    """Build two rows per tile: ``side`` 0 for its left symbols and ``side`` 1 for its right ones.

    ``places`` holds those symbols' indices in ``block``, and ``others`` their neighbours' indices
    in ``other_block``. Tiles with the same ``block`` are stored contiguously.
    """
    partition_bigrams = partial(
        _partition_into_tiles, symbol_count=symbol_count, blocks=blocks
    )
    stack_expr = (
        "stack(2, 0, row, lefts, column, rights, 1, column, rights, row, lefts)"
    )
    return materialize_to_parquet(
        bigrams.mapInArrow(
            partition_bigrams, "row long, column long, cells binary, counts binary"
        )
        .groupBy("row", "column")
        .applyInArrow(
            _merge_tile,
            "row long, column long, lefts binary, rights binary, counts binary",
        )
        .selectExpr(
            f"{stack_expr} AS (side, block, places, other_block, others)", "counts"
        )
        .repartition("block")
        .sortWithinPartitions("block")
    )


def _partition_into_tiles(
    batches: Iterable[pa.RecordBatch], symbol_count: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    # Each pair is decoded into four integers, so double the size estimate.
    for batch_group in batched_by_size(batches, lambda batch: 2 * batch.nbytes):
        bigrams = pa.Table.from_batches(batch_group)
        lefts, rights = np.divmod(
            unpack_arrays(bigrams["pairs"], np.int64), symbol_count
        )
        lefts, rows = np.divmod(lefts, blocks)
        rights, columns = np.divmod(rights, blocks)
        tile_ids = rows * blocks + columns
        cells = (lefts * _BLOCK_SYMBOLS + rights).astype(np.int32)
        order = np.argsort(tile_ids)
        starts = np.flatnonzero(np.diff(tile_ids[order], prepend=-1))
        pack_by_tile = partial(pack_runs, starts=starts)
        yield pa.record_batch(
            {
                "row": rows[order[starts]],
                "column": columns[order[starts]],
                "cells": pack_by_tile(cells[order]),
                "counts": pack_by_tile(
                    unpack_arrays(bigrams["counts"], np.int64)[order]
                ),
            }
        )


def _merge_tile(pieces: pa.Table) -> pa.Table:
    cells = unpack_arrays(pieces["cells"], np.int32)
    counts = unpack_arrays(pieces["counts"], np.int64)
    # Sorted indices compress better, which reduces I/O on every sweep.
    order = np.argsort(cells)
    lefts, rights = np.divmod(cells[order], _BLOCK_SYMBOLS)
    packed = {
        "lefts": [_pack_uints(lefts)],
        "rights": [_pack_uints(rights)],
        "counts": [_pack_uints(counts[order])],
    }
    return pa.table(
        {"row": pieces["row"][:1], "column": pieces["column"][:1], **packed}
    )


def _build_contexts(
    tiles: DataFrame, classes: DataFrame, class_count: int, broadcast: bool
) -> DataFrame:
    """Return one row per block with its ``classes``, ``contexts`` and partial ``transitions``.

    For each symbol and side, the contexts hold neighbour counts by class, then the self-loop count.
    """
    shape = (_BLOCK_SYMBOLS, 2, class_count + 1)

    def label_neighbours(tile: dict) -> dict:
        neighbours = _unpack_uints(tile.pop("others"))
        labels = _unpack_uints(tile.pop("classes")).take(neighbours)
        if tile.pop("other_block") == tile["block"]:
            labels = np.where(
                neighbours == _unpack_uints(tile["places"]),
                np.int64(class_count),
                labels,
            )
        return tile | {"labels": _pack_uints(labels)}

    def accumulate_counts(counts: np.ndarray, record: dict) -> None:
        side_indices = (
            2 * _unpack_uints(record["places"]).astype(np.int64) + record["side"]
        )
        flat_indices = side_indices * (class_count + 1) + _unpack_uints(
            record["labels"]
        )
        np.add.at(
            counts.reshape(-1),
            flat_indices,
            _unpack_uints(record["counts"]).astype(np.int64),
        )

    def pre_aggregate(records: Iterable[dict]) -> Iterator[dict]:
        for block, group in groupby(records, itemgetter("block")):
            counts = np.zeros(shape, np.int64)
            for record in group:
                accumulate_counts(counts, record)
            for side in np.flatnonzero(counts.any(axis=(0, 2))):
                indices, labels = np.nonzero(counts[:, side])
                summed = {
                    "places": _pack_uints(indices),
                    "counts": _pack_uints(counts[indices, side, labels]),
                }
                yield {
                    "side": side,
                    "block": block,
                    **summed,
                    "labels": _pack_uints(labels),
                }

    def label_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = map(label_neighbours, _rows(batches))
        for record in pre_aggregate(records) if broadcast else records:
            yield pa.RecordBatch.from_pylist([record])

    def aggregate_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for record in _rows(batches):
            if record["classes"] is not None:
                block = {"block": record["block"], "classes": record["classes"]}
                continue
            accumulate_counts(counts, record)
        block_classes = _unpack_uints(block["classes"])
        transitions = np.zeros((class_count, class_count), np.int64)
        counts = counts[: len(block_classes)]
        np.add.at(transitions, block_classes, counts[:, 0, :-1])
        np.add.at(transitions, (block_classes, block_classes), counts[:, 0, -1])
        block |= {"contexts": _pack_uints(counts), "transitions": transitions.ravel()}
        yield pa.RecordBatch.from_pylist([block])

    join_strategy = "broadcast" if broadcast else "shuffle_hash"
    return (
        tiles.join(
            classes.toDF("other_block", "classes").hint(join_strategy), "other_block"
        )
        .withColumn("side", F.col("side").cast("long"))
        .mapInArrow(
            label_tiles,
            "side long, block long, places binary, counts binary, labels binary",
        )
        .unionByName(classes, allowMissingColumns=True)
        .groupBy("block")
        .applyInArrow(
            aggregate_block, f"{_CLASSES}, contexts binary, transitions array<long>"
        )
    )


def _collect_transitions(contexts: DataFrame, class_count: int) -> np.ndarray:
    cells = (
        contexts.select(F.posexplode("transitions")).groupBy("pos").sum("col").toArrow()
    )
    return (
        cells.sort_by("pos")[1]
        .to_numpy()
        .astype(float)
        .reshape(class_count, class_count)
    )


def _reassign_classes(
    batches: Iterable[pa.RecordBatch], transitions: np.ndarray, sweep: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's classes after a sweep. Each even/odd sweep pair covers every symbol."""
    for block in _rows(batches):
        classes = _unpack_uints(block["classes"]).astype(np.int64)
        contexts = _unpack_uints(block["contexts"]).reshape(len(classes), 2, -1)
        rng = np.random.default_rng(block["block"])
        parities = rng.integers(2, size=(sweep // 2 + 1, len(classes)))[-1]
        candidates = np.flatnonzero(
            (parities == sweep % 2) & (classes > 0) & contexts.any(axis=(1, 2))
        )
        for start in range(0, len(candidates), _MOVES_AT_ONCE):
            indices = candidates[start : start + _MOVES_AT_ONCE]
            counts = contexts[indices].astype(float)
            after = counts[:, 0, :-1]
            before = counts[:, 1, :-1]
            self_loops = counts[:, 0, -1]
            gains = move_gains(
                transitions, classes[indices], after, before, self_loops
            )[:, 1:]
            improves = gains.max(axis=1) > 1e-9
            classes[indices[improves]] = 1 + gains.argmax(axis=1)[improves]
        yield pa.record_batch(
            {"block": [block["block"]], "classes": [_pack_uints(classes)]}
        )


def _iter_symbol_labels(
    batches: Iterable[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    for block in _rows(batches):
        classes = _unpack_uints(block["classes"]).astype(np.int64)
        symbols = block["block"] + blocks * np.arange(len(classes))
        yield pa.record_batch({"symbol": symbols, "label": classes})
