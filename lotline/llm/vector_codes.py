"""Compact codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted with Lloyd's rounds over two trees, one over the parts of a chunk of vectors and one over the
entries. Both are searched together: distance bounds between two nodes show which entries can be nearest to any part in a
node. Where one entry is left, the whole node is assigned through the sums it holds. Only leaves that several entries
could win compare their parts one by one, in integers, so results do not depend on how vectors lie in chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from lotline.llm.common import slices, stored

#: A component becomes the whole number below this many times its value.
STEPS = 256
#: Components beyond this many steps count as this many, so that sums of squares fit in 64 bits.
LARGEST = 1 << 26
LEAF_PARTS = 16
#: Differences held at a time when leaves compare their parts one by one, if no entry can be ruled out.
CELLS = 1 << 24


class Tree:
    """Balanced trees over equally many points each (`trees, points, width`), halved along their widest side.

    The nodes of level n, 2**n a tree, lie next to each other. Points are filled up to a full tree with copies of the
    last one; `order` holds each place's point, and `real` whether it is no copy.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        trees, n, width = points.shape
        depth = max(0, (-(-n // leaf) - 1).bit_length())
        size = -(-n // (1 << depth)) << depth
        order = np.broadcast_to(np.minimum(np.arange(size), n - 1), (trees, size))
        real = np.broadcast_to(np.arange(size) < n, (trees, size))
        placed = points[:, order[0]]
        self.low, self.high = [], []
        for level in range(depth + 1):
            nodes = (trees << level, size >> level)
            placed, order, real = placed.reshape(*nodes, width), order.reshape(nodes), real.reshape(nodes)
            self.low.append(placed.min(1))
            self.high.append(placed.max(1))
            if level < depth:
                widest = (self.high[-1] - self.low[-1]).argmax(1)
                along = np.take_along_axis(placed, widest[:, None, None], 2)[:, :, 0]
                by = np.argsort(along, axis=1, kind="stable")
                placed = np.take_along_axis(placed, by[:, :, None], 1)
                order, real = np.take_along_axis(order, by, 1), np.take_along_axis(real, by, 1)
        self.depth, self.points, self.order, self.real = depth, placed, order, real

    def sums(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per level, each node's sum of points and their number."""
        sums, counts = [(self.points * self.real[:, :, None]).sum(1)], [self.real.sum(1)]
        for _ in range(self.depth):
            sums.append(sums[-1].reshape(-1, 2, sums[-1].shape[1]).sum(1))
            counts.append(counts[-1].reshape(-1, 2).sum(1))
        return sums[::-1], counts[::-1]


def _halves(nodes: np.ndarray, split: bool) -> np.ndarray:
    return np.stack([2 * nodes, 2 * nodes + 1], 1) if split else nodes[:, None]


def nearest_entries(parts: Tree, entries: Tree) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The nearest entry of every part, the first of equally near ones.

    Returns nodes assigned as a whole (`level, nodes, entries`), then the other leaves and the entry of each of their
    points.
    """
    whole = []
    of, among = np.arange(len(parts.low[0])), np.arange(len(entries.low[0]))
    for step in range(max(parts.depth, entries.depth) + 1):
        level, deep = min(step, parts.depth), min(step, entries.depth)
        low, high = parts.low[level][of], parts.high[level][of]
        near, far = entries.low[deep][among], entries.high[deep][among]
        least = (np.maximum(np.maximum(near - high, low - far), 0) ** 2).sum(1)
        most = (np.maximum(high - near, far - low) ** 2).sum(1)
        first = np.flatnonzero(np.diff(of, prepend=-1))
        pairs = np.diff(np.append(first, len(of)))
        keep = least <= np.repeat(np.minimum.reduceat(most, first), pairs)
        of, among = of[keep], among[keep]
        if deep == entries.depth:
            first = np.flatnonzero(np.diff(of, prepend=-1))
            alone = first[np.diff(np.append(first, len(of))) == 1]
            whole.append((level, of[alone], entries.order[among[alone], 0]))
            of, among = np.delete(of, alone), np.delete(among, alone)
        if step == max(parts.depth, entries.depth) or not len(of):
            break
        split_parts, split_entries = step < parts.depth, step < entries.depth
        a, b = _halves(of, split_parts), _halves(among, split_entries)
        of = np.repeat(a, b.shape[1], axis=1).ravel()
        among = np.tile(b, (1, a.shape[1])).ravel()
        by = np.argsort(of, kind="stable")
        of, among = of[by], among[by]
    if not len(of):
        return whole, np.empty(0, np.int64), np.empty((0, parts.points.shape[1]), np.int64)
    distance = ((parts.points[of] - entries.points[among]) ** 2).sum(2)
    first = np.flatnonzero(np.diff(of, prepend=-1))
    smallest = np.minimum.reduceat(distance, first, axis=0)
    pairs = np.diff(np.append(first, len(of)))
    number = np.where(distance == np.repeat(smallest, pairs, axis=0), entries.order[among], np.iinfo(np.int64).max)
    return whole, of[first], np.minimum.reduceat(number, first, axis=0)


def _cut(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors of whole numbers as `parts, vectors, width`; short ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    full = np.zeros((len(column), parts * width), np.int64)
    full[np.arange(full.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return np.ascontiguousarray(full.reshape(len(column), parts, width).transpose(1, 0, 2))


def _chunks(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    return (batch for batch in slices(batches, max(256, CELLS // codebooks.size)) if batch.num_rows)


def _part_sums(codebooks: np.ndarray) -> Callable:
    """Per task, the sum and number of the parts nearest to each entry, as numbered cells of one array."""
    parts, entries, width = codebooks.shape

    def part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, total = Tree(codebooks, 1), np.zeros((parts * entries, width + 1), np.int64)
        for batch in _chunks(batches, codebooks):
            tree = Tree(_cut(batch.column("steps"), parts, width), LEAF_PARTS)
            sums, counts = tree.sums()
            whole, leaves, nearest = nearest_entries(tree, book)
            for level, nodes, entry in whole:
                slot = (nodes >> level) * entries + entry
                np.add.at(total, slot, np.column_stack([sums[level][nodes], counts[level][nodes]]))
            slot = ((leaves >> tree.depth) * entries)[:, None] + nearest
            real = tree.real[leaves]
            points = tree.points[leaves][real]
            np.add.at(total, slot[real], np.column_stack([points, np.ones(len(points), np.int64)]))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "total"])
    return part_sums


def _code(codebooks: np.ndarray) -> Callable:
    parts, entries, width = codebooks.shape

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Tree(codebooks, 1)
        for batch in _chunks(batches, codebooks):
            cut = _cut(batch.column("steps"), parts, width)
            tree = Tree(cut, LEAF_PARTS)
            whole, leaves, nearest = nearest_entries(tree, book)
            found = np.zeros(tree.order.shape, np.int64)
            for level, nodes, entry in whole:
                below = found.reshape(parts << level, -1)
                below[nodes] = entry[:, None]
            found[leaves] = nearest
            codes = np.zeros((parts, batch.num_rows), np.int64)
            codes[np.arange(parts)[:, None], tree.order.reshape(parts, -1)] = found.reshape(parts, -1)
            error = ((cut - codebooks[np.arange(parts)[:, None], codes]) ** 2).sum((0, 2))
            as_bytes = codes.T.astype(np.uint8 if entries <= 256 else ">u2")
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in as_bytes], pa.binary()),
                 pa.array(error)], names=["vec_id", "label", "entries", "error"])
    return code


def whole_steps(vectors: DataFrame) -> DataFrame:
    """`vec_id, label, steps`: usable vectors in whole numbers. Null vectors and those with a null, NaN or infinite component go."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bound = float(LARGEST) / STEPS
    steps = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(bound)), F.lit(-bound)) * STEPS))
    return vectors.where(usable).select("vec_id", "label", steps.alias("steps"))


def fit_codebooks(steps: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (`parts, entries, width`) after some rounds of Lloyd's method over all vectors.

    They start as the parts of the vectors with the smallest ids; fewer vectors give fewer entries. An entry that is
    nearest to no part stays as it is. Only codebooks and sums per entry reach the driver, however many vectors there are.
    """
    longest = steps.agg(F.max(F.size("steps"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = steps.orderBy(F.col("vec_id").asc_nulls_last(), "steps").limit(entries).select("steps").toArrow()
    if not first.num_rows:
        return np.empty((parts, 0, width), np.int64)
    codebooks = _cut(first.column("steps").combine_chunks(), parts, width)
    for _ in range(rounds):
        cells = steps.select("steps").mapInArrow(_part_sums(codebooks), "cell long, total long")
        found = cells.groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
        total = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (width + 1), np.int64)
        total[found["cell"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
        total = total.reshape(parts, -1, width + 1)
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """`vec_id, label, entries, error` per usable vector of `vec_id, embedding, label`, and the codebooks.

    `entries` holds the number of each part's nearest entry, a byte each (two, high byte first, with over 256 entries), and
    `error` the squared distances to them, summed over the parts. Vectors are cut into `parts` equal parts; one that is
    shorter than the longest counts as ending in zeros. Rows that share an id or lack one are coded one by one, and a table
    without usable vectors gives no rows. Other columns are ignored.
    """
    steps = stored(whole_steps(vectors), "steps")
    codebooks = fit_codebooks(steps, parts, entries, rounds)
    schema = StructType(steps.schema.fields[:2]).add("entries", BinaryType()).add("error", LongType())
    return (steps.mapInArrow(_code(codebooks), schema) if codebooks.size else steps.sparkSession.createDataFrame([], schema)), codebooks


def restore_vectors(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """`vec_id, embedding`: the vectors that codes stand for, for up to 256 entries a part."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes = np.frombuffer(b"".join(batch.column("entries").to_pylist()), np.uint8).reshape(-1, len(codebooks))
            found = (codebooks[np.arange(len(codebooks)), codes] + 0.5) / STEPS
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found.reshape(len(codes), -1).tolist(), pa.list_(pa.float32()))],
                names=["vec_id", "embedding"])
    return coded.select("vec_id", "entries").mapInArrow(restore, "vec_id long, embedding array<float>")
