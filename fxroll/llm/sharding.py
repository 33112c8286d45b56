"""Rows dealt to shards by a consistent-hash ring with bounded loads.

The ring has several cells for each arc. Every shard owns many arcs, each a run of
cells, and a row lies in the cell of its key's hash. Going clockwise, an arc's
shard takes rows until it is full; the rest continue to the next arcs whose
shards have room. The row counts of the cells settle who takes what, and each
cell's rows are then ranked by themselves, so no task ever sees all rows.
"""

from __future__ import annotations

from collections import deque
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Cells of a ring with few arcs. With more arcs each is split, so that no row changes its place.
CELLS = 1 << 14
#: Arcs that each shard owns.
ARCS = 64
#: Cells for each arc, at least.
ROOM = 4


def _split(shards: int, arcs: int) -> int:
    """Parts of each of the ``CELLS``: a power of two."""
    return 1 << max(0, -(-ROOM * shards * arcs // CELLS) - 1).bit_length()


def _cell(hashed: Column, split: int) -> Column:
    return (F.pmod(hashed, F.lit(CELLS)) * split + F.pmod(F.shiftright(hashed, 14), F.lit(split))).cast("int")


def ring(spark: SparkSession, shards: int, arcs: int = ARCS) -> list[int]:
    """The shard that owns each cell.

    An arc ends at a cell hashed from its shard and number, so a further shard
    only takes cells over and moves none between the others. A shard whose cells
    are all taken gets the next free one.
    """
    split = _split(shards, arcs)
    size = CELLS * split
    ends = (
        spark.range(shards).select("id", F.explode(F.sequence(F.lit(1), F.lit(arcs))).alias("arc"))
        .select("id", _cell(F.xxhash64("id", "arc"), split).alias("cell")).collect()
    )
    owner: dict[int, int] = {}
    for shard, own_ends in groupby(sorted(map(tuple, ends)), key=lambda x: x[0]):
        hashed = [cell for _, cell in own_ends]
        free = [cell for cell in hashed if cell not in owner]
        if not free:
            cell = hashed[0]
            while cell in owner:
                cell = (cell + 1) % size
            free = [cell]
        owner.update(dict.fromkeys(free, shard))
    cells, own = [0] * size, owner[min(owner)]
    for cell in range(size - 1, -1, -1):
        own = owner.get(cell, own)
        cells[cell] = own
    return cells


def settle(counts: list[int], owners: list[int], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each cell to shards: (cell, first rank, end rank, shard, first slot).

    Rows that find their shard full go on clockwise, round the ring if need be,
    those from the nearest cells last. The capacities must hold all rows, and
    every shard that is to take rows must own a cell; else an error is raised.
    """
    used = [0] * len(capacity)
    waiting: deque[tuple[int, int, int]] = deque()
    dealt = []
    arcs = [(shard, [c for c, _ in cells]) for shard, cells in groupby(enumerate(owners), key=lambda x: x[1])]
    for lap in range(2):
        for shard, cells in arcs:
            if lap == 0:
                waiting.extend((cell, 0, counts[cell]) for cell in cells if counts[cell])
            while waiting and used[shard] < capacity[shard]:
                cell, first, end = waiting.popleft()
                stop = min(end, first + capacity[shard] - used[shard])
                dealt.append((cell, first, stop, shard, used[shard]))
                used[shard] += stop - first
                if stop < end:
                    waiting.appendleft((cell, stop, end))
    if waiting:
        raise ValueError(f"no shard has room for {sum(end - first for _, first, end in waiting)} rows")
    return dealt


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 8, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    A shard takes at most ``1 + slack`` times its equal part of the rows. Without
    slack, row counts differ by one at most. A row lies on the ring by its key's
    hash, or by all its columns where the key is null. Equal rows take different
    slots. Existing columns ``shard`` and ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    whole = F.xxhash64(*[F.col(c) for c in rows.columns])
    owners = ring(spark, shards)
    place = F.when(F.col(key).isNull(), whole).otherwise(F.xxhash64(key))
    placed = rows.withColumn("_cell", _cell(place, len(owners) // CELLS))
    counts = [0] * len(owners)
    for c, n in placed.groupBy("_cell").count().collect():
        counts[c] = n
    total = sum(counts)
    capacity = [max(total // shards + (s < total % shards), int((1 + slack) * total / shards)) for s in range(shards)]
    dealt = spark.createDataFrame(
        settle(counts, owners, capacity), "_cell int, _first int, _end int, shard int, _slot long")
    order = Window.partitionBy("_cell").orderBy(F.xxhash64(key), key, whole)
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1)
    inside = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return (
        ranked.join(dealt, "_cell").filter(inside)
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
        .select(*rows.columns, "shard", "slot")
    )
