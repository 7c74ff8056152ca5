"""Exact global ranks, equal-count buckets and percentiles without a one-task sort.

``NTILE`` and ``PERCENTILE_CONT`` over a whole table are correct in Spark but
run in a single task (the window has no partition key).  At customer scale
that task holds every row.  Both answers only need a handful of order
statistics -- the rows at given ranks -- so they are found in parallel:

1. A bounded sample of the ordering key, sorted by Spark, fixes split points.
   They cut the key space into blocks of roughly ``rows_per_block`` rows.  The
   sample only affects balance, never the result.
2. Each row's block comes from a balanced binary search over the split points
   (a nested ``CASE`` of struct comparisons, depth log2 of the block count).
3. Rows are counted per block; running totals locate the block and local
   position of every wanted rank.
4. Only the blocks that hold a wanted rank are sorted, one task per block, and
   the wanted rows are read off with ``row_number``.

Bucket numbers then come from comparing each row's key with the bucket
boundary keys: a narrow projection with no shuffle at all.

The ordering key is a struct of non-null fields that is unique per row
(callers append a unique tie-breaker such as the customer key), so the order
is total and every rank names exactly one row.  Within groups, split points lie
close around the wanted ranks of each group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

DEFAULT_ROWS_PER_BLOCK = 1_000_000
MAX_BLOCKS = 1024
SAMPLE_ROWS_PER_BLOCK = 64
SAMPLE_ROWS_PER_GROUP = 2000

_KEY = "_order_key"
_BLOCK = "_block"
_LOCAL = "_local_rank"


def order_key(*parts: Column) -> Column:
    """Struct ordering key from non-null parts, fields named k0, k1, ..."""
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def nulls_last(value: Column, zero: Column) -> list[Column]:
    """Two key parts that sort ``value`` ascending with nulls after all values."""
    return [value.isNull().cast("int"), F.coalesce(value, zero)]


def _struct_literal(values: Sequence, schema: StructType) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, schema.fields)])


def _count_at_or_below(key: Column, splits: list[tuple], schema: StructType, lo: int, hi: int) -> Column:
    """Number of split points <= key among ``splits[lo:hi]`` plus ``lo`` (binary search)."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key >= _struct_literal(splits[mid], schema),
                  _count_at_or_below(key, splits, schema, mid + 1, hi)).otherwise(
        _count_at_or_below(key, splits, schema, lo, mid))


def _split_points(keyed: DataFrame, total: int, rows_per_block: int, seed: int) -> list[tuple]:
    blocks = min(MAX_BLOCKS, math.ceil(total / max(1, rows_per_block)))
    if blocks <= 1:
        return []
    fraction = min(1.0, blocks * SAMPLE_ROWS_PER_BLOCK / total)
    sample = [tuple(r[0]) for r in keyed.sample(False, fraction, seed).orderBy(_KEY).collect()]
    if len(sample) < 2:
        return []
    splits: list[tuple] = []
    for i in range(1, blocks):
        point = sample[i * len(sample) // blocks]
        if not splits or splits[-1] != point:
            splits.append(point)
    return splits


def order_statistics(df: DataFrame, key: Column, ranks: Iterable[int], total: int | None = None,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, seed: int = 17) -> dict[int, tuple]:
    """Key values at the given 1-based ranks of ``df`` ordered by ``key``.

    ``key`` must be a struct of non-null fields, unique per row.  Only the
    wanted key tuples reach the driver; ranks outside ``1..total`` are ignored.
    """
    keyed = df.select(key.alias(_KEY))
    if total is None:
        total = keyed.count()
    wanted = sorted({r for r in ranks if 1 <= r <= total})
    if not wanted:
        return {}
    schema = keyed.schema[_KEY].dataType
    splits = _split_points(keyed, total, rows_per_block, seed)
    blocked = keyed.withColumn(_BLOCK, _count_at_or_below(F.col(_KEY), splits, schema, 0, len(splits)))
    if splits:
        counts = {row[0]: row[1] for row in blocked.groupBy(_BLOCK).count().collect()}
    else:
        counts = {0: total}

    # Running totals of block sizes locate each wanted rank.
    locate: dict[tuple[int, int], int] = {}
    offset = 0
    pending = list(wanted)
    for block in sorted(counts):
        size = counts[block]
        while pending and pending[0] <= offset + size:
            rank = pending.pop(0)
            locate[(block, rank - offset)] = rank
        offset += size
    if pending:
        raise AssertionError("block counts do not cover the wanted ranks")

    pick = None
    for block, local in locate:
        cond = (F.col(_BLOCK) == block) & (F.col(_LOCAL) == local)
        pick = cond if pick is None else pick | cond
    window = Window.partitionBy(_BLOCK).orderBy(_KEY)
    rows = (blocked.where(F.col(_BLOCK).isin(sorted({b for b, _ in locate})))
            .withColumn(_LOCAL, F.row_number().over(window))
            .where(F.col(_LOCAL) <= max(local for _, local in locate))
            .where(pick)
            .select(_BLOCK, _LOCAL, _KEY)
            .collect())
    return {locate[(r[0], r[1])]: tuple(r[2]) for r in rows}


def bucket_starts(n: int, k: int) -> list[int]:
    """First 1-based rank of buckets 2..k of NTILE(k) over n rows (non-empty buckets only).

    The first ``n mod k`` buckets hold one row more than the others.
    """
    q, m = divmod(n, k)
    starts, start = [], 1
    for j in range(1, k):
        start += q + 1 if j <= m else q
        if start > n:
            break
        starts.append(start)
    return starts


def _bucket(key: Column, bounds: Sequence[Column], before: int = 1) -> Column:
    """``before`` plus the number of ``bounds``, ascending with nulls last, at or below ``key`` (binary search)."""
    if not bounds:
        return F.lit(before)
    mid = len(bounds) // 2
    return F.when(key >= bounds[mid], _bucket(key, bounds[mid + 1:], before + mid + 1)).otherwise(
        _bucket(key, bounds[:mid], before))


def add_ntile(df: DataFrame, k: int, order_by: Sequence[Column], name: str,
              group_by: Sequence[str] = (), rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Append ``name`` = NTILE(k) over ``order_by`` (within ``group_by`` groups), exactly.

    ``order_by`` parts must be non-null and, together with the group columns,
    unique per row.
    """
    if group_by:
        return add_group_ntiles(df, k, {name: order_by}, group_by, rows_per_block)
    keyed = df.withColumn(_KEY, order_key(*order_by))
    n = keyed.count()
    starts = bucket_starts(n, k)
    stats = order_statistics(keyed, F.col(_KEY), starts, total=n, rows_per_block=rows_per_block)
    schema = keyed.schema[_KEY].dataType
    bounds = [_struct_literal(stats[r], schema) for r in starts]
    return keyed.withColumn(name, _bucket(F.col(_KEY), bounds).cast("int")).drop(_KEY)


def _with_bounds(df: DataFrame, group_by: list[str], bounds: dict, width: int, schema: StructType, prefix: str) -> DataFrame:
    """Join each row with its group's keys in ``bounds``, as ``width`` columns; there is one small row per group."""
    rows = [(*g, *keys, *[None] * (width - len(keys))) for g, keys in bounds.items()]
    table = df.sparkSession.createDataFrame(rows, StructType(
        [*[df.schema[g] for g in group_by], *[StructField(f"{prefix}{j}", schema) for j in range(width)]]))
    return df.join(F.broadcast(table), group_by, "left")


def _points_around(sample: list[tuple], size: int, ranks: list[int]) -> list[tuple]:
    """Sampled keys just below and above the likely places of ``ranks`` among ``size`` rows."""
    n, places = len(sample), set()
    for rank in ranks:
        share = rank / size
        margin = 3 * math.sqrt(n * share * (1 - share)) + 2
        places |= {math.floor(share * n - margin), math.ceil(share * n + margin)}
    return [sample[p] for p in sorted(places) if 0 <= p < n]


def _group_order_statistics(keyed: DataFrame, group_by: list[str], sizes: dict, ranks: dict, rows_per_block: int,
                            seed: int = 17) -> dict:
    """Keys at the wanted ``ranks`` of each group, in their order.

    Split points lie close around each wanted rank, so only a small part of the
    rows is sorted.  A rank outside its narrow block is found in the next one.
    """
    schema, total = keyed.schema[_KEY].dataType, sum(sizes.values())
    points: dict = {g: [] for g in sizes}
    if total > rows_per_block:
        samples: dict = {g: [] for g in sizes}
        fraction = min(1.0, len(sizes) * SAMPLE_ROWS_PER_GROUP / total)
        for *g, key in keyed.sample(False, fraction, seed).orderBy(_KEY).collect():
            samples[tuple(g)].append(tuple(key))
        points = {g: _points_around(samples[g], sizes[g], ranks[g]) for g in sizes}
    width = max(map(len, points.values()))
    blocked = _with_bounds(keyed, group_by, points, width, schema, "_point").select(
        *group_by, _KEY, _bucket(F.col(_KEY), [F.col(f"_point{j}") for j in range(width)]).alias(_BLOCK))
    counts: dict = {g: {} for g in sizes}
    for *g, block, n in blocked.groupBy(*group_by, _BLOCK).count().collect():
        counts[tuple(g)][block] = n
    wanted = []
    for g, of_group in ranks.items():
        offset, pending = 0, list(of_group)
        for block in sorted(counts[g]):
            while pending and pending[0] <= offset + counts[g][block]:
                wanted.append((*g, block, pending.pop(0) - offset))
            offset += counts[g][block]
    places = keyed.sparkSession.createDataFrame(
        wanted, StructType([*[keyed.schema[g] for g in group_by], blocked.schema[_BLOCK], StructField(_LOCAL, IntegerType())]))
    window = Window.partitionBy(*group_by, _BLOCK).orderBy(*[F.col(f"{_KEY}.{f}") for f in schema.names])
    rows = (blocked.join(F.broadcast(places.select(*group_by, _BLOCK).distinct()), [*group_by, _BLOCK], "left_semi")
            .withColumn(_LOCAL, F.row_number().over(window))
            .join(F.broadcast(places), [*group_by, _BLOCK, _LOCAL])
            .select(*group_by, _BLOCK, _LOCAL, _KEY).collect())
    found: dict = {g: [] for g in sizes}
    for *g, _, _, key in sorted(rows, key=lambda row: (row[_BLOCK], row[_LOCAL])):
        found[tuple(g)].append(tuple(key))
    return found


def add_group_ntiles(df: DataFrame, k: int, orders: dict[str, Sequence[Column]], group_by: Sequence[str],
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Append NTILE(k) within ``group_by`` groups for every name and its order in ``orders``, exactly.

    The parts of an order must be non-null and unique per row of a group.  The groups are counted on the driver, so their number must be small
    (for example, quarter ends); the rows are never collected.
    """
    group_by = list(group_by)
    sizes = {tuple(r[:-1]): r[-1] for r in df.groupBy(*group_by).count().collect()}
    if not sizes:
        return df.withColumns({name: F.lit(None).cast("int") for name in orders})
    ranks = {g: bucket_starts(n, k) for g, n in sizes.items()}
    out = df
    for i, (name, order_by) in enumerate(orders.items()):
        keyed = df.select(*group_by, order_key(*order_by).alias(_KEY))
        bounds = _group_order_statistics(keyed, group_by, sizes, ranks, rows_per_block)
        out = _with_bounds(out, group_by, bounds, k - 1, keyed.schema[_KEY].dataType, f"_bound{i}_")
        columns = [f"_bound{i}_{j}" for j in range(k - 1)]
        out = out.withColumn(name, _bucket(order_key(*order_by), [F.col(c) for c in columns]).cast("int")).drop(*columns)
    return out


def percentile_cont(df: DataFrame, value: str, probs: Sequence[float], tiebreak: str,
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, places: int = 8) -> list[Decimal | None]:
    """Exact interpolated percentiles of the non-null ``value`` column.

    Percentile p sits at zero-based position p x (n - 1) of the sorted values
    and interpolates linearly between its two neighbours.  ``tiebreak`` (a
    unique column) only spreads equal values over blocks.  Results are exact
    decimals rounded half away from zero to ``places`` digits; all are None
    when there are no values.
    """
    present = df.where(F.col(value).isNotNull())
    key = order_key(F.col(value), F.col(tiebreak))
    n = present.count()
    if n == 0:
        return [None for _ in probs]
    positions = []
    for p in probs:
        pos = Fraction(str(p)) * (n - 1)
        lo = math.floor(pos)
        positions.append((lo, pos - lo))
    ranks = set()
    for lo, frac in positions:
        ranks.add(lo + 1)
        if frac:
            ranks.add(lo + 2)
    stats = order_statistics(present, key, ranks, total=n, rows_per_block=rows_per_block)
    out: list[Decimal | None] = []
    quantum = Decimal(1).scaleb(-places)
    with localcontext() as ctx:
        ctx.prec = 80
        for lo, frac in positions:
            low = Decimal(stats[lo + 1][0])
            if frac:
                high = Decimal(stats[lo + 2][0])
                val = low + (high - low) * Decimal(frac.numerator) / Decimal(frac.denominator)
            else:
                val = low
            out.append(val.quantize(quantum, rounding=ROUND_HALF_UP))
    return out
