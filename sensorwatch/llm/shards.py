"""Even shards that keep linked documents together.

Documents are linked by a common ``group`` value.  Groups are packed whole, the largest
first, each into the shard with most room.  Only a group that fits into no shard is cut: one
part fills the roomiest shard, and the rest is packed like a group of its size.  Each cut
fills a shard, so there are fewer cuts than shards, however the groups are sized.
Documents without links fill the places left.

Groups of equal size are alike, so the plan is made from the number of groups of each
size.  Null groups link nothing.  Repeated rows are placed one by one.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import accumulate
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.staging import numbered, row_ids, staged, table

SHARDS = 40


def pack(counts: dict[int, int], quotas: list[int]) -> tuple[dict[int, list[tuple[int, int]]], list[list[tuple[int, int]]]]:
    """Places for ``counts[size]`` groups of each size in shards with room for ``quotas`` rows.

    Returns runs and cuts.  ``runs[size]`` lists (number of groups, shard) for the groups of that
    size in turn; shard -1 - i stands for the group that ``cuts[i]`` divides into (rows, shard).
    The last of ``cuts`` holds the places left.
    """
    free, runs, cuts = list(quotas), {size: [] for size in counts}, []
    # Size, number of groups, and the cut that a rest belongs to.
    due = [(-size, n, -1) for size, n in counts.items()]
    heapify(due)
    while due:
        size, n, cut = heappop(due)
        size = -size
        roomy = sorted(range(len(free)), key=lambda s: -free[s])
        if cut >= 0:
            rows = min(size, free[roomy[0]])
            cuts[cut].append((rows, roomy[0]))
            free[roomy[0]] -= rows
            if rows < size:
                heappush(due, (rows - size, 1, cut))
            continue
        # An even share each, then wherever there is room.
        for most in (-(-n // len(free)), n):
            for shard in roomy:
                fitting = min(n, most, free[shard] // size)
                if fitting:
                    runs[size].append((fitting, shard))
                    free[shard] -= fitting * size
                    n -= fitting
        if n:
            cuts.append([])
            runs[size].append((1, -len(cuts)))
            heappush(due, (-size, 1, len(cuts) - 1))
            if n > 1:
                heappush(due, (-size, n - 1, -1))
    return runs, [*cuts, [(rows, shard) for shard, rows in enumerate(free)]]


def _pick(runs: Column, place: Column) -> Column:
    """The shard of the first of ``runs`` (end, shard) that ends after ``place``."""
    return F.get(F.filter(runs, lambda r: r["end"] > place), F.lit(0))["shard"]


def _ends(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    return list(zip(accumulate(n for n, _ in runs), (shard for _, shard in runs)))


def sharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add shard and slot to ``documents``, whose column ``group`` links them.

    Shard sizes differ by one row at most; slots count from 0 in every shard.
    """
    spark = documents.sparkSession
    rows = staged(documents.withColumn("row", row_ids()), "rows")
    n = rows.count()
    groups = staged(rows.where("group is not null").groupBy("group").agg(F.count(F.lit(1)).alias("__size"))
                    .where("__size > 1").withColumn("row", row_ids()), "groups")
    counts = {r["__size"]: r["count"] for r in groups.groupBy("__size").count().collect()}  # a row a size
    runs, cuts = pack(counts, [n // shards + (s < n % shards) for s in range(shards)])
    kind = "array<struct<end: long, shard: int>>"
    by_size = spark.createDataFrame([(size, _ends(r)) for size, r in runs.items()], f"__size long, __runs {kind}")
    by_cut = spark.createDataFrame([(-1 - i, _ends(r)) for i, r in enumerate(cuts)], f"__to int, __runs {kind}")
    homes = (numbered(groups, "__size", "row", "__place").join(by_size, "__size")
             .select("group", _pick(F.col("__runs"), F.col("__place")).alias("__to")))
    placed = staged(rows.join(homes, "group", "left").select(
        *rows.columns, F.coalesce("__to", F.lit(-len(cuts))).alias("__to")), "placed")
    # Unlinked rows take the places left in large steps, so that neighbours spread over the shards.
    left = max(1, sum(free for free, _ in cuts[-1]))
    step = max(1, min(int(left * 0.618), 2**62 // left))
    while gcd(step, left) > 1:
        step -= 1
    place = F.when(F.col("__to") == -len(cuts), F.col("__place") * step % left).otherwise(F.col("__place"))
    divided = (numbered(placed.where("__to < 0"), "__to", "row", "__place").join(F.broadcast(by_cut), "__to")
               .withColumn("shard", _pick(F.col("__runs"), place)))
    whole = placed.where("__to >= 0").withColumn("shard", F.col("__to"))
    columns = [*rows.columns, "shard"]
    return numbered(staged(whole.select(columns).union(divided.select(columns)), "sharded"), "shard", "row", "slot").drop("row")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts; documents with equal text are linked."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = table(spark, folder, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"))
    return sharded(documents).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                     F.lit(None).cast("int").alias("grown_shard"))
