"""Near-duplicate documents by MinHash.

1. One-permutation MinHash signatures with optimal densification are cut into
   bands.  Documents with equal shingle sets count as one class from here on.
2. Classes sharing a band meet in a bucket.  Each bucket links its members to
   one hub only, so a bucket of n gives n - 1 candidate pairs.
3. Every candidate is confirmed on the full shingle sets, and confirmed links
   are joined into components.
4. Documents of buckets that are not yet one component may still have links that no
   hub showed.  Sets that reach the similarity share one of their rarest shingles,
   so these documents meet again in a bucket for each of those.  There every member
   has its turn as a hub, more in every pass, and is compared with the members of
   other components.  Groups of copies that each differ too much have rare shingles
   of their own, and so give few pairs.

Words are split at ASCII white space with A-Z read as a-z.  Null and empty texts
and texts without words have no shingles and link with nothing.  Rows with equal
text are linked even if their ids repeat or are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.shingles import BINS, band_keys, shingle_set, signature
from sensorwatch.llm.staging import row_ids, staged, table

# Accepted chance that a pair exactly at the threshold shares no band.
MISSED = 1e-5
# Growth of the number of hubs from one turn to the next.
HUBS = 8


def band_rows(similarity: float) -> int:
    """The most rows per band that still find pairs at ``similarity``."""
    fits = [r for r in range(1, 17) if (1 - similarity ** r) ** (BINS // r) <= MISSED]
    return max(fits, default=1)


def _sketches(documents: DataFrame, words: int, rows: int) -> DataFrame:
    """Per document its set size, a 128-bit name of its set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands = [], [], []
            for text in batch.column("text"):
                found = shingle_set((text.as_py() or "").encode(), words)
                sizes.append(len(found))
                names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(band_keys(signature(found), rows) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "name", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
            .mapInArrow(sketch, f"doc_id {kind}, text_key long, n_shingles long, name binary, "
                                "bands array<long>"))


def _open(members: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Members of the buckets (bucket, size, node, m, rank) that span several components and have hubs left."""
    now = members.where(F.col("size") > (HUBS ** (turn - 1) if turn else 0)).join(labels, "node")
    spread = (now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low <> high").select("bucket"))
    return now.join(spread, "bucket").select("bucket", "size", "node", "m", "rank", "component")


def _stars(members: DataFrame, turn: int, similarity: float) -> DataFrame:
    """Candidate pairs (hub, node) across the components of each bucket, with these components.

    Members have a random place between 0 and the bucket's size, the same share of it in
    every bucket, so that similar documents mostly share their hubs.  The first turn takes
    the lowest member as hub, and turn t those with places up to HUBS ** t.  A hub
    meets only members above it, so a bucket gives each pair once.  ``rank`` is the
    place of the bucket's shingle in the member's set of m.  Two sets whose first common
    shingle it is share at most what follows it in both; pairs for which that is too
    little are left out.
    """
    share = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / F.lit(1 << 40)
    placed = members.withColumn("place", F.struct(share, "node"))
    if turn:
        place = share * F.col("size")
        low = HUBS ** (turn - 1) if turn > 1 else 0
        hubs = placed.where((place >= low) & (place < HUBS ** turn)).select("bucket", "place", "component", "m", "rank")
    else:
        hubs = (placed.groupBy("bucket").agg(F.min(F.struct("place", "component", "m", "rank")).alias("least"))
                .select("bucket", "least.*"))
    hubs = hubs.toDF("bucket", "hub_place", "hub_component", "hub_m", "hub_rank")
    shared = F.least(F.col("m") - F.col("rank"), F.col("hub_m") - F.col("hub_rank")) + 1
    enough = shared * 100 >= (F.col("m") + F.col("hub_m") - shared) * round(similarity * 100)
    return (placed.join(hubs, "bucket").where(F.expr("component <> hub_component and place > hub_place") & enough)
            .select(F.col("hub_place.node").alias("hub"), "node", "hub_component", "component").distinct())


def _rare_shingles(texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """A bucket for each shingle that is among the rarest of two or more ``texts`` (node, text).

    Of a set of m, similar sets hold at least similarity * m.  If all sets are in
    the same order, similar ones share one of the first m - similarity * m + 1.
    """
    percent = round(similarity * 100)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py().encode(), words).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["node", "shingles"])

    shingles = staged(texts.select("node", "text").mapInArrow(sets, "node long, shingles array<long>")
                      .select("node", F.size("shingles").alias("m"), F.explode("shingles").alias("bucket")), "shingles")
    sizes = shingles.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("size", "bucket"))
    return (shingles.join(sizes, "bucket").withColumn("rank", rank)
            .where((F.col("size") > 1) & (F.col("rank") <= F.col("m") - F.ceil(F.col("m") * percent / 100) + 1))
            .select("bucket", "size", "node", "m", "rank"))


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The components (a, b) of the pairs whose full shingle sets reach ``similarity``."""
    percent = round(similarity * 100)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, hub = None, None
        for batch in batches:
            keep = []
            for key, left, right in zip(*(batch.column(c) for c in ("hub", "hub_text", "text"))):
                if key != name:
                    name, hub = key, shingle_set(left.as_py().encode(), words)
                other = shingle_set(right.as_py().encode(), words)
                shared = len(np.intersect1d(hub, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(hub) + len(other) - shared))
            yield batch.select(["hub_component", "component"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select("node", "text"), "node")
            .join(texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
            .mapInArrow(similar, "hub_component long, component long").toDF("a", "b").distinct())


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The least node reachable from each of ``nodes`` (column node) over ``links`` (a, b).

    Every pass takes the least label among the neighbours and then the label of
    that label, so paths shorten by half or more.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = nodes.select("node", F.col("node").alias("component"))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node", "left").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = nearer.select(F.col("node").alias("next"), F.col("next").alias("component"))
        after = staged(nearer.join(jump, "next", "left")
                       .select("node", F.coalesce("component", "next").alias("component"), "old"),
                       "components")
        labels = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group ``documents`` (doc_id, text) by similar shingle sets.

    Returns doc_id, text_key (a hash of the text), n_shingles, component_id
    (the least doc_id of the group, null only if all are) and kept, which is true
    for one document of each group.  Rows equal in id and text are one document.
    """
    sketches = staged(_sketches(documents, words, band_rows(similarity))
                      .withColumn("row", row_ids()), "sketches")
    classes = staged(sketches.where("name is not null").groupBy("name")
                     .agg(F.min(F.struct("row", "text_key", "bands", "n_shingles")).alias("first"),
                          F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("low"))
                     .select("name", "low", F.col("first.row").alias("node"),
                             "first.text_key", "first.bands",
                             F.col("first.n_shingles").alias("m")), "classes")
    buckets = classes.select("node", "m", F.lit(1).alias("rank"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = staged(buckets.join(shared, "bucket"), "buckets")
    crowd = members.select("node").distinct()
    texts = staged(documents.select("text", F.xxhash64("text").alias("text_key"))
                   .join(classes.select("node", "text_key").join(crowd, "node"), "text_key")
                   .dropDuplicates(["node"]), "texts")
    labels, turn = crowd.select("node", F.col("node").alias("component")), 0
    rare = False
    while True:
        left = staged(_open(members, labels, turn), "open-buckets")
        if left.isEmpty():
            break
        links = staged(_confirmed(_stars(left, turn, similarity), texts, words, similarity), "links")
        if not links.isEmpty():
            ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            joined = components(ends, links).toDF("component", "wider")
            labels = staged(labels.join(joined, "component", "left")
                            .select("node", F.coalesce("wider", "component").alias("component")), "labels")
        members, turn = left.drop("component"), turn + 1
        if not rare:
            unsure = _open(members, labels, 0).select("node").distinct()
            members = staged(_rare_shingles(texts.join(unsure, "node"), words, similarity), "rare-shingles")
            rare, turn = True, 0
    grouped = classes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = grouped.groupBy("component").agg(F.min("low").alias("best"))
    named = grouped.join(lowest, "component").select("name", "best")
    own = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    return (sketches.join(named, "name", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(F.col("best").isNull(), F.col("doc_id"))
                    .otherwise(F.col("best.doc_id")).alias("component_id"),
                    F.coalesce(own == F.col("best"), F.lit(True)).alias("kept")))


def drop_near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    kept = (near_duplicates(documents, words, similarity).where("kept")
            .select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct())
    keyed = documents.withColumn("__text_key", F.xxhash64("text"))
    return (keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["__id"]) & (keyed["__text_key"] == kept["__key"]),
                       "left_semi")
            .dropDuplicates(["doc_id", "__text_key"]).drop("__text_key"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(table(spark, folder, "documents"), 3, 0.85).drop("text_key")
