"""Exact copies, found through an extendible-hash index kept in shared files.

The directory comes first, from the texts' 64-bit hashes alone. It says which range
of hash values is a bucket: starting from one bucket for everything, a bucket with
more than ``bucket_rows`` hashes is split in two by its next hash bit, and the
directory doubles with it, up to ``max_depth`` bits.

Every text then goes to its bucket. Copies are folded into one entry, already before
anything is shuffled, so a text held by a third of all rows costs one entry per
task. Entries are told apart by their bytes: texts whose hashes collide become
separate links of that hash's chain. Each owner task writes whole buckets, sorted by
hash, so a reader of a few hashes skips most of the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table, whole_text
from tradesight.session import shared_dir, stage

BUCKET_ROWS = 4096
MAX_DEPTH = 14


def directory(keys: DataFrame, bucket_rows: int = BUCKET_ROWS, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``(slot, depth, bucket)`` for each used slot of the fully doubled directory.

    ``keys`` has one long column ``key``. A slot is the key's first
    ``max_depth`` bits; its bucket is the shortest prefix of the slot that holds
    at most ``bucket_rows`` keys. The result has at most 2**max_depth rows.
    """
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - max_depth).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(slot, {max_depth} - depth)"))
    fill = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("filled"))
    # The directory's size is bounded by max_depth, so its fill levels can go to every task.
    fits = levels.join(F.broadcast(fill), ["depth", "prefix"]).where((F.col("filled") <= bucket_rows) | (F.col("depth") == max_depth))
    depths = fits.groupBy("slot").agg(F.min("depth").alias("depth"))
    # A bucket is named by its first slot.
    return depths.withColumn("bucket", F.expr(
        f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)"))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = BUCKET_ROWS,
                max_depth: int = MAX_DEPTH, keep_rows: bool = False) -> DataFrame:
    """Write the index to a new folder of the shared storage and return it.

    Columns: bucket, key, text_sha256 (of the UTF-8 text), keep_id, group_size. With
    ``keep_rows`` also text and row (the kept row's other columns, and whether
    its text was null).
    """
    spark = docs.sparkSession
    text = whole_text(quoted(docs, text_col))
    buckets = stage(directory(docs.select(F.xxhash64(text).alias("key")).distinct(), bucket_rows, max_depth).select("slot", "bucket"))
    row = F.struct(quoted(docs, text_col).isNull().alias("bare"), F.struct(
        *[quoted(docs, c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col], F.lit(0).alias("end")).alias("columns"))
    texts = docs.select(F.xxhash64(text).alias("key"), text.alias("text"), quoted(docs, id_col).alias("id"), *[row.alias("row")] * keep_rows)
    # The directory's size is bounded by max_depth.
    placed = texts.withColumn("slot", F.shiftrightunsigned("key", 64 - max_depth)).join(F.broadcast(buckets), "slot")
    # The id is wrapped, so that rows without one still have an order.
    kept = [F.max_by("row", F.struct("id")).alias("row")] * keep_rows
    entries = placed.groupBy("bucket", "key", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), *kept)
    index = entries.select("bucket", "key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size",
                           *["text", "row"] * keep_rows)
    path = f"{shared_dir(spark)}/text-index/{uuid.uuid4().hex}"
    index.repartition("bucket").sortWithinPartitions("bucket", "key").write.parquet(path)
    return spark.read.schema(index.schema).parquet(path)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; null counts as empty. Of equal texts
    the row with the largest id is kept. Rows repeated under that same id count
    in group_size, and one of them is kept; null ids lose to any other. Other
    columns are ignored. An empty table gives an empty result.
    """
    text = whole_text(quoted(docs, text_col))
    seen = docs.select(quoted(docs, id_col).alias("doc_id"), F.xxhash64(text).alias("key"),
                       F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    repeats = seen.groupBy("doc_id", "key", "text_sha256").agg(F.count(F.lit(1)).cast("int").alias("n"))
    index = build_index(docs, id_col, text_col).select("key", "text_sha256", "keep_id", "group_size")
    return repeats.join(index, ["key", "text_sha256"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("n")))).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The kept rows alone, with all their columns, read from the index.

    Of rows equal in text and id any one stays.
    """
    index = build_index(docs, id_col, text_col, keep_rows=True)
    text_back = F.when(~F.col("row.bare"), F.col("text"))
    return index.select(*[(text_back if c == text_col else F.col("row.columns")[f"c{i}"]).alias(c) for i, c in enumerate(docs.columns)])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all ``documents`` are byte-for-byte copies, and which copy of each text stays."""
    return mark_copies(table(spark, data_dir, "documents"))
