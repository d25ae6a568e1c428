"""Fixity audit of replicated web archives by Merkle trees.

Replicas of an archive should hold the same bytes. Every record is hashed once;
the hashes of ordered offset ranges are combined level by level into one root
per archive file. Replicas are compared at the roots, and only below a node
that differs are its ranges compared in turn, down to the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantel.llm.common import stored

# Bytes that a node of each level covers; the root covers the file.
RANGE_BYTES = (1 << 16, 1 << 20, 1 << 24, 1 << 28)
BREAK = "\r\n"


def warc_record(url: Column, body: Column) -> Column:
    """One archived response as WARC text; nulls count as empty."""
    url, body = F.coalesce(url, F.lit("")), F.coalesce(body, F.lit(""))
    return F.concat(F.lit(f"WARC/1.0{BREAK}WARC-Type: response{BREAK}WARC-Target-URI: "), url,
                    F.lit(f"{BREAK}Content-Length: "), F.octet_length(body).cast("string"),
                    F.lit(BREAK * 2), body, F.lit(BREAK * 2))


def archive_files(pages: DataFrame, n_files: int) -> DataFrame:
    """Pages (page_id, url, html) laid out as records of ``n_files`` archive
    files: file, offset, record_id and record. Pages are dealt by a hash and lie
    in the order of their ids within a file."""
    size = F.octet_length("record").cast("bigint")
    in_file = Window.partitionBy("file").orderBy("record_id", "order").rowsBetween(Window.unboundedPreceding, 0)
    return (pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(n_files)).alias("file"),
                         F.col("page_id").alias("record_id"), warc_record(F.col("url"), F.col("html")).alias("record"))
            .withColumn("order", F.xxhash64("record"))
            .withColumn("offset", F.sum(size).over(in_file) - size).select("file", "offset", "record_id", "record"))


def record_hashes(replicas: DataFrame) -> DataFrame:
    """The leaves of the trees: every record's place, length and SHA-256."""
    return replicas.select("replica", "file", "offset", F.coalesce(F.octet_length("record"), F.lit(0)).alias("length"),
                           F.col("record_id").cast("bigint").alias("record_id"),
                           F.sha2(F.coalesce(F.col("record"), F.lit("")).cast("binary"), 256).alias("digest"))


def _parents(nodes: DataFrame, width: int | None) -> DataFrame:
    """Nodes over ``width`` bytes each (the whole file if None), each hashing
    its children's places and digests in order."""
    at = F.lit(0).cast("bigint") if width is None else F.floor(F.col("offset") / width) * width
    child = F.struct("offset", "digest")
    text = F.transform(F.array_sort(F.collect_list(child)), lambda c: F.concat_ws(":", c["offset"], c["digest"]))
    return (nodes.withColumn("at", at).groupBy("replica", "file", "at")
            .agg(F.sha2(F.concat_ws(",", text), 256).alias("digest")).withColumnRenamed("at", "offset"))


def _differing(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Places that not all replicas hold once, with the same digest."""
    return (nodes.groupBy("file", "offset").agg(F.count(F.lit(1)).alias("held"), F.size(F.collect_set(F.struct("replica"))).alias("holders"),
                                                F.min("digest").alias("low"), F.max("digest").alias("high"))
            .where((F.col("held") != n_replicas) | (F.col("holders") != n_replicas) | (F.col("low") != F.col("high"))).select("file", "offset"))


def audit(replicas: DataFrame, n_replicas: int) -> DataFrame:
    """The records that differ between ``n_replicas`` copies of an archive.

    ``replicas`` has replica, file, offset, record_id and record, a row for each
    record of each copy; other columns are ignored, null records count as empty,
    and rows without a file or offset belong to no tree and are left out. A
    record that stands twice at one place in one copy is reported. Returns file,
    offset, record_id, held_by (copies that have a record there), lengths and
    digests (in the order of held_by).
    """
    leaves = stored(record_hashes(replicas.where("file is not null and offset is not null")), "record-hashes")
    levels = [leaves.select("replica", "file", "offset", "digest")]
    for width in (*RANGE_BYTES, None):
        levels.append(_parents(levels[-1], width))
        if width == RANGE_BYTES[0]:
            levels[-1] = stored(levels[-1], "range-hashes")
    damaged = _differing(levels.pop(), n_replicas)
    widths = [None, *reversed(RANGE_BYTES)]
    for width, nodes in zip(widths, reversed(levels)):
        damaged = _differing(_below(nodes, damaged, width), n_replicas)
    copies = F.array_sort(F.collect_list(F.struct("replica", "length", "digest")))
    return (leaves.join(damaged, ["file", "offset"], "left_semi").groupBy("file", "offset")
            .agg(F.min("record_id").alias("record_id"), copies.alias("copies"))
            .select("file", "offset", "record_id", F.col("copies.replica").alias("held_by"),
                    F.col("copies.length").alias("lengths"), F.col("copies.digest").alias("digests")))


def _below(nodes: DataFrame, damaged: DataFrame, width: int | None) -> DataFrame:
    """The nodes under the damaged parents, which cover ``width`` bytes each."""
    at = F.lit(0).cast("bigint") if width is None else F.floor(F.col("offset") / width) * width
    parents = damaged.select("file", F.col("offset").alias("parent"))
    return nodes.withColumn("parent", at).join(parents, ["file", "parent"], "left_semi").drop("parent")


def as_replicas(copies: dict[str, DataFrame]) -> DataFrame:
    """Archives by name as the one table that :func:`audit` reads."""
    return reduce(DataFrame.unionByName, [c.withColumn("replica", F.lit(name)) for name, c in copies.items()])
