"""Exact deduplication in pure Spark SQL, using an extendible hash index on shared storage.

The index follows Fagin et al., "Extendible Hashing" (TODS 1979). A directory maps the leading bits
of a text's hash to a bucket. The directory doubles while any bucket is over capacity: those buckets
split in two, and the others are referenced by twice as many slots. Each task then processes a range
of buckets. Texts with the same hash are chained and compared byte for byte, so a hash collision
never merges two distinct documents.

Splitting cannot separate duplicates of the same text. A bucket skewed by duplicates gets overflow
pages, which go to different partitions, and only one text per page and chain position is compared
again across pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    count,
    dense_rank,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from ledgerloom.llm.corpus import BLANK, select_kept_rows, text_key, sanitized_text
from ledgerloom.operators.barrier import add_pushdown_barrier
from ledgerloom.sources.scratch import materialize, materialize_and_count

# The directory is broadcast, so cap it at about a million slots. Beyond that, buckets grow instead.
_MAX_DEPTH = 20
_BUCKETS_PER_PARTITION = 4
_ENTRY_BYTES = 64
# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = rf"{BLANK}(?:{BLANK}+|(?<!\x20))"


@dataclass(frozen=True)
class HashIndex:
    """A materialized hash index: a directory of `2 ** depth` slots and one entry per document.

    An entry's `keep_id`, `group_size` and `kept` are local to its page.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, bucket_bytes: int = 4 * 2**20, key_bits: int = 64
    ) -> HashIndex:
        """Index `docs`. Bucket size and key width affect performance but never the result."""
        normalised = regexp_replace(sanitized_text(), _IRREGULAR_WHITESPACE, " ").alias(
            "text"
        )
        hashed_docs = add_pushdown_barrier(
            docs.select("doc_id", text_key(), normalised), "text"
        ).withColumn("key", xxhash64("text").bitwiseAND(-1 << (64 - key_bits)))
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        depth, directory = _grow_directory(hashed_docs, num_partitions, bucket_bytes)

        base_partition = f"shiftright(bucket * {num_partitions}, {depth})"
        partitioned_docs = (
            hashed_docs.withColumn("slot", _directory_slot(depth))
            .join(broadcast(directory), "slot", "left")
            .withColumn("bucket", expr(f"slot & shiftleft(-1L, {depth} - local_depth)"))
            .withColumn("page", pmod(xxhash64("doc_id", spark_partition_id()), "pages"))
            .withColumn(
                "owner", expr(f"int(({base_partition} + page) % {num_partitions})")
            )
            .repartitionById(num_partitions, "owner")
        )
        return cls(depth, directory, materialize(_build_bucket_pages(partitioned_docs)))

    def groups(self) -> DataFrame:
        """Merge duplicate groups across pages. See `find_exact_duplicates` for the output."""
        join_keys = ["key", "page", "link"]
        text_window = Window.partitionBy("key", "text")
        rank_window = text_window.orderBy(asc_nulls_last("keep_id"), "text_key", "page")
        merged_groups = self.entries.filter("text IS NOT NULL").select(
            *join_keys,
            F.min("keep_id").over(text_window).alias("keep_id"),
            F.sum("group_size").over(text_window).alias("group_size"),
            (row_number().over(rank_window) == 1).alias("leads"),
        )
        overflow_entries = (
            self.entries.filter("pages > 1")
            .drop("keep_id", "group_size")
            .join(merged_groups, join_keys)
            .withColumn("kept", expr("kept AND leads"))
        )
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_key"]
        return (
            self.entries.filter("pages = 1")
            .select(columns)
            .union(overflow_entries.select(columns))
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256, text_key` for every row of `docs`.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space. Full texts are compared, and null is treated as empty. Exactly one row per group is
    marked `kept`, even if that row is itself repeated: the one with the smallest `doc_id`, nulls
    last. Other columns are ignored, and empty input produces an empty result.
    """
    return HashIndex.build(docs).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs))


def _directory_slot(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth)


def _grow_directory(
    hashed_docs: DataFrame, num_partitions: int, bucket_bytes: int
) -> tuple[int, DataFrame]:
    """Double a directory of `slot, local_depth, pages` until the distinct texts fit its buckets."""
    row_bytes = octet_length("text").cast("long") + _ENTRY_BYTES
    # Cap each text at half a bucket so that one oversized text cannot cause endless splits.
    key_sizes = materialize(
        hashed_docs.groupBy("key").agg(
            least(F.max(row_bytes), lit(bucket_bytes // 2)).alias("once"),
            (F.sum(row_bytes) - F.max(row_bytes)).alias("copies"),
        )
    )
    # Each page holds about one average partition's worth of duplicate bytes.
    page_bytes = (
        key_sizes.selectExpr("sum(once + copies)").first()[0] or 0
    ) // num_partitions + 1
    depth = (
        min((num_partitions * _BUCKETS_PER_PARTITION - 1).bit_length(), _MAX_DEPTH) - 1
    )
    directory = hashed_docs.sparkSession.range(2**depth, numPartitions=1).selectExpr(
        "id AS slot", f"{depth} AS local_depth", "1L AS pages", "true AS overfull"
    )
    num_pages_sql = f"copies DIV {page_bytes} + 1"
    needs_split = True
    while needs_split and depth < _MAX_DEPTH:
        depth += 1
        slot_sizes = key_sizes.groupBy(_directory_slot(depth).alias("slot")).agg(
            F.sum("once").alias("once"), F.sum("copies").alias("copies")
        )
        doubled_directory = directory.withColumn(
            "slot", expr("explode(array(2 * slot, 2 * slot + 1))")
        )
        slot_stats = doubled_directory.join(slot_sizes, "slot", "left").fillna(
            0, ["once", "copies"]
        )
        directory, needs_split = materialize_and_count(
            slot_stats.selectExpr(
                "slot",
                f"IF(overfull, {depth}, local_depth) AS local_depth",
                f"IF(overfull, {num_pages_sql}, pages) AS pages",
                f"once > {bucket_bytes} AS overfull",
            ),
            where="overfull",
        )
    return depth, directory.drop("overfull")


def _build_bucket_pages(partitioned_docs: DataFrame) -> DataFrame:
    """Build index entries by marking duplicates within each page, without another shuffle."""
    chain_keys = ["key", "owner", "page"]
    chained_docs = partitioned_docs.withColumn(
        "link", dense_rank().over(Window.partitionBy(*chain_keys).orderBy("text"))
    ).withColumns(
        {"text_sha256": sha2("text", 256), "text": expr("IF(pages > 1, text, NULL)")}
    )
    rank_window = Window.partitionBy(*chain_keys, "link").orderBy(
        asc_nulls_last("doc_id"), "text_key"
    )
    text_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = chained_docs.select(
        *(
            "bucket",
            "pages",
            "page",
            "key",
            "link",
            "doc_id",
            "text_key",
            "text_sha256",
            "text",
        ),
        F.min("doc_id").over(text_window).alias("keep_id"),
        count("*").over(text_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("kept"),
    )
    return entries.withColumn("text", expr("IF(kept, text, NULL)"))
