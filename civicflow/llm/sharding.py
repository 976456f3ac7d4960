"""Shards of limited size by extendible hashing, in DataFrame operations alone.

A directory is indexed by the first bits of a key's hash. Where the rows behind
an entry exceed the limit, that entry alone is told apart by one more bit, and
so on until every shard fits. The byte counts of all prefix lengths come from
one small aggregation, so most inputs take a single pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.config import run_dir
from civicflow.llm.storage import stored

# Bits by which a pass looks beyond evenly filled shards; what needs more goes through another pass.
SPARE_BITS = 4


def _bits(address: Column, n: Column | int) -> Column:
    """The first ``n`` bits of a 64-bit address, as text."""
    return F.substring(F.lpad(F.bin(address), 64, "0"), F.lit(1), F.lit(n) if isinstance(n, int) else n)


def assign_shards(rows: DataFrame, key_col: str, bytes_col: str, limit: int) -> DataFrame:
    """Adds ``shard`` (its hash prefix) and ``shard_bytes`` to every row.

    A shard's ``bytes_col`` add up to ``limit`` at most, unless it is a single
    row that alone exceeds it. Rows with one key share a shard as long as they
    fit; the rows of a key too large for that are told apart by a second hash,
    marked by ``+`` in the name. A null key is a key like others, null bytes
    count as none. All columns are kept, columns already called ``shard`` or
    ``shard_bytes`` replaced.
    """
    # The row travels as one value, whatever its columns are called.
    left = rows.select(
        F.struct(*rows.drop("shard", "shard_bytes").columns).alias("_row"),
        F.coalesce(F.col(bytes_col), F.lit(0)).cast("bigint").alias("_size"),
        F.xxhash64(F.col(key_col)).alias("_address"),
        F.lit("").alias("_prefix"),
    )
    parts: list[DataFrame] = []
    while (biggest := left.groupBy("_prefix").agg(F.sum("_size").alias("n")).agg(F.max("n")).first()[0]) is not None:
        depth = min(20, max(0, math.ceil(math.log2(max(1, biggest / limit)))) + SPARE_BITS)
        cell = F.concat("_prefix", _bits(F.col("_address"), depth))
        rows_in = left.withColumn("_cell", cell)
        cells = stored(
            rows_in.groupBy("_prefix", "_cell").agg(
                F.sum("_size").alias("_size"),
                F.count("*").alias("_rows"),
                (F.min("_address") == F.max("_address")).alias("_one_key"),
            ),
            "shard-cells",
        )
        # Bytes behind each prefix of each length; a cell belongs to its shortest one that fits.
        known = F.length("_prefix")
        prefixes = cells.withColumn("_depth", F.explode(F.sequence(known, F.length("_cell")))).withColumn(
            "shard", F.substring("_cell", F.lit(1), F.col("_depth"))
        )
        sizes = prefixes.groupBy("shard").agg(F.sum("_size").alias("shard_bytes"), F.sum("_rows").alias("_all"))
        fitting = sizes.where((F.col("shard_bytes") <= limit) | (F.col("_all") == 1)).drop("_all")
        directory = stored(
            prefixes.join(fitting, "shard", "left")
            .groupBy("_cell")
            .agg(
                F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("_depth", "shard", "shard_bytes"))).alias("_to"),
                F.max("_one_key").alias("_one_key"),
            )
            .select("_cell", "_to.shard", "_to.shard_bytes", "_one_key"),
            "shard-directory",
        )
        found = rows_in.join(directory, "_cell")
        parts.append(found.where(F.col("shard").isNotNull()).select("_row", "shard", "shard_bytes"))
        if directory.where("shard IS NULL").isEmpty():
            break
        # Entries still too large go on with the next bits, those of a single key with a hash for each row.
        # Only their rows are written in between, which also fixes these hashes.
        again = F.col("_one_key") & ~F.contains("_cell", F.lit("+"))
        of_row = F.xxhash64("_address", F.monotonically_increasing_id())
        left = stored(
            found.where(F.col("shard").isNull()).select(
                "_row",
                "_size",
                F.when(F.col("_one_key"), of_row).otherwise(F.shiftleft("_address", depth)).alias("_address"),
                F.when(again, F.concat("_cell", F.lit("+"))).otherwise(F.col("_cell")).alias("_prefix"),
            ),
            "shard-left",
        )
    out = parts[0] if parts else left.select("_row", F.lit("").alias("shard"), F.lit(0).cast("bigint").alias("shard_bytes"))
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("_row.*", "shard", "shard_bytes")


def write_shards(rows: DataFrame, key_col: str, bytes_col: str, limit: int, path: str | None = None) -> DataFrame:
    """Writes the rows with one folder (``shard=...``) and one file for each shard, and returns them as read back.

    Shards are those of :func:`assign_shards`, with all columns of ``rows``.
    ``path`` must not exist yet; without one, a fresh folder under the shared
    folder is taken.
    """
    out = assign_shards(rows, key_col, bytes_col, limit)
    path = path or run_dir(rows.sparkSession, "shards")
    out.repartition("shard").write.partitionBy("shard").parquet(path)
    written = rows.sparkSession.read.schema(out.schema).parquet(path)
    # A single shard for everything has an empty name, which a folder's name can only give as null.
    return written.withColumn("shard", F.coalesce("shard", F.lit(""))).select(out.columns)
