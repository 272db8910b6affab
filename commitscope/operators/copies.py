"""Repositories whose files are mostly the same as another's.

Comparing all pairs is out of reach, so each repository gets a signature: for each of many
hash functions the smallest hash of its files.  Two repositories agree in a place with a
probability equal to their similarity.  Those that agree in all places of a band meet in a
bucket.  There each is compared with the best-connected members, such as the original of
many changed copies, and with the next one in order.  What remains is counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.session import fresh_dir
from commitscope.sinks.files import write_and_read

#: With these, two repositories of similarity 0.8 miss each other once in 100,000 times.
BANDS, ROWS = 16, 3
#: Best-connected members of a bucket that all others are compared with.
CENTRES = 4
#: Candidates of a repository whose shared files are counted.
COUNTED = 24
#: How far the signatures' agreement may lie below the wanted similarity.
SLACK = 0.2


def repository_files(listing: DataFrame) -> DataFrame:
    """``repo_name, id``: the different files of each repository."""
    return listing.where("id is not null").select("repo_name", "id").distinct()


def _signatures(files: DataFrame, smallest: int) -> DataFrame:
    places = [F.min(F.hash("id", F.lit(k))).alias(f"h{k}") for k in range(BANDS * ROWS)]
    rows = files.groupBy("repo_name").agg(F.count(F.lit(1)).alias("files"), *places).where(F.col("files") >= smallest)
    return rows.select("repo_name", "files", F.array(*(f"h{k}" for k in range(BANDS * ROWS))).alias("signature"))


def _candidates(signed: DataFrame) -> DataFrame:
    """``a, b``: pairs worth comparing, each given once in either order."""
    # Equal signatures stand for one another, so that thousands of plain copies are one member.
    groups = signed.groupBy("signature").agg(F.min("repo_name").alias("a"), F.max("repo_name").alias("other"))
    equal = signed.join(groups, "signature").select("a", F.when(F.col("a") == F.col("repo_name"), F.col("other")).otherwise(F.col("repo_name")).alias("b"))
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    turned = F.expr(f"slice(concat(signature, signature), band * {ROWS} + 1, {3 * ROWS})")
    rows = groups.select("a", "signature", band).select("a", "band", turned.alias("turned"))
    members = rows.select("a", F.xxhash64("band", F.slice("turned", 1, ROWS)).alias("bucket"), F.slice("turned", ROWS + 1, 2 * ROWS).alias("rest"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = members.join(sizes, "bucket")
    links = members.groupBy("a").agg(F.sum("members").alias("links"))
    best = Window.partitionBy("bucket").orderBy(F.desc("links"), "a")
    centres = members.join(links, "a").withColumn("place", F.row_number().over(best)).where(F.col("place") <= CENTRES)
    around = members.select("a", "bucket").join(centres.select("bucket", F.col("a").alias("b")), "bucket").select("a", "b")
    # Further places split a very large bucket before it is sorted.
    beside = Window.partitionBy("bucket", F.get("rest", F.lit(0))).orderBy("rest", "a")
    next_one = members.select("a", F.lead("a").over(beside).alias("b"))
    pairs = equal.unionByName(around).unionByName(next_one).where("a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def copied_repositories(files: DataFrame, least: float = 0.8, smallest: int = 5) -> DataFrame:
    """``repo_name, files, copy_of, similarity`` of each repository that is much like another.

    ``files`` comes from :func:`repository_files` and should be stored.  Repositories with
    fewer than ``smallest`` files are left out.  The similarity is exact; a repository whose
    only partner is near the limit may be missed.
    """
    spark = files.sparkSession
    signed = write_and_read(_signatures(files, smallest), fresh_dir(spark, "signatures"), "repo_name string, files bigint, signature array<int>")
    side = lambda name: signed.select(F.col("repo_name").alias(name), F.struct("files", "signature").alias(f"{name}_is"))
    pairs = _candidates(signed).join(side("a"), "a").join(side("b"), "b")
    agreeing = F.expr("aggregate(zip_with(a_is.signature, b_is.signature, (x, y) -> int(x = y)), 0, (n, x) -> n + x)") / (BANDS * ROWS)
    near_size = F.least("a_is.files", "b_is.files") / F.greatest("a_is.files", "b_is.files") >= least
    pairs = pairs.where(near_size).withColumn("agreeing", agreeing).where(F.col("agreeing") >= least - SLACK)
    turned = pairs.select(
        F.col("b").alias("a"), F.col("a").alias("b"), F.col("b_is").alias("a_is"), F.col("a_is").alias("b_is"), "agreeing"
    )
    nearest = Window.partitionBy("a").orderBy(F.desc("agreeing"), "b")
    chosen = pairs.unionByName(turned).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= COUNTED)
    chosen = chosen.select("a", "b", F.col("a_is.files").alias("files"), F.col("b_is.files").alias("others"))
    own = chosen.join(files.select(F.col("repo_name").alias("a"), "id"), "a")
    shared = own.join(files.select(F.col("repo_name").alias("b"), "id"), ["b", "id"]).groupBy("a", "b", "files", "others").agg(F.count(F.lit(1)).alias("shared"))
    alike = shared.withColumn("similarity", F.col("shared") / (F.col("files") + F.col("others") - F.col("shared")))
    best = alike.where(F.col("similarity") >= least).groupBy("a", "files").agg(F.min(F.struct(-F.col("similarity"), "b", "similarity")).alias("best"))
    return best.select(F.col("a").alias("repo_name"), "files", F.col("best.b").alias("copy_of"), F.col("best.similarity").alias("similarity"))
