"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each hash table projects vectors on a few random normal directions and cuts the
projections into cells of equal width; the cell numbers name a bucket.  A query
visits its own bucket and then the buckets one cell away in some directions, in the
order of the squared distances to the cell walls crossed, which estimates where its
neighbours most likely lie.  What the tables find is ranked by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import settle
from ledgerlens.sources import read_table

FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class HashTables:
    """Directions and offsets of all tables, in units of a cell; arrays by table."""

    directions: np.ndarray
    offsets: np.ndarray
    probes: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Place of each vector among the cells: (table, vector, direction)."""
        return np.einsum("nd,tdm->tnm", vectors, self.directions) + self.offsets[:, None]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table: (table, vector)."""
        return self._names(np.floor(self.cells(vectors)).astype(np.int64))

    def visits(self, vectors: np.ndarray) -> np.ndarray:
        """Buckets each query visits, most promising first: (table, vector, probe)."""
        place = self.cells(vectors)
        cell = np.floor(place)
        moves = np.array(list(product((0, -1, 1), repeat=place.shape[2])))
        inside = (place - cell)[:, :, None]
        cost = np.where(moves < 0, inside, np.where(moves > 0, 1 - inside, 0)) ** 2
        best = np.argsort(cost.sum(3), axis=2, kind="stable")[:, :, : self.probes]
        return self._names((cell[:, :, None] + moves[best]).astype(np.int64))

    def _names(self, cells: np.ndarray) -> np.ndarray:
        name = np.zeros(cells.shape[:-1], np.uint64)
        for i in range(cells.shape[-1]):
            name = (name ^ cells[..., i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            name ^= name >> np.uint64(29)
        return name.astype(np.int64)


def fit_tables(
    sample: np.ndarray, tables: int = 4, directions: int = 4, width: float = 1.5, probes: int = 30, seed: int = 0
) -> HashTables:
    """Random tables whose cells are ``width`` times the spread of the sample's projections."""
    rng = np.random.default_rng(seed)
    lines = rng.normal(size=(tables, sample.shape[1], directions))
    spread = np.einsum("nd,tdm->tnm", sample, lines).std(axis=1)
    cell = width * np.where(spread > 0, spread, 1.0)
    return HashTables(lines / cell[:, None], rng.random((tables, directions)), probes)


def usable(vector: str) -> Column:
    """Whether a vector is not null, not all zero, and holds finite numbers only."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def distinct_vectors(vectors: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """Each different vector once, with its ``k`` + 1 smallest ids.

    More copies can never be among the ``k`` nearest of a query, so a vector that
    repeats without end takes no more room than any other.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    return (
        vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query, by distance and id."""
    found = []
    vectors = np.array(rows["vector"].tolist())
    for query, vector in zip(queries["query_id"], queries["vector"], strict=True):
        distance = np.sqrt(((vectors - vector) ** 2).sum(1))
        near = min(k, len(distance) - 1)
        for i in np.flatnonzero(distance <= np.partition(distance, near)[near]):
            found += [(query, x, distance[i]) for x in rows["ids"].iloc[i] if x != query]
    out = pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return out.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k)


def _compare(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def nearest(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        return _nearest(one, two, k) if len(one) and len(two) else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    by = ["bucket", "slice", "part"]
    return queries.groupBy(*by).cogroup(rows.groupBy(*by)).applyInPandas(nearest, FOUND)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    slice_rows: int = 20_000,
    sample_rows: int = 5_000,
    most_lengths: int = 100,
    **settings,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, as ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance of the original vectors in double precision;
    ties go to the smaller id, and a query never finds its own id.  Vectors that are
    null, all zero, or hold null or non-finite numbers take no part.  Vectors of
    different length have no distance: each length has an index of its own, and more
    than ``most_lengths`` of them are an error.  Equal vectors are all found.  Every
    vector is indexed; only the width of the cells comes from a sample of
    ``sample_rows``.  Queries whose buckets hold fewer than ``k`` others are compared
    with all vectors.  A bucket of more than ``slice_rows`` vectors or queries is
    compared in slices of about that size, so that no task holds more.  ``settings`` go
    to ``fit_tables``.
    """
    good, asked = vectors.where(usable(vector)), queries.where(usable(vector))
    lengths = [r.n for r in good.select(F.size(vector).alias("n")).distinct().limit(most_lengths + 1).collect()]
    if len(lengths) > most_lengths:
        raise ValueError(f"vectors of more than {most_lengths} lengths: raise most_lengths")
    found = [
        _search(
            *(rows.where(F.size(vector) == n) for rows in (good, asked)), k, key, vector, slice_rows, sample_rows, settings
        )
        for n in sorted(lengths)
    ]
    nothing = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found) if found else nothing


def _search(
    good: DataFrame, queries: DataFrame, k: int, key: str, vector: str, slice_rows: int, sample_rows: int, settings: dict
) -> DataFrame:
    """Neighbours among usable vectors of one length."""
    drawn = good.orderBy(F.xxhash64(key), key).limit(sample_rows).select(F.col(vector).cast("array<double>")).collect()
    tables = fit_tables(np.array([x[0] for x in drawn]), **settings)
    rows = settle(distinct_vectors(good, key, vector, k), "vectors")
    asked = queries.select(F.col(key).alias("query_id"), F.col(vector).cast("array<double>").alias("vector"))

    @F.pandas_udf("array<long>")
    def buckets(batch: pd.Series) -> pd.Series:
        return pd.Series(list(tables.buckets(np.array(batch.tolist())).T)) if len(batch) else batch

    @F.pandas_udf("array<long>")
    def visits(batch: pd.Series) -> pd.Series:
        if batch.empty:
            return batch
        return pd.Series(list(tables.visits(np.array(batch.tolist())).transpose(1, 0, 2).reshape(len(batch), -1)))

    def slices(largest: int) -> int:
        return max(1, -(-largest // slice_rows))

    def compare(rows: DataFrame, asking: DataFrame, most_rows: int, most_queries: int) -> DataFrame:
        """Each slice of a bucket's vectors meets each slice of its queries in one task."""
        across, down = slices(most_rows), slices(most_queries)
        row_slice = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(across)).cast("int")
        query_slice = F.pmod(F.xxhash64("query_id"), F.lit(down)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        return _compare(
            rows.withColumn("slice", row_slice).withColumn("part", every(down)),
            asking.withColumn("part", query_slice).withColumn("slice", every(across)),
            k,
        )

    def largest(rows: DataFrame) -> int:
        return rows.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0

    indexed = rows.select("ids", "vector", F.explode(F.array_distinct(buckets("vector"))).alias("bucket"))
    asking = asked.select("query_id", "vector", F.explode(F.array_distinct(visits("vector"))).alias("bucket"))
    found = settle(compare(indexed, asking, largest(indexed), largest(asking)).distinct(), "neighbours")

    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = asked.join(full, "query_id", "left_anti").withColumn("bucket", F.lit(0))
    rest = compare(rows.withColumn("bucket", F.lit(0)), short, rows.count(), short.count())
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.union(rest)
        .distinct()
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbours_of_every_hundredth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every vector whose id is divisible by 100, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
