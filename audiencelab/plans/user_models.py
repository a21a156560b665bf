"""Models over users' interests: groups of similar users, and the likely gender of users who don't state it.

A user's interests become a sparse vector with one place per interest that
occurs. The vectors are stored once and both models are fitted over them; costs and gradients are
summed over the users in the tasks, so that only centres or weights, one number
per interest, reach the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from audiencelab.functions.profiles import interest_triples, keep_facets
from audiencelab.operators.ranking import with_global_rank
from audiencelab.plans.run_days import SNAPSHOT_DAY
from audiencelab.session import materialize, run_folder
from audiencelab.sources import tables as T

CLUSTER_FACETS = ("cs_ct",)
GENDER_FACETS = ("cs_ct", "cs_sct", "cs_fromid", "cs_keyword")


# --------------------------------------------------------------------------
# operators


def interest_vectors(profiles: DataFrame, facets: Sequence[str], unit_length: bool = False) -> DataFrame:
    """``(user_id, features)``: each user's summed weight per (facet, interest) as a sparse vector.

    Elements without an interest or a mean are left out, and so are users
    without any element. With ``unit_length`` vectors are scaled to length 1
    and users whose weights are all 0 are left out too.
    """
    held = profiles.select("user_id", F.inline(keep_facets(interest_triples(), facets))).where("interest is not null and mean is not null")
    weights = materialize(held.groupBy("user_id", "facet", "interest").agg(F.sum("mean").alias("w")))
    places = with_global_rank(weights.select("facet", "interest").distinct(), F.asc("facet"), F.asc("interest"), name="place")
    size = places.count()
    entries = F.array_sort(F.collect_list(F.struct(F.col("place").cast("int").alias("place"), "w")))
    users = weights.join(places, ["facet", "interest"]).groupBy("user_id").agg(entries.alias("e"), F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    values = F.col("e.w")
    if unit_length:
        users = users.where("length > 0")
        values = F.transform(values, lambda w: w / F.col("length"))
    sparse = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"), F.col("e.place").alias("indices"), values.alias("values"))
    # A stored vector is a struct of these fields, so the table can be read back as vectors.
    path = run_folder(profiles.sparkSession, "interest_vectors")
    users.select("user_id", sparse.alias("features")).write.parquet(path)
    return profiles.sparkSession.read.schema(StructType([StructField("user_id", StringType()), StructField("features", VectorUDT())])).parquet(path)


def cluster_users(vectors: DataFrame, k: int, starts: int = 4, iterations: int = 50) -> DataFrame:
    """``(user_id, cluster)``: the best of several k-means runs, each seeded in parallel.

    There are ``k`` clusters, or one per distinct vector if there are fewer of
    those. A cluster that ends up empty is filled with users split off from the
    largest cluster whose vectors differ, which never raises the cost.
    """
    if vectors.isEmpty():
        return vectors.select("user_id", F.lit(0).alias("cluster"))
    models = [KMeans(k=k, seed=seed, maxIter=iterations, tol=1e-5, initSteps=5).fit(vectors) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    point = F.array_join(vector_to_array("features"), " ")  # equal for equal vectors
    found = best.transform(vectors).select("user_id", F.col("prediction").alias("cluster"), F.sha2(point, 256).alias("point"))
    while True:
        found = materialize(found)
        sizes = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.min("point").alias("one"), F.max("point").alias("other"))
        rows = sizes.collect()  # one row per cluster
        mixed = [r for r in rows if r.one != r.other]
        if len(rows) >= k or not mixed:
            return found.select("user_id", "cluster")
        free = min(set(range(k)) - {r.cluster for r in rows})
        found = found.withColumn("cluster", F.when(F.col("point") == max(mixed, key=lambda r: r.n).other, free).otherwise(F.col("cluster")))


def known_genders(dims: DataFrame) -> DataFrame:
    """``(user_id, male)``: 1 or 0 for users whose rows say m or f in either case, but not both."""
    gender = F.lower("gender")
    said = dims.where(gender.isin("m", "f")).groupBy("user_id").agg(F.min((gender == "m").cast("int")).alias("low"), F.max((gender == "m").cast("int")).alias("male"))
    return said.where("low = male").select("user_id", F.col("male").cast("double").alias("male"))


def logistic_loss(examples: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The summed log loss of ``examples (indices, values, y)`` and its gradient; the last weight is the intercept."""
    last = len(weights) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope = 0.0, np.zeros(last + 1)
        for batch in batches:
            rows = pc.list_parent_indices(batch.column("indices")).to_numpy()
            places, values = (batch.column(c).flatten().to_numpy() for c in ("indices", "values"))
            y = batch.column("y").to_numpy()
            margin = y * (weights[last] + np.bincount(rows, values * weights[places], len(batch)))
            loss += np.logaddexp(0, -margin).sum()
            pull = -y * np.exp(-np.logaddexp(0, margin))
            slope += np.bincount(places, values * pull[rows], last + 1)
            slope[last] += pull.sum()
        used = np.flatnonzero(slope)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(slope[used], loss))], ["place", "part"])

    sums = examples.mapInArrow(run, "place bigint, part double").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    found = np.zeros(last + 2)
    found[sums["place"].to_numpy()] = sums["part"].to_numpy()
    return found[-1], found[:-1]


def squared_sums(examples: DataFrame, size: int) -> np.ndarray:
    """The sum of squared values at each place; the last place is the intercept's, whose value is always 1."""
    held = examples.select(F.inline(F.arrays_zip("indices", "values"))).groupBy("indices").agg(F.sum(F.col("values") * F.col("values")).alias("sum")).toArrow()
    sums = np.zeros(size + 1)
    sums[held["indices"].to_numpy()] = held["sum"].to_numpy()
    sums[size] = examples.count()
    return sums


def fit_logistic(examples: DataFrame, size: int, tolerance: float = 1e-6, memory: int = 20) -> np.ndarray:
    """Weights (and a free intercept) with the least log loss plus half the squared weights, by L-BFGS.

    Each step is one pass over the examples. Steps are scaled by how sharply the
    objective bends along each weight at the start: a common interest bends it
    more the more users there are, a rare one hardly does, and without the scale
    the number of passes would grow with the users. The penalty bends the objective by
    at least 1 along every weight, so the weights are as near to the solution as
    the gradient is to 0.
    """
    penalty = np.append(np.ones(size), 0.0)
    bend = squared_sums(examples, size) / 4 + penalty

    def objective(w: np.ndarray) -> tuple[float, np.ndarray]:
        loss, slope = logistic_loss(examples, w)
        return loss + 0.5 * (penalty * w * w).sum(), slope + penalty * w

    w = np.zeros(size + 1)
    value, slope = objective(w)
    past: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=memory)
    while np.linalg.norm(slope) > tolerance:
        step, shares = -slope, []
        for s, g in reversed(past):
            shares.append((s @ step) / (s @ g))
            step = step - shares[-1] * g
        step = step / bend * ((past[-1][0] @ past[-1][1]) / (past[-1][1] @ (past[-1][1] / bend)) if past else 1.0)
        for (s, g), share in zip(past, reversed(shares)):
            step = step + (share - (g @ step) / (s @ g)) * s
        length = 1.0
        while True:
            new_value, new_slope = objective(w + length * step)
            # Close to the solution rounding hides progress in the value, but not in the gradient.
            if new_value <= value + 1e-4 * length * (slope @ step) or np.linalg.norm(new_slope) < 0.9 * np.linalg.norm(slope) and new_value <= value * (1 + 1e-12):
                break
            length /= 2
            if length < 1e-10:
                return w
        past.append((length * step, new_slope - slope))
        w, value, slope = w + length * step, new_value, new_slope
    return w


def infer_gender(vectors: DataFrame, known: DataFrame) -> DataFrame:
    """``(user_id, p_male)`` for the users in ``vectors`` who aren't in ``known``.

    A logistic regression over the known users. If they all share one gender,
    so do the others; if there are none, there are no rows.
    """
    plain = F.unwrap_udt("features")
    examples = materialize(vectors.join(known, "user_id").select(plain["indices"].alias("indices"), plain["values"].alias("values"), (2 * F.col("male") - 1).alias("y"), plain["size"].alias("size")))
    others = vectors.join(known, "user_id", "left_anti")
    n, low, high, size = examples.agg(F.count(F.lit(1)), F.min("y"), F.max("y"), F.max("size")).first()
    if n == 0 or low == high:
        return others.select("user_id", F.lit((high or 0.0) > 0).cast("double").alias("p_male")).where(F.lit(n > 0))
    weights = fit_logistic(examples.drop("size"), size)

    @F.arrow_udf("double")
    def chance(indices: pa.Array, values: pa.Array) -> pa.Array:
        rows = pc.list_parent_indices(indices).to_numpy()
        margin = weights[-1] + np.bincount(rows, values.flatten().to_numpy() * weights[indices.flatten().to_numpy()], len(indices))
        return pa.array(np.exp(-np.logaddexp(0, -margin)))

    return others.select("user_id", chance(plain["indices"], plain["values"]).alias("p_male"))


# --------------------------------------------------------------------------
# jobs


def user_interest_clusters(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, k: int = 20, out: str | None = None) -> DataFrame:
    """Segments of users with similar category interests, stored as a ``segment_members`` table under ``out``."""
    profiles = T.scan_snapshot(spark, tables, T.USER_PROFILES, day, "full")
    clusters = cluster_users(interest_vectors(profiles, CLUSTER_FACETS, unit_length=True), k)
    path = T.table_path(out or run_folder(spark, "user_interest_clusters"), T.SEGMENT_MEMBERS)
    clusters.select(F.concat(F.lit("interest_cluster_"), F.col("cluster") + 1).alias("segment"), F.col("user_id").alias("userid")).write.mode("overwrite").parquet(path)
    return spark.read.schema("segment string, userid string").parquet(path)


def user_gender_inference(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """The probability that a user whose dimension rows name no gender, or both, is male."""
    vectors = interest_vectors(T.scan_snapshot(spark, tables, T.USER_PROFILES, day, "full"), GENDER_FACETS)
    return infer_gender(vectors, known_genders(T.scan_snapshot(spark, tables, T.USER_DIMS, day)))
