"""Deterministic k-means, independent of row order and partitioning."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattmark.functions.numbers import exact_sum
from wattmark.scratch import staged

Centres = list[list[float]]

SEED_ROUNDS, DRAWS_PER_CLUSTER, STARTS = 4, 4, 8
MAX_ITERATIONS = 1000
# K-means has converged when at most this fraction of rows would change cluster.
CONVERGENCE_TOLERANCE = 0.001


def kmeans(df: DataFrame, key_col: str, vector_col: str, k: int) -> DataFrame:
    """Assign rows to `k` clusters, or one per distinct vector if there are fewer than `k`.

    Adds `cluster_number`, zero-based and ordered by each cluster's minimum `key_col`, and
    `centre_distance`, the Euclidean distance to the mean vector of the row's cluster. Each
    iteration runs one aggregation over all rows and collects only `k` summaries to the driver.
    """
    df = staged(df)
    seeds = _init_centres(df, vector_col, k)
    if not seeds:
        return _with_cluster_columns(df, F.lit(0), F.lit(0.0))

    centres, clusters = _assign_clusters(df, key_col, vector_col, seeds, seeds)
    for _ in range(MAX_ITERATIONS):
        means = [cluster.mean for cluster in clusters]
        next_centres, next_clusters = _assign_clusters(
            df, key_col, vector_col, means, centres
        )
        num_reassigned = sum(cluster.moved for cluster in next_clusters)
        if num_reassigned <= CONVERGENCE_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            break
        centres, clusters = next_centres, next_clusters
    else:
        raise ArithmeticError(
            f"The clusters had not settled after {MAX_ITERATIONS} iterations"
        )

    min_keys = [cluster.lowest_key for cluster in clusters]
    labels = F.lit([sorted(min_keys).index(min_key) for min_key in min_keys])
    sq_distances = _squared_distances(
        vector_col, [cluster.mean for cluster in clusters]
    )
    nearest = _nearest_centre_index(vector_col, centres)
    return _with_cluster_columns(
        df, F.get(labels, nearest), F.sqrt(F.get(sq_distances, nearest))
    )


def _init_centres(df: DataFrame, vector_col: str, k: int) -> Centres:
    """Try several sets of `k` initial centres and return the lowest-cost set over all rows."""
    candidates = _sample_candidates(df, vector_col, DRAWS_PER_CLUSTER * k)
    if len(candidates) <= k:
        return candidates
    row_counts = dict(
        df.groupBy(_nearest_centre_index(vector_col, candidates)).count().collect()
    )
    weights = np.array([row_counts.get(index, 0) for index in range(len(candidates))])
    start_indices = range(0, len(candidates), max(1, len(candidates) // STARTS))
    trials = [
        _select_best_candidates(np.array(candidates), weights, k, i)
        for i in start_indices
    ]
    costs = F.posexplode(
        F.array(*(_min_squared_distance(vector_col, trial) for trial in trials))
    )
    totals_df = (
        df.select(costs.alias("start", "cost")).groupBy("start").agg(exact_sum("cost"))
    )
    return trials[min((cost, trial) for trial, cost in totals_df.collect())[1]]


def _sample_candidates(
    df: DataFrame, vector_col: str, samples_per_round: int
) -> Centres:
    """Sample candidate centres in rounds, favouring vectors far from those already sampled.

    Sampling is weighted by squared distance, so even a small cluster is found once it accounts for
    enough of the remaining cost. Hashes replace random numbers to keep the result deterministic.
    """
    vectors_df = df.groupBy(vector_col).agg(F.count("*").alias("_rows"))
    exp_variate = -F.log(
        (F.pmod(F.xxhash64(vector_col), F.lit(2**52)) + 1) / (2**52 + 1)
    )
    sampled: Centres = []
    for _ in range(SEED_ROUNDS):
        weight = F.col("_rows") * (
            _min_squared_distance(vector_col, sampled) if sampled else 1
        )
        ranked_df = vectors_df.filter(weight > 0).orderBy(
            exp_variate / weight, vector_col
        )
        sampled += [row[vector_col] for row in ranked_df.take(samples_per_round)]
    return sampled


def _select_best_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, start_index: int
) -> Centres:
    """Select `k` centres by local search, replacing each in turn with the lowest-cost candidate."""
    distances = ((candidates[:, None] - candidates) ** 2).sum(axis=2)
    selected = [start_index]
    for _ in range(4 * k):
        selected = selected[1:] if len(selected) == k else selected
        min_distances = distances[selected].min(axis=0, initial=np.inf)
        selected.append(int((np.minimum(distances, min_distances) @ weights).argmin()))
    return candidates[selected].tolist()


def _assign_clusters(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    centres: Centres,
    prev_centres: Centres,
) -> tuple[Centres, list[Row]]:
    """Assign each row to its nearest centre and return the centres and per-cluster summaries.

    An empty cluster is reseeded with the vector farthest from its nearest centre.
    """
    # Sum as decimals so that the result is independent of row order.
    sums = [
        F.sum(F.col(vector_col)[i].cast("decimal(28, 18)"))
        for i in range(len(centres[0]))
    ]
    summaries_df = (
        df.withColumn("cluster", _nearest_centre_index(vector_col, centres))
        .groupBy("cluster")
        .agg(
            F.array(*(total.cast("double") / F.count("*") for total in sums)).alias(
                "mean"
            ),
            F.count("*").alias("size"),
            F.count_if(
                F.col("cluster") != _nearest_centre_index(vector_col, prev_centres)
            ).alias("moved"),
            F.min(key_col).alias("lowest_key"),
        )
    )
    clusters = sorted(summaries_df.collect())
    empty_ids = set(range(len(centres))) - {summary.cluster for summary in clusters}
    if not empty_ids:
        return centres, clusters
    reseeded = list(centres)
    reseeded[min(empty_ids)] = df.orderBy(
        _min_squared_distance(vector_col, centres).desc(), vector_col
    ).first()[vector_col]
    return _assign_clusters(df, key_col, vector_col, reseeded, prev_centres)


def _nearest_centre_index(vector_col: str, centres: Centres) -> Column:
    distances = _squared_distances(vector_col, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _min_squared_distance(vector_col: str, centres: Centres) -> Column:
    return F.array_min(_squared_distances(vector_col, centres))


def _squared_distances(vector_col: str, centres: Centres) -> Column:
    def distance_to(centre: Column) -> Column:
        squares = F.zip_with(vector_col, centre, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0.0), lambda acc, square: acc + square)

    return F.transform(
        F.from_json(F.lit(json.dumps(centres)), "array<array<double>>"), distance_to
    )


def _with_cluster_columns(df: DataFrame, label: Column, distance: Column) -> DataFrame:
    return df.withColumns(
        {"cluster_number": label.cast("long"), "centre_distance": distance}
    )
