"""Per-client behaviour: profiles, decayed request rates, clusters and
anomaly scores.

Everything starts from grouped aggregates per client (and per client and
window or minute), so a client that sends a third of all requests is
collapsed by partial aggregation before any shuffle.  The models train on
one feature row per client with Spark ML.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from httplog.functions import timebuckets as TB
from httplog.operators.detect import THRESHOLD, window_counts
from httplog.session import run_folder


def client_profiles(logs: DataFrame) -> DataFrame:
    """Per client: requests, errors, bytes, distinct endpoints, first and
    last request time."""
    return _profiles(logs).drop("missing_endpoints")


def _profiles(logs: DataFrame) -> DataFrame:
    """Client profiles with the distinct endpoints that were not found.  Aggregated per (client, endpoint) first, so the
    distinct count needs no expansion of the request rows."""
    per_endpoint = logs.groupBy("ip_address", "endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_code") >= 400).alias("e"),
        F.sum("response_size_bytes").alias("b"),
        F.max(F.col("status_code") == 404).alias("missing"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
    )
    return per_endpoint.groupBy("ip_address").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("e").cast("bigint").alias("errors"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count("endpoint").cast("bigint").alias("endpoints"),
        F.count_if("missing").cast("bigint").alias("missing_endpoints"),
        F.min("t0").alias("first_seen"),
        F.max("t1").alias("last_seen"),
    )


def decayed_request_rate(logs: DataFrame, decay: float = 0.5) -> DataFrame:
    """Per client and active minute: ``r_i = c_i + decay^g_i * r_(i-1)``,
    ``r_1 = c_1``, where ``c`` is the minute's request count and ``g`` the
    minutes since the client's previous active minute.

    The recurrence unrolls to ``r_i = sum_j c_j * decay^(t_i - t_j)``.  Time is
    cut into blocks of ``L`` minutes with ``decay^L`` about ``e^-600``; inside a
    block the sum is a running window sum of ``c_j * decay^-(t_j - block
    start)``, and the previous block enters through its block total.  Older
    blocks contribute less than ``e^-600`` of their counts and vanish in
    double precision.  Windows partition by (client, block), so no task ever
    holds more than ``L`` minutes of one client, however hot the client is.
    """
    if not 0 < decay <= 1:
        raise ValueError("decay must be in (0, 1]")
    per_minute = (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy("ip_address", TB.bucket_index(F.col("timestamp"), 60).alias("m"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    if decay == 1:
        w = Window.partitionBy("ip_address").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
        rate = F.sum("requests").over(w).cast("double")
        return per_minute.select(
            "ip_address",
            TB.index_to_start(F.col("m"), 60).alias("minute_start"),
            F.col("requests").cast("bigint").alias("requests"),
            rate.alias("decayed_rate"),
        )
    ln_d = math.log(decay)
    block = max(1, int(600.0 / -ln_d))
    d = F.lit(decay)
    staged = per_minute.withColumn("blk", F.floor(F.col("m") / block)).withColumn(
        "u", F.col("m") - F.col("blk") * block
    ).withColumn("term", F.col("requests") * F.pow(d, -F.col("u")))
    w = Window.partitionBy("ip_address", "blk").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    running = staged.withColumn("s", F.sum("term").over(w))
    block_totals = staged.groupBy("ip_address", "blk").agg(F.sum("term").alias("prev_total")).select(
        "ip_address", (F.col("blk") + 1).alias("blk"), "prev_total"
    )
    joined = running.join(block_totals, ["ip_address", "blk"], "left")
    carry = F.coalesce(F.col("prev_total"), F.lit(0.0)) * F.lit(decay ** block)
    rate = F.pow(d, F.col("u")) * (F.col("s") + carry)
    return joined.select(
        "ip_address",
        TB.index_to_start(F.col("m"), 60).alias("minute_start"),
        F.col("requests").cast("bigint").alias("requests"),
        rate.cast("double").alias("decayed_rate"),
    )


FEATURES = ["log_requests", "peak_10s", "burstiness", "error_ratio", "log_endpoints", "log_bytes_per_request"]
# Probing clients ask for many endpoints that don't exist; behaviour clusters set them apart by that.
BEHAVIOUR_FEATURES = [*FEATURES, "missing_endpoints"]


def client_features(logs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One feature row per client: volume, burstiness, error mix and
    endpoint spread (logs tame the heavy tails)."""
    prof = _profiles(logs)
    windows = window_counts(logs).groupBy("ip_address").agg(
        F.max("requests").alias("peak_10s"),
        F.avg("requests").alias("mean_10s"),
        F.count_if(F.col("requests") > threshold).alias("flood_windows"),
    )
    return prof.join(windows, "ip_address", "left").select(
        "ip_address",
        "requests",
        "errors",
        "endpoints",
        F.coalesce("flood_windows", F.lit(0)).cast("bigint").alias("flood_windows"),
        F.log1p("requests").alias("log_requests"),
        F.coalesce(F.col("peak_10s"), F.lit(0)).cast("double").alias("peak_10s"),
        F.coalesce(F.col("peak_10s") / F.col("mean_10s"), F.lit(0.0)).alias("burstiness"),
        (F.col("errors") / F.col("requests")).alias("error_ratio"),
        F.log1p("endpoints").alias("log_endpoints"),
        "missing_endpoints",
        F.log1p(F.col("bytes") / F.col("requests")).alias("log_bytes_per_request"),
    ).withColumn("log_peak_10s", F.log1p("peak_10s")).withColumn("log_burstiness", F.log1p("burstiness"))


# Mean number of endpoints not found from which a cluster counts as scanning.
MISSING_ENDPOINTS = 5

CLUSTER_SCHEMA = (
    "ip_address string, requests bigint, errors bigint, endpoints bigint, flood_windows bigint, "
    "peak_10s double, burstiness double, error_ratio double, cluster int, behaviour string"
)
ANOMALY_SCHEMA = (
    "ip_address string, requests bigint, peak_10s bigint, cluster int, distance double, "
    "anomaly_score double, is_anomaly boolean"
)

# Feature rows per partition when fitting models: one row is one client.
ROWS_PER_PARTITION = 100_000


def _model_input(logs: DataFrame, threshold: int = THRESHOLD) -> tuple[DataFrame, int]:
    """Client features, written once and spread over about one partition per
    ``ROWS_PER_PARTITION`` clients: every k-means iteration is a job over
    them, so small inputs use few tasks and large ones stay parallel."""
    folder = run_folder(logs.sparkSession, "client_features")
    features = client_features(logs, threshold)
    features.write.parquet(folder)
    feats = logs.sparkSession.read.schema(features.schema).parquet(folder)
    n = feats.count()
    parts = max(1, min(feats.rdd.getNumPartitions(), -(-n // ROWS_PER_PARTITION)))
    return feats.coalesce(parts), n


def _fit_kmeans(features: DataFrame, k: int, seed: int, restarts: int = 3, inputs: list[str] = FEATURES):
    """Standardise the features and fit k-means (k-means|| seeding) from
    ``restarts`` seeds, keeping the fit with the lowest within-cluster cost:
    a single seeding can merge a few extreme clients into a large cluster."""
    assembler = VectorAssembler(inputCols=inputs, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    prepared = Pipeline(stages=[assembler, scaler]).fit(features)
    scaled = prepared.transform(features).cache()

    def fit(s: int):
        km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=s, maxIter=20, initSteps=2, tol=1e-4)
        return km.fit(scaled)

    # The restarts are independent Spark jobs; submit them concurrently.
    seeds = list(range(seed, seed + max(1, restarts)))
    with ThreadPoolExecutor(max_workers=len(seeds)) as pool:
        fits = list(pool.map(fit, seeds))
    scaled.unpersist()
    best = min(fits, key=lambda m: (m.summary.trainingCost, seeds[fits.index(m)]))
    return PipelineModel(stages=[*prepared.stages, best])


def client_behavior_clusters(logs: DataFrame, k: int = 6, seed: int = 7, threshold: int = THRESHOLD) -> DataFrame:
    """K-means over standardised client features (k-means|| seeding, which
    favours far-out points, so a handful of flooding clients get a centre of
    their own).  Clusters are named from their centres: ``flood_like`` for
    clusters whose mean peak 10-second count is above half the flood
    threshold; ``scanner_like`` for clusters whose clients asked for five or more
    distinct endpoints that were not found, on average; the rest ``regular``."""
    feats, n_clients = _model_input(logs, threshold)
    if n_clients == 0:
        return logs.sparkSession.createDataFrame([], CLUSTER_SCHEMA)
    k = max(1, min(k, n_clients))
    model = _fit_kmeans(feats, k, seed, inputs=BEHAVIOUR_FEATURES)
    scored = model.transform(feats)
    centres = scored.groupBy("cluster").agg(
        F.avg("peak_10s").alias("c_peak"),
        F.avg("missing_endpoints").alias("c_missing"),
    )
    behaviour = F.when(F.col("c_peak") > threshold / 2, "flood_like").when(F.col("c_missing") >= MISSING_ENDPOINTS, "scanner_like")
    named = centres.select("cluster", behaviour.otherwise("regular").alias("behaviour"))
    return scored.join(F.broadcast(named), "cluster").select(
        "ip_address", "requests", "errors", "endpoints", "flood_windows",
        F.round("peak_10s", 6).alias("peak_10s"), F.round("burstiness", 6).alias("burstiness"),
        F.round("error_ratio", 6).alias("error_ratio"), F.col("cluster").cast("int").alias("cluster"), "behaviour",
    )


# Squared standard deviations that a cluster adds for each time it is e times smaller than all clients.
RARITY = 4.0


def client_anomaly_scores(logs: DataFrame, k: int = 6, seed: int = 7, cutoff: float = 3.0) -> DataFrame:
    """Unsupervised anomaly score per client, by how rare its kind of traffic is.

    K-means groups standardised client features.  A client's distance is that
    to the best cluster centre, to whose square the rarity of the cluster is
    added: far from every centre or in a tiny group, a client is unusual
    either way, and no cluster size makes the score jump.  The score is a
    robust z-score of this distance over all clients (median and median
    absolute deviation); ``is_anomaly`` marks those above ``cutoff``.  A learned
    alternative to the fixed flood rule: it adapts to the traffic it is fitted
    on and also flags unusual error mixes or endpoint spreads.
    """
    feats, n_clients = _model_input(logs)
    if n_clients == 0:
        return logs.sparkSession.createDataFrame([], ANOMALY_SCHEMA)
    model = _fit_kmeans(feats, max(1, min(k, n_clients)), seed)
    centres = [[float(x) for x in c] for c in model.stages[-1].clusterCenters()]
    scored = model.transform(feats).withColumn("vec", vector_to_array("features"))
    sizes = {r["cluster"]: r["n"] for r in scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}

    def distance(i: int) -> Column:
        square = sum(((F.col("vec")[j] - F.lit(c)) ** 2 for j, c in enumerate(centres[i])), F.lit(0.0))
        return F.sqrt(square + F.lit(RARITY * math.log(n_clients / sizes[i])))

    with_d = scored.withColumn("distance", F.array_min(F.array(*(distance(i) for i in sorted(sizes)))))
    middle = with_d.agg(F.percentile_approx("distance", 0.5, 10000).alias("med"))
    off = F.abs(F.col("distance") - F.col("med"))
    # One row each: broadcast is safe.
    spread = with_d.join(F.broadcast(middle)).groupBy("med").agg(F.percentile_approx(off, 0.5, 10000).alias("mad"), F.avg(off).alias("mean_ad"))
    scale = F.when(F.col("mad") > 0, 1.4826 * F.col("mad")).when(F.col("mean_ad") > 0, 1.2533 * F.col("mean_ad"))
    score = F.coalesce((F.col("distance") - F.col("med")) / scale, F.lit(0.0))
    return with_d.join(F.broadcast(spread)).select(
        "ip_address", "requests", F.col("peak_10s").cast("bigint").alias("peak_10s"), F.col("cluster").cast("int").alias("cluster"),
        F.round("distance", 6).alias("distance"), F.round(score, 6).alias("anomaly_score"), (score > cutoff).alias("is_anomaly"),
    )
