"""Model training and scoring jobs over the payments tables.

Fitted models are saved below the session's checkpoint folder with MLlib's
writers, keyed by the input table (path, row count and latest ingest time),
so scoring jobs load the model the training job saved instead of refitting.
"""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.models import boosting, explain, network
from ledgerlens.models.boosting import TreeParams, Trees
from ledgerlens.models import trees as TR
from ledgerlens.operators import graph as G
from ledgerlens.operators import metrics as M
from ledgerlens.operators import splits as S
from ledgerlens.plans.graph import Snapshots
from ledgerlens.plans.training_data import encoded_inputs
from ledgerlens.schema import DATE, LABEL, TXN_ID
from ledgerlens.session import checkpoint_root, work_path
from ledgerlens.sources.payments import load_current_payments, raw_payments
from ledgerlens.sources.store import filesystem

TREE_GRID = [(d, lr, ss) for d in (3, 5, 10) for lr in (0.1, 0.05, 0.01) for ss in (0.3, 0.5, 1.0)]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return fs.exists(p)


def input_key(spark: SparkSession, tables_dir: str) -> str:
    """Identifies the payments table by its path, row count and content."""
    n, content = raw_payments(spark, tables_dir).agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{tables_dir}|{n}|{content}".encode()).hexdigest()[:16]


def tree_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen tree features of every current payment, with the split; stored once per input for all model jobs."""
    path = work_path(spark, f"models/features-{input_key(spark, tables_dir)}", unique=False)
    if not _exists(spark, f"{path}/_SUCCESS"):
        payments = load_current_payments(spark, tables_dir)
        # taken from the features, the last date would cost computing them twice
        last_date = payments.agg(F.max(DATE)).first()[0]
        S.add_date_split(TR.tree_feature_table(payments), last_date=last_date).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tree_model_path(spark: SparkSession, tables_dir: str, params: TreeParams = TreeParams()) -> str:
    settings = hashlib.sha1(repr(params).encode()).hexdigest()[:8]
    return work_path(spark, f"models/trees-{input_key(spark, tables_dir)}-{settings}", unique=False)


def fit_trees(rows: DataFrame, params: TreeParams = TreeParams(), **validation) -> Trees:
    """Fit the boosted trees on stored feature rows; each stage's trees go to the shared folder."""
    spark = rows.sparkSession

    def keep_stage(stage: DataFrame) -> DataFrame:
        path = work_path(spark, "models/tree-stage")
        stage.write.parquet(path)
        return spark.read.schema(boosting.NODE_SCHEMA).parquet(path)

    return boosting.fit(rows, TR.TREE_FEATURES, LABEL, TXN_ID, params, keep_stage, **validation)


def saved_tree_model(spark: SparkSession, tables_dir: str, params: TreeParams = TreeParams()) -> Trees:
    """The boosted trees fitted on train plus validation rows; fitted and saved on first use."""
    path = tree_model_path(spark, tables_dir, params)
    if not _exists(spark, f"{path}/_SUCCESS"):
        table = tree_training_table(spark, tables_dir)
        boosting.save(spark, fit_trees(table.where(F.col("split") != "test"), params), path)
    return boosting.load(spark, path)


def score_features(model: Trees, rows: DataFrame) -> DataFrame:
    """(txn_id, score) for rows with the fifteen features."""
    return boosting.score(model, rows, TR.TREE_FEATURES, TXN_ID)


def score_payments(model: Trees, payments: DataFrame) -> DataFrame:
    """(txn_id, score) for current payments, features computed over the given payments."""
    return score_features(model, TR.tree_feature_table(payments))


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the boosted trees on train and validation rows, save them, score and store the test rows."""
    model = saved_tree_model(spark, tables_dir)
    table = tree_training_table(spark, tables_dir)
    out = work_path(spark, "test_scores")
    score_features(model, table.where(F.col("split") == "test")).write.parquet(out)
    return spark.read.parquet(out)


def score_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every current payment with the saved boosted trees."""
    model = saved_tree_model(spark, tables_dir)
    return score_features(model, tree_training_table(spark, tables_dir))


def tune_boosted_trees(spark: SparkSession, tables_dir: str, grid=TREE_GRID, patience: int = 50,
                       max_rounds: int = 500, parallelism: int | None = None) -> DataFrame:
    """Grid search on train rows with early stopping on validation log loss; rank by validation F1.

    All settings read one stored feature table. Each fit watches the validation
    loss and ends after ``patience`` trees without a lower one; the trees up to
    the lowest are kept. Each core fits a setting at a time, unless ``parallelism`` gives
    another number; deep trees with a low learning rate take longest and go first.
    """
    table = tree_training_table(spark, tables_dir).where(F.col("split") != "test").withColumn("held_out", F.col("split") == "validation")
    val = table.where("held_out")

    def run(setting):
        depth, lr, ss = setting
        start = time.perf_counter()
        model = fit_trees(table, TreeParams(max_depth=depth, learning_rate=lr, subsample=ss, rounds=max_rounds),
                          held_out="held_out", patience=patience)
        seconds = time.perf_counter() - start
        scored = score_features(model, val).join(val.select(TXN_ID, F.col(LABEL).alias("label")), TXN_ID)
        m = M.threshold_metrics(M.confusion_counts(scored, [], 0.5, inclusive=False), []).first()
        return (depth, lr, ss, len(model), m.precision, m.recall, m.f1, seconds)

    with ThreadPoolExecutor(parallelism or spark.sparkContext.defaultParallelism) as pool:
        rows = list(pool.map(run, sorted(grid, key=lambda setting: (-setting[0], setting[1]))))
    ranked = sorted(rows, key=lambda r: (-r[6], r[0], -r[1], r[2]))
    out = [(*r, i + 1) for i, r in enumerate(ranked)]
    return spark.createDataFrame(out, "max_depth int, learning_rate double, subsample double, best_round int, "
                                      "precision double, recall double, f1 double, seconds double, rank int")


def train_tabular_network(spark: SparkSession, tables_dir: str, seed: int = 42, rounds: int = 10) -> DataFrame:
    """Neural classifier on encoded inputs, trained on a class-rebalanced resample of train rows.

    Categorical codes, the accounts' fitted hash buckets among them, look up
    their weights in a table; numeric inputs are standardized with train
    statistics. The F2 threshold is chosen on validation over 0.10 to 0.85.
    Encoder and weights are saved next to the scores.
    """
    table, encoder = encoded_inputs(spark, tables_dir)
    inputs = encoder.transform(table).select(TXN_ID, "split", F.col(LABEL).alias("label"), network.input_codes("cat").alias("codes"),
                                             F.col("num").alias("numbers")).checkpoint()
    train = inputs.where(F.col("split") == "train")
    draws = S.weighted_resample(train.select(TXN_ID, F.col("label").alias(LABEL)), seed).select("draw", TXN_ID)
    numbers = len(encoder.numeric)
    out = work_path(spark, "tabular_network")
    network.fit(draws.join(train, TXN_ID), "draw", numbers, seed, rounds).write.mode("overwrite").parquet(f"{out}/weights")
    held = inputs.where(F.col("split").isin("validation", "test"))
    scored = network.score(spark.read.parquet(f"{out}/weights"), held, TXN_ID, numbers, seed)
    scored = held.select(TXN_ID, "split", "label").join(scored, TXN_ID).checkpoint()
    best = M.best_threshold(scored.where(F.col("split") == "validation").withColumn("_all", F.lit(1)), ["_all"],
                            M.default_grid(0.10, 0.85, 0.05)).first()
    spark.createDataFrame([(encoder.to_json(), float(best.threshold))], "encoder string, threshold double") \
        .coalesce(1).write.mode("overwrite").json(f"{out}/encoder")
    result = scored.select(TXN_ID, "split", "score", F.lit(float(best.threshold)).alias("threshold"))
    result.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def edge_classifier_inputs(spark: SparkSession, tables_dir: str, decay: float = 0.5, hops: int = 3) -> DataFrame:
    """Per payment: its triplet vector, both endpoints' memory and neighbourhood vectors, split and label.

    Memory restarts from zero at the first window of each split, so no
    window of another split feeds a payment's inputs; every input of a
    payment comes from its own window or earlier ones.
    """
    snaps = Snapshots(spark, tables_dir)
    n = len(snaps.starts)
    windows = spark.createDataFrame([(s, i) for i, s in enumerate(snaps.starts)], "window_start date, window_index int")
    windows = windows.withColumn("split", S.snapshot_split("window_index", n))
    nodes = snaps.nodes()
    features = snaps.features()
    edges = snaps.edges(nodes)
    triplets = G.edge_triplets(features, G.edge_features(snaps.assigned))
    dense = G.dense_nodes(features, nodes, snaps.starts).join(windows.select("window_start", "split"), "window_start")
    split_of = {s: sp for s, sp in ((r.window_start, r.split) for r in windows.collect())}
    memory = None
    for split in ("train", "validation", "test"):
        starts = [s for s in snaps.starts if split_of[s] == split]
        if not starts:
            continue
        part = G.account_memory(dense.where(F.col("split") == split), starts, decay)
        memory = part if memory is None else memory.unionByName(part)
    nm = G.neighbor_mean(features, nodes, edges, snaps.starts, hops)
    nm_wide = nm.groupBy("window_start", "node_id").pivot("hop", list(range(1, hops + 1))).agg(F.first("vector"))
    hop_cols = [str(h) for h in range(1, hops + 1)]
    side = lambda prefix: (memory.select("window_start", F.col("node_id").alias(prefix), F.col("state").alias(f"{prefix}_mem"))
                           .join(nm_wide.select("window_start", F.col("node_id").alias(prefix),
                                                F.concat(*[F.col(f"`{h}`") for h in hop_cols]).alias(f"{prefix}_nm")),
                                 ["window_start", prefix]))
    joined = (edges.select(TXN_ID, "window_start", "src", "dst")
              .join(triplets.select(TXN_ID, "vector", "label"), TXN_ID)
              .join(side("src"), ["window_start", "src"], "left")
              .join(side("dst"), ["window_start", "dst"], "left")
              .join(windows.select("window_start", "split"), "window_start"))
    zeros = lambda k: F.array_repeat(F.lit(0.0), k)
    width = len(G.NODE_FEATURES)
    full = F.concat("vector", F.coalesce("src_mem", zeros(width)), F.coalesce("dst_mem", zeros(width)),
                    F.coalesce("src_nm", zeros(width * hops)), F.coalesce("dst_nm", zeros(width * hops)))
    return joined.select(TXN_ID, "window_start", "split", "label", array_to_vector(full).alias("features"))


def train_edge_classifier(spark: SparkSession, tables_dir: str, max_iter: int = 100) -> DataFrame:
    """Class-weighted logistic regression on edge inputs of train windows; scores later windows.

    Saves the scaler and model and a per-iteration objective history.
    """
    checkpoint_root(spark)
    inputs = edge_classifier_inputs(spark, tables_dir).checkpoint()
    train = inputs.where(F.col("split") == "train")
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    total = sum(counts.values())
    weight = F.lit(0.0)
    for y, c in counts.items():
        weight = F.when(F.col("label") == y, F.lit(total / (len(counts) * c))).otherwise(weight)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(train)
    lr = LogisticRegression(featuresCol="scaled", labelCol="label", weightCol="w", maxIter=max_iter,
                            regParam=0.01, standardization=False)
    model = lr.fit(scaler.transform(train.withColumn("label", F.col("label").cast("double"))).withColumn("w", weight))
    held = inputs.where(F.col("split").isin("validation", "test"))
    scored = model.transform(scaler.transform(held)).select(
        TXN_ID, "split", vector_to_array("probability")[1].alias("score"))
    out = work_path(spark, "edge_classifier")
    model.write().overwrite().save(f"{out}/model")
    scaler.write().overwrite().save(f"{out}/scaler")
    history = list(enumerate(model.summary.objectiveHistory, start=1))
    spark.createDataFrame(history, "epoch int, loss double").coalesce(1).write.mode("overwrite").json(f"{out}/history")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


#: Test payments explained for the reports on features; reason codes cover every scored payment.
EXPLAIN_SAMPLE = 100_000


def explained(spark: SparkSession, tables_dir: str, n: int | None = EXPLAIN_SAMPLE, seed: int = 42,
              against_sample: bool = False) -> DataFrame:
    """Explanations of the saved model for ``n`` test payments, or without ``n`` for every current payment.

    ``against_sample`` compares each payment with a sample of the training payments
    instead of following the trees' own paths. Stored once per input, model and choice.
    """
    manner = "sample" if against_sample else "paths"
    out = f"{tree_model_path(spark, tables_dir)}-explained-{n or 'every-payment'}-{seed}-{manner}"
    if not _exists(spark, f"{out}/_SUCCESS"):
        model = saved_tree_model(spark, tables_dir)
        table = tree_training_table(spark, tables_dir)
        payments = table
        if n is not None:
            payments = payments.where(F.col("split") == "test")
            payments = payments if payments.count() <= n else S.sample_rows(payments, n, seed)
        background = table.where(F.col("split") != "test") if against_sample else None
        # a sample comes in one partition, but explaining it is work for every core
        payments = payments.repartition(spark.sparkContext.defaultParallelism, TXN_ID)
        explain.explain_payments(model, payments, background).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tree_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapley contributions of each tree feature to the saved model's log-odds, for a sample of test payments."""
    return explained(spark, tables_dir)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree features ranked by mean absolute contribution over the explained payments."""
    return explain.importance(explained(spark, tables_dir))


def feature_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per explained payment: value and contribution of six chosen features, with the amount."""
    return explain.dependence(explained(spark, tables_dir))


def reason_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored payment, its features ordered by contribution towards an alert."""
    return explain.reasons(explained(spark, tables_dir, None))


def explanations_against_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`tree_explanations`, but telling what sets a payment apart from a sample of training payments."""
    return explained(spark, tables_dir, against_sample=True)
