"""Model jobs: training-set preparation, model comparison, holdout
evaluation, revenue-risk reporting with the saved model, the standalone
boosted-tree model and the encoded feature matrix.

Jobs write their outputs (tables, fitted transformer, models, JSON records)
under an output folder and return the main result as a DataFrame.  The
prepared training set and the default saved model are written once per
session and folder and reused by the jobs that read them.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.functions.measures import risk_band
from churnwise.operators import metrics as M
from churnwise.operators import explain as X
from churnwise.operators import models as MD
from churnwise.operators import sampling as S
from churnwise.operators.boosting import Boosting, fit_trees
from churnwise.operators.cleaning import CLEAN_COLUMNS
from churnwise.operators.features import FeatureEncoder, FeatureEncoderModel
from churnwise.plans.cleaning import cleaned_accounts
from churnwise.session import job_output_dir
from churnwise.sources import tables as T
from churnwise.sources.files import write_json_record

MODEL_PATH_CONF = "spark.churnwise.modelPath"


@dataclass
class Prepared:
    """Encoded train and test rows (customer_id, split, label, features,
    weight), the fitted transformer and its feature names."""

    train: DataFrame
    test: DataFrame
    encoder: FeatureEncoderModel
    names: list[str]
    out_dir: str


def prepare_training_set(spark: SparkSession, cleaned: DataFrame, out_dir: str,
                         test_fraction: float = 0.2, seed: int = schema.DEFAULT_SEED) -> Prepared:
    """Stratified split, transformer fitted on training rows only, both splits
    encoded with it; writes train, test, transformer and feature names."""
    split = S.stratified_split(cleaned, "churn_flag", test_fraction, seed, order_cols=CLEAN_COLUMNS)
    split.write.mode("overwrite").parquet(f"{out_dir}/split")
    split = spark.read.parquet(f"{out_dir}/split").withColumn("label", F.col("churn_flag"))
    encoder = FeatureEncoder(outputCol="features").fit(split.filter(F.col("split") == "train"))
    encoded = encoder.transform(split).select("customer_id", "split", "label", "features")
    train = S.class_weights(encoded.filter(F.col("split") == "train"), "label")
    test = encoded.filter(F.col("split") == "test").withColumn("weight", F.lit(1.0))
    train.write.mode("overwrite").parquet(f"{out_dir}/train")
    test.write.mode("overwrite").parquet(f"{out_dir}/test")
    encoder.write().overwrite().save(f"{out_dir}/transformer")
    names = encoder.feature_names()
    write_json_record(spark, {"feature_names": names}, f"{out_dir}/feature_names")
    return Prepared(spark.read.parquet(f"{out_dir}/train"), spark.read.parquet(f"{out_dir}/test"),
                    encoder, names, out_dir)


_PREPARED: dict = {}
_MODELS: dict = {}


def _session_key(spark: SparkSession, base_dir: str) -> tuple:
    """The session, the folder and the state of its raw export, so that a changed table is prepared anew."""
    files = T.raw_accounts(spark, base_dir).agg(
        F.count(F.lit(1)), F.min("_metadata.file_path"), F.max("_metadata.file_path"), F.max("_metadata.file_modification_time"))
    return (spark.sparkContext.applicationId, base_dir, *files.first())


def prepared(spark: SparkSession, base_dir: str) -> Prepared:
    key = _session_key(spark, base_dir)
    if key not in _PREPARED:
        out = job_output_dir(spark, "training_set_preparation")
        _PREPARED[key] = prepare_training_set(spark, cleaned_accounts(spark, base_dir), out)
    return _PREPARED[key]


def saved_model(spark: SparkSession, base_dir: str):
    """The saved model: loaded from ``spark.churnwise.modelPath`` when set,
    else the one that the last comparison or tuning over these tables saved in
    this session.  Before either has run, the comparison's first family
    (gradient boosting) is fitted and saved."""
    path = spark.conf.get(MODEL_PATH_CONF, None)
    prep = prepared(spark, base_dir)
    if path:
        return FeatureEncoderModel.load(f"{path}/transformer"), MD.load_model(f"{path}/model"), prep
    key = _session_key(spark, base_dir)
    if key not in _MODELS:
        model = MD.fit_family(MD.comparison_families()[0], prep.train)
        MD.save_pipeline(prep.encoder, model, f"{prep.out_dir}/saved_model")
        _MODELS[key] = f"{prep.out_dir}/saved_model"
    return prep.encoder, MD.load_model(f"{_MODELS[key]}/model"), prep


def training_set_preparation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded train and test rows of the cleaned accounts (80/20, class shares kept)."""
    prep = prepared(spark, base_dir)
    return prep.train.unionByName(prep.test).select("customer_id", "split", "label", "features")


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transformer fitted on labelled accounts, applied to every account."""
    acc = T.accounts(spark, base_dir)
    label = F.when(F.col("churn") == "Yes", 1).when(F.col("churn") == "No", 0).cast("int")
    encoder = FeatureEncoder(outputCol="features").fit(acc.filter(F.col("churn").isNotNull()))
    return encoder.transform(acc).select("customer_id", "features", label.alias("label"))


def stratified_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five class-balanced folds of the encoded training rows."""
    train = prepared(spark, base_dir).train
    return S.stratified_folds(train, "label", k, order_cols=["customer_id", "features", "label"]) \
        .select("customer_id", "label", "fold")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced row weights of the encoded training rows."""
    return prepared(spark, base_dir).train.select("customer_id", "label", "weight")


def _pairs(scored: DataFrame) -> DataFrame:
    return scored.select(F.col("label").cast("int").alias("label"), F.col("score").cast("double"),
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("prediction"))


def holdout_scores(model, test: DataFrame) -> dict:
    pairs = _pairs(model.score(test)).cache()
    m = M.binary_metrics(pairs).first().asDict()
    m["roc_auc"] = M.roc_auc(pairs).first()[0]
    pairs.unpersist()
    return m


def training_partitions(n_rows: int, rows_per_partition: int = 200_000) -> int:
    """Partitions for a training frame: small splits fit in one task (the
    iterative learners then run one task per step), large ones spread out."""
    return max(1, math.ceil(n_rows / rows_per_partition))


def _fold_frame(train: DataFrame, k: int, seed: int) -> DataFrame:
    return S.stratified_folds(train.drop("weight"), "label", k, seed,
                              order_cols=["customer_id", "features", "label"])


def _fold_auc(family: MD.Family, folds: DataFrame, i: int) -> float:
    fit_rows = S.class_weights(folds.filter(F.col("fold") != i), "label")
    fitted = MD.fit_family(family, fit_rows)
    return M.roc_auc(_pairs(fitted.score(folds.filter(F.col("fold") == i)))).first()[0]


def winner_of(rows: list[tuple]) -> int:
    """Position of the best unrounded ROC AUC (the sixth value), the first on a tie."""
    return max(range(len(rows)), key=lambda i: (rows[i][5] if rows[i][5] is not None else -1, -i))


def run_model_comparison(spark: SparkSession, prep: Prepared, out_dir: str, families=None,
                         folds: int = 5, parallelism: int = 8) -> DataFrame:
    """Fit every family on the training rows, score the holdout, cross-validate
    on the training rows, write the leaderboard, the winner's name and the
    winning model with its transformer.

    All fits are independent.  Those of the tree families are the tasks of
    one Spark job; the others run beside it as a pool of concurrent jobs."""
    families = families or MD.comparison_families()
    parts = training_partitions(prep.train.count())
    train = prep.train.repartition(parts).cache()
    test = prep.test.cache()
    fold_frame = _fold_frame(train, folds, schema.DEFAULT_SEED).repartition(parts).cache()
    fold_frame.count()
    trees = [i for i, family in enumerate(families) if family.kind in MD.TREE_KINDS]
    tasks = [(i, k) for i in range(len(families)) if i not in trees for k in (None, *range(folds))]

    def run(task):
        i, k = task
        return MD.fit_family(families[i], train) if k is None else _fold_auc(families[i], fold_frame, k)

    def run_trees():
        fits = [(i, k) for i in trees for k in (None, *range(folds))]
        settings = [(MD.tree_settings(families[i]), k, families[i].weighted) for i, k in fits]
        found = fit_trees(fold_frame, settings, f"{out_dir}/shards") if fits else []
        return {(i, k): MD.TreeModel(families[i].name, fit.trees) if k is None else fit.auc
                for (i, k), fit in zip(fits, found)}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        first = pool.submit(run_trees)
        results = dict(zip(tasks, pool.map(run, tasks))) | first.result()
    models = [results[(fi, None)] for fi in range(len(families))]
    cv_values = [sum(results[(fi, k)] for k in range(folds)) / folds for fi in range(len(families))]
    rows = []
    for fam, model, cv in zip(families, models, cv_values):
        m = holdout_scores(model, test)
        rows.append((fam.name, m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"], cv))
    best = winner_of(rows)
    board = spark.createDataFrame(
        [(r[0], *[round(v, 4) if v is not None else None for v in r[1:]], i == best) for i, r in enumerate(rows)],
        "model string, accuracy double, precision double, recall double, f1 double, roc_auc double, "
        "cv_auc double, winner boolean")
    board.write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    write_json_record(spark, {"winner": rows[best][0]}, f"{out_dir}/winner")
    MD.save_pipeline(prep.encoder, models[best], f"{out_dir}/best_model")
    fold_frame.unpersist()
    return spark.read.parquet(f"{out_dir}/leaderboard").orderBy(F.col("roc_auc").desc(), F.col("model"))


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaderboard of the nine classifier families on the holdout split."""
    out = job_output_dir(spark, "model_comparison")
    board = run_model_comparison(spark, prepared(spark, base_dir), out)
    _MODELS[_session_key(spark, base_dir)] = f"{out}/best_model"
    return board


def run_holdout_evaluation(spark: SparkSession, model, test: DataFrame, out_dir: str) -> DataFrame:
    """Score the test rows; write the metric record, confusion matrix,
    per-class report and ROC, precision-recall and calibration tables."""
    pairs = _pairs(model.score(test))
    pairs.write.mode("overwrite").parquet(f"{out_dir}/scored_pairs")
    pairs = spark.read.parquet(f"{out_dir}/scored_pairs")
    record = {}
    for one_row in (M.binary_metrics(pairs), M.roc_auc(pairs), M.log_loss(pairs), M.agreement_metrics(pairs)):
        record.update(one_row.first().asDict())
    write_json_record(spark, record, f"{out_dir}/evaluation_metrics")
    M.confusion_matrix(pairs).write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    M.classification_report(pairs).write.mode("overwrite").parquet(f"{out_dir}/classification_report")
    M.roc_curve(pairs).write.mode("overwrite").parquet(f"{out_dir}/roc_curve")
    M.pr_curve(pairs).write.mode("overwrite").parquet(f"{out_dir}/pr_curve")
    M.calibration_curve(pairs).write.mode("overwrite").parquet(f"{out_dir}/calibration_curve")
    cols = ["accuracy", "precision", "recall", "f1", "roc_auc", "log_loss", "mcc", "kappa"]
    return spark.createDataFrame([tuple(float(record[c]) if record[c] is not None else None for c in cols)],
                                 ", ".join(f"{c} double" for c in cols))


def holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout metric record of the saved model."""
    _, model, prep = saved_model(spark, base_dir)
    return run_holdout_evaluation(spark, model, prep.test, job_output_dir(spark, "holdout_evaluation"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each encoded feature in the saved model, largest first."""
    encoder, model, _ = saved_model(spark, base_dir)
    pairs = model.importances(encoder.feature_names()) or []
    if pairs and model_kind_is_tree(model):
        total = sum(v for _, v in pairs) or 1.0
        pairs = [(n, v / total) for n, v in pairs]
    df = spark.createDataFrame(pairs, "feature string, importance double")
    return df.orderBy(F.col("importance").desc(), F.col("feature"))


def model_kind_is_tree(model) -> bool:
    return getattr(model, "kind", "") in (*MD.TREE_KINDS, "gbt", "forest", "tree")


def run_revenue_risk_reporting(spark: SparkSession, encoder: FeatureEncoderModel, model, cleaned: DataFrame,
                               out_dir: str) -> DataFrame:
    """Score every cleaned account, band it, price the revenue at risk and
    write the priced table and the segment, summary, KPI and high-risk reports."""
    encoded = encoder.transform(cleaned)
    scored = model.score(encoded)
    p = F.round(F.col("score"), 4)
    clv = F.col("monthly_charges") * F.col("tenure").cast("double")
    priced = (scored.select(
        "customer_id", p.alias("probability"), "monthly_charges", "tenure",
        F.col("churn_flag").cast("int").alias("actual_churn"))
        .withColumn("prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0).cast("int"))
        .withColumn("risk_level", risk_band("probability", schema.TOP_BAND_REVENUE))
        .withColumn("estimated_clv", clv)
        .withColumn("revenue_risk", F.col("estimated_clv") * F.col("probability"))
        .withColumn("retention_cost", F.lit(schema.RETENTION_COST_RATE) * F.col("revenue_risk"))
        .withColumn("expected_revenue_saved", F.col("revenue_risk") - F.col("retention_cost")))
    priced.write.mode("overwrite").parquet(f"{out_dir}/priced")
    priced = spark.read.parquet(f"{out_dir}/priced")
    seg = (priced.groupBy("risk_level")
           .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue_risk").alias("revenue_risk"),
                F.avg("estimated_clv").alias("avg_clv"), F.avg("probability").alias("avg_probability"))
           .orderBy(F.col("revenue_risk").desc()))
    seg.write.mode("overwrite").parquet(f"{out_dir}/revenue_by_segment")
    def money(c):
        return F.bround(c, 2)

    summary = priced.agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("prediction") == 1).alias("predicted_churn"),
        money(F.sum("revenue_risk")).alias("total_revenue_risk"), money(F.avg("estimated_clv")).alias("average_clv"),
        F.bround(F.avg("probability"), 4).alias("average_churn_probability"),
        money(F.sum(F.col("monthly_charges") * F.col("probability"))).alias("monthly_revenue_loss"),
        money(F.sum("retention_cost")).alias("retention_cost"),
        money(F.sum("expected_revenue_saved")).alias("expected_revenue_saved"))
    write_json_record(spark, summary.first().asDict(), f"{out_dir}/revenue_summary")
    kpis = priced.agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("prediction") == 0).alias("active_customers"),
        F.count_if(F.col("prediction") == 1).alias("churn_customers"),
        money(F.sum("monthly_charges")).alias("monthly_revenue"), money(F.sum("revenue_risk")).alias("total_revenue_risk"),
        money(F.avg("estimated_clv")).alias("average_clv"),
        money(F.sum("expected_revenue_saved")).alias("expected_revenue_saved"))
    write_json_record(spark, kpis.first().asDict(), f"{out_dir}/executive_kpis")
    (priced.filter(F.col("probability") >= 0.8).orderBy(F.col("revenue_risk").desc(), F.col("customer_id"))
     .write.mode("overwrite").parquet(f"{out_dir}/high_risk_customers"))
    return priced.select("customer_id", "probability", "prediction", "risk_level", "actual_churn",
                         "estimated_clv", "revenue_risk", "retention_cost", "expected_revenue_saved")


def revenue_risk_reporting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned account scored by the saved model and priced."""
    encoder, model, _ = saved_model(spark, base_dir)
    return run_revenue_risk_reporting(spark, encoder, model, cleaned_accounts(spark, base_dir),
                                      job_output_dir(spark, "revenue_risk_reporting"))


STANDALONE = MD.Family("standalone_boosting", "boosted", dict(rounds=600, rate=0.045, depth=7, rows=0.85, columns=0.75,
                                                              seed=42), weighted=True)


def run_standalone_training(spark: SparkSession, cleaned: DataFrame, out_dir: str, top_n: int = 10,
                            family: MD.Family = STANDALONE) -> DataFrame:
    """Fill missing totals with 0, fit the transformer and a balanced boosted
    tree on all rows, save both and return the top features."""
    rows = cleaned.drop("customer_id").withColumn("total_charges", F.coalesce("total_charges", F.lit(0.0))) \
        .withColumn("label", F.col("churn_flag"))
    encoder = FeatureEncoder(outputCol="features").fit(rows)
    train = S.class_weights(encoder.transform(rows).select("features", "label"), "label")
    model = MD.fit_family(family, train)
    MD.save_pipeline(encoder, model, f"{out_dir}/standalone_model")
    imp = model.importances(encoder.feature_names()) or []
    top = sorted(imp, key=lambda kv: (-kv[1], kv[0]))[:top_n]
    return spark.createDataFrame(top, "feature string, importance double")


def standalone_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten features of the standalone balanced boosted-tree churn model."""
    return run_standalone_training(spark, cleaned_accounts(spark, base_dir),
                                   job_output_dir(spark, "standalone_model_training"))


def _utc(t: float):
    return datetime.fromtimestamp(t, tz=timezone.utc).replace(tzinfo=None)


def trial_record(number: int, value, start: float, end: float, params: dict, state: str) -> tuple:
    return (number, value, _utc(start), _utc(end), params["rounds"], params["rate"], params["depth"],
            params["min_rows"], params["rows"], state)


def draw_settings(n_trials: int, seed: int = schema.DEFAULT_SEED) -> list[dict]:
    """Seeded draws from the gradient-boosting search space."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_trials):
        lo, hi = 0.01, 0.3
        rate = math.exp(rng.uniform(math.log(lo), math.log(hi)))
        out.append(dict(rounds=rng.randint(100, 500), rate=rate, depth=rng.randint(2, 5), min_rows=rng.randint(1, 10),
                        rows=rng.uniform(0.6, 1.0)))
    return out


def run_hyperparameter_tuning(spark: SparkSession, prep: Prepared, out_dir: str, n_trials: int = 100,
                              folds: int = 5) -> DataFrame:
    """Random search over gradient boosting scored by k-fold AUC on the
    training rows, all fits being tasks of one Spark job; the best setting
    (lowest trial number on a tie) is refitted on all training rows and saved;
    the trial history is written.  A trial without an AUC has failed."""
    settings = draw_settings(n_trials)
    found = fit_trees(_fold_frame(prep.train, folds, schema.DEFAULT_SEED),
                        [(Boosting(**setting), k, False) for setting in settings for k in range(folds)], f"{out_dir}/shards")
    records = []
    for i, setting in enumerate(settings):
        fits = found[i * folds:(i + 1) * folds]
        aucs = [fit.auc for fit in fits]
        value = None if None in aucs else float(sum(aucs) / folds)
        records.append(trial_record(i, value, min(f.started for f in fits), max(f.ended for f in fits), setting,
                                    "FAIL" if value is None else "COMPLETE"))
    hist = spark.createDataFrame(
        records, "number int, value double, datetime_start timestamp, datetime_complete timestamp, "
                 "params_n_estimators int, params_learning_rate double, params_max_depth int, "
                 "params_min_samples_leaf int, params_subsample double, state string")
    hist.write.mode("overwrite").parquet(f"{out_dir}/trials")
    done = [r for r in records if r[1] is not None]
    best = min(done, key=lambda r: (-r[1], r[0]))
    params = settings[best[0]]
    write_json_record(spark, {"best_params": params, "best_value": best[1]}, f"{out_dir}/best_params")
    model = MD.fit_family(MD.Family("gradient_boosting", "boosted", params), prep.train)
    MD.save_pipeline(prep.encoder, model, f"{out_dir}/best_model")
    return spark.read.parquet(f"{out_dir}/trials").orderBy("number")


def hyperparameter_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial history of the random search over gradient-boosting settings."""
    out = job_output_dir(spark, "hyperparameter_tuning")
    trials = run_hyperparameter_tuning(spark, prepared(spark, base_dir), out)
    _MODELS[_session_key(spark, base_dir)] = f"{out}/best_model"
    return trials


def run_score_attribution(spark: SparkSession, model, prep: Prepared, out_dir: str,
                          background_size: int = 200, seed: int = schema.DEFAULT_SEED) -> DataFrame:
    """Shapley attributions of the saved model (estimated for a forest) for
    every encoded row against a seeded background sample; writes per-row
    attributions, the importance table and the additivity check."""
    rows = prep.train.unionByName(prep.test).select("customer_id", "features")
    background = S.seeded_sample(rows, background_size, seed, key=None)
    kind = getattr(model, "kind", "")
    if linear := model.linear_form():
        explained = X.explain_linear_rows(rows, background, *linear)
    elif kind == "boosted":
        explained = X.explain_rows(rows, background, X.boosted_ensemble(model.shards, len(prep.names)))
    elif kind == "grown":
        explained = X.explain_sampled_rows(rows, background, model.output)
    elif kind == "gbt":
        model_dir = f"{out_dir}/explained_model"
        model.model.write().overwrite().save(model_dir)
        ensemble = X.load_gbt_ensemble(spark, model_dir, model.model.treeWeights, len(prep.names))
        explained = X.explain_rows(rows, background, ensemble)
    else:
        raise ValueError(f"no attributions for a model of the kind {kind or model.name}")
    explained.write.mode("overwrite").parquet(f"{out_dir}/attributions")
    explained = spark.read.parquet(f"{out_dir}/attributions")
    gap = F.abs(F.col("base_value") + F.aggregate("attributions", F.lit(0.0), lambda a, x: a + x) - F.col("output"))
    write_json_record(spark, {"max_additivity_error": explained.agg(F.max(gap)).first()[0]},
                      f"{out_dir}/additivity")
    imp = X.importance(explained, prep.names)
    imp.write.mode("overwrite").parquet(f"{out_dir}/importance")
    return spark.read.parquet(f"{out_dir}/importance").orderBy(F.col("mean_abs_attribution").desc(), "feature")


def score_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global importance of each encoded feature from per-row Shapley values."""
    _, model, prep = saved_model(spark, base_dir)
    return run_score_attribution(spark, model, prep, job_output_dir(spark, "score_attribution_job"))
