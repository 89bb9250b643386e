"""End-to-end jobs that end in a submission file: stacking, model search, the regression
network, classifier comparison and the network ensembles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.functions.columns import argmax, round_half_even
from widetab.models import network, registry, search, stack
from widetab.models.members import TrainedMembers, predict_members, train_members
from widetab.models.prepare import prepare, split_prepared
from widetab.models.together import together
from widetab.operators import ensembles as ens
from widetab.operators import sampling, selection
from widetab.operators.metrics import balanced_accuracy, r2_score
from widetab.operators.stats import FillAndStandardize, MeanMaxAbsScaler, feature_target_correlation
from widetab.plans import classifiers, regressors
from widetab.plans.features import stored_feature_ranking
from widetab.sources import ingest
from widetab.sources.ingest import CLASSIFICATION, REGRESSION
from widetab.sources.sinks import write_csv, write_table
from widetab.sources.tables import REG_WIDTH
from widetab.storage import materialize, run_dir

SEED = 42
STACK_REGRESSORS = ("forest", "newton_boost", "huber_boost", "kernel_svr", "knn", "extra_trees", "adaboost")


def _with_predict_rows(spark, table_dir, task, scaler):
    rows = ingest.prediction_rows(spark, table_dir, task)
    return materialize(rows.select("id", scaler.column().alias("features")), spark, "predict-rows")


def _member_matrix(preds: dict, key: str = "y") -> DataFrame:
    """Member predictions side by side: ``(id, m_<name> …)`` joined on id."""
    out = None
    for name, df in preds.items():
        d = df.select("id", F.col(key).cast("double").alias(f"m_{name}"))
        out = d if out is None else out.join(d, "id")
    return out


def _set_aside(train: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """``train`` without a hashed ninth of its rows, and that ninth, to fit a meta-model on."""
    ninth = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(9)) == 0
    return train.filter(~ninth), train.filter(ninth)


def regression_stack_submission(spark: SparkSession, table_dir: str, seed: int = SEED,
                                models: tuple = STACK_REGRESSORS) -> DataFrame:
    """A stack of regressors fitted on nine tenths of the labelled rows, and its whole-number predictions for every row
    to predict. Gaps are filled with the means of all labelled rows. The R² of the members, of the stack and of the train
    rows' mean come from the tenth that no model has seen."""
    base = run_dir(spark, "regression_stack_submission")
    write_table(ingest.validated_labels(spark, table_dir, REGRESSION).filter(F.col("reason").isNotNull()),
                f"{base}/quarantine")
    prepared = prepare(spark, table_dir, REGRESSION, label_type="double")
    roles = sampling.tenth_holdout(prepared.train.select("id"), seed)
    rows = materialize(prepared.train.join(roles, "id"), spark, "stack-rows")
    train, dev = rows.filter("role = 'train'").drop("role"), rows.filter("role <> 'train'").drop("role")
    fitted = stack.fit_stack(spark, train, prepared.width, models, seed)
    scored = fitted.predict(spark, dev).join(dev.select("id", "label"), "id").crossJoin(F.broadcast(train.agg(F.avg("label").alias("mean"))))
    columns = {name: f"m_{name}" for name in models} | {"stack": "y", "mean": "mean"}
    write_table(_r2_by_model(scored, columns), f"{base}/dev_scores")
    out = fitted.predict(spark, prepared.predict).select("id", round_half_even(F.col("y")).alias("y"))
    out = materialize(out, spark, "stack-predictions")
    write_csv(out, f"{base}/submission.csv")
    return out


def _r2_by_model(scored: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``model, dev_r2`` from predictions side by side; ``columns`` names each model's."""
    each = scored.select("label", F.explode(F.array(*(F.struct(F.lit(m).alias("model"), F.col(c).alias("pred")) for m, c in columns.items()))).alias("p"))
    return r2_score(each.select("label", "p.*"), keys=("model",), y="label").select("model", F.col("r2").alias("dev_r2"))


def stack_versus_members_r2(spark: SparkSession, table_dir: str, seed: int = SEED, models: tuple = STACK_REGRESSORS) -> DataFrame:
    """R² of each member of the regression stack and of the stack itself on the same held-out tenth, to see whether stacking pays.

    No statistic, member or meta-regressor has seen a held-out row. Without held-out rows both scores are NULL.
    """
    ids = ingest.clean_labels(spark, table_dir, REGRESSION).select("id")
    train, dev, scaler = split_prepared(spark, table_dir, REGRESSION, sampling.tenth_holdout(ids, seed), label_type="double")
    fitted = stack.fit_stack(spark, train, len(scaler.positions), models, seed)
    scored = materialize(fitted.predict(spark, dev).join(dev.select("id", "label"), "id"), spark, "stack-scored")
    r2 = {r["model"]: r["dev_r2"] for r in _r2_by_model(scored, {name: f"m_{name}" for name in models} | {"stack": "y"}).collect()}
    rows = [(name, train.count(), dev.count(), r2.get(name), r2.get("stack")) for name in models]
    return spark.createDataFrame(rows, "member string, train_rows bigint, dev_rows bigint, member_r2 double, stack_r2 double")


def regression_selection_search_submission(spark: SparkSession, table_dir: str, threshold: float = 0.2,
                                           seed: int = SEED, total_s: float = 360.0,
                                           per_candidate_s: float = 30.0) -> DataFrame:
    """Correlation-selected features, a budgeted model search with greedy ensembling on a
    quarter holdout, five repeated holdouts of the chosen ensemble, a refit on all labelled
    rows and real-valued predictions."""
    base = run_dir(spark, "regression_selection_search_submission")
    labelled = materialize(ingest.labelled_matrix(spark, table_dir, REGRESSION, "label"), spark, "labelled")
    ranked = selection.rank_by_magnitude(feature_target_correlation(labelled, target="label"), "r")
    write_table(ranked.select("feature", "r", "rank"), f"{base}/ranking")
    ordinals = selection.collect_positions(selection.select_by_threshold(ranked, threshold))
    write_table(spark.createDataFrame([(i + 1, j) for i, j in enumerate(ordinals)], "position int, feature int"),
                f"{base}/selected")
    project = selection.project("features", ordinals)
    projected = materialize(labelled.select("id", "label", project.alias("features")), spark, "selected-rows")
    to_predict = ingest.prediction_rows(spark, table_dir, REGRESSION).select("id", project.alias("features"))

    def fit_scaled(train_rows):
        sc = FillAndStandardize.fit(train_rows, width=len(ordinals))
        return sc, len(sc.positions)

    roles = sampling.quarter_holdout(projected.select("id"), seed)
    rows = projected.join(roles, "id")
    tr = rows.filter(F.col("role") == "train").drop("role")
    ho = rows.filter(F.col("role") == "test").drop("role")
    sc, width = fit_scaled(tr)
    tr_s = materialize(tr.select("id", "label", sc.column().alias("features")), spark, "search-train")
    ho_s = materialize(ho.select("id", "label", sc.column().alias("features")), spark, "search-holdout")
    fitted, preds = search.search(spark, tr_s, ho_s, width, total_s=total_s, per_candidate_s=per_candidate_s)
    weights = search.greedy_ensemble(preds, ho_s)
    write_table(spark.createDataFrame(
        [(n, fitted[n][0].model, str(fitted[n][0].params), float(w)) for n, w in weights.items()],
        "member string, model string, params string, weight double"), f"{base}/ensemble")

    def refit(train_rows):
        s2, w2 = fit_scaled(train_rows)
        t2 = materialize(train_rows.select("id", "label", s2.column().alias("features")), spark, "refit-train")
        members = {}
        for n in weights:
            c = fitted[n][0]
            fn = registry.REGRESSORS.get(c.model) or getattr(registry, f"fit_{c.model}_regressor")
            members[n] = fn(spark, t2, w2, **c.params)
        return s2, members

    reps = sampling.repeated_holdouts(projected.select("id"), 5, seed)
    scores = []
    for rep in range(5):
        rr = projected.join(reps.filter(F.col("repetition") == rep), "id")
        s2, members = refit(rr.filter(F.col("role") == "train").drop("role", "repetition"))
        test = rr.filter(F.col("role") == "test").select("id", "label", s2.column().alias("features"))
        p = search.weighted_predictions(spark, members, weights, test).join(test.select("id", "label"), "id")
        r = r2_score(p, y="label", pred="y").first()
        scores.append((rep, float(r["r2"]) if r and r["r2"] is not None else None))
    valid = [x for _, x in scores if x is not None]
    mean_r2 = sum(valid) / len(valid) if valid else None
    write_table(spark.createDataFrame([(r, x, mean_r2) for r, x in scores],
                                      "repetition int, r2 double, mean_r2 double"), f"{base}/repeated_holdouts")
    s_all, members = refit(projected)
    out = search.weighted_predictions(spark, members, weights, to_predict.select("id", s_all.column().alias("features")))
    out = materialize(out, spark, "search-predictions-final")
    write_csv(out, f"{base}/submission.csv")
    return out


def auto_regressor(spark: SparkSession, table_dir: str, seed: int = SEED, total_s: float = 360.0,
                   per_candidate_s: float = 30.0) -> DataFrame:
    """Budgeted search over regressors and settings returning a greedy weighted ensemble;
    predicts every regression sample to predict: ``(id, y)``."""
    ids = ingest.clean_labels(spark, table_dir, REGRESSION).select("id")
    roles = sampling.quarter_holdout(ids, seed).withColumn(
        "role", F.when(F.col("role") == "test", F.lit("holdout")).otherwise(F.lit("train")))
    train, holdout, scaler = split_prepared(spark, table_dir, REGRESSION, roles, label_type="double")
    width = len(scaler.positions)
    fitted, preds = search.search(spark, train, holdout, width, total_s=total_s, per_candidate_s=per_candidate_s)
    weights = search.greedy_ensemble(preds, holdout)
    members = {n: fitted[n][1] for n in weights}
    rows = _with_predict_rows(spark, table_dir, REGRESSION, scaler)
    return search.weighted_predictions(spark, members, weights, rows)


def ensemble_weights(spark: SparkSession, table_dir: str, seed: int = SEED, total_s: float = 360.0,
                     per_candidate_s: float = 30.0) -> DataFrame:
    """Members and weights of the searched regression ensemble, with each member's holdout R²
    and the ensemble's; the weighted-sum predictions are written beside them."""
    ids = ingest.clean_labels(spark, table_dir, REGRESSION).select("id")
    roles = sampling.quarter_holdout(ids, seed).withColumn(
        "role", F.when(F.col("role") == "test", F.lit("holdout")).otherwise(F.lit("train")))
    train, holdout, scaler = split_prepared(spark, table_dir, REGRESSION, roles, label_type="double")
    width = len(scaler.positions)
    fitted, preds = search.search(spark, train, holdout, width, total_s=total_s, per_candidate_s=per_candidate_s)
    weights = search.greedy_ensemble(preds, holdout)
    truth = holdout.select("id", F.col("label").alias("truth"))
    member_r2 = {r["candidate"]: r["r2"] for r in
                 r2_score(preds.join(truth, "id"), keys=("candidate",), y="truth", pred="y").collect()}
    members = {n: fitted[n][1] for n in weights}
    ens_pred = search.weighted_predictions(spark, members, weights, holdout)
    ens_r2 = r2_score(ens_pred.join(truth, "id"), y="truth", pred="y").first()["r2"]
    rows = _with_predict_rows(spark, table_dir, REGRESSION, scaler)
    base = run_dir(spark, "ensemble_weights")
    write_table(search.weighted_predictions(spark, members, weights, rows), f"{base}/predictions")
    out = [(n, fitted[n][0].model, str(fitted[n][0].params), float(w), member_r2.get(n), ens_r2)
           for n, w in sorted(weights.items())]
    return spark.createDataFrame(out, "member string, model string, params string, weight double, "
                                      "holdout_r2 double, ensemble_r2 double")


def monte_carlo_cv(spark: SparkSession, table_dir: str, threshold: float = 0.2, seed: int = SEED) -> DataFrame:
    """The 40-tree forest on the correlation-selected features, refitted on five random quarter
    holdouts: R² per repetition and their mean."""
    labelled = materialize(ingest.labelled_matrix(spark, table_dir, REGRESSION, "label"), spark, "labelled")
    ranked = selection.rank_by_magnitude(feature_target_correlation(labelled, target="label"), "r")
    ordinals = selection.collect_positions(selection.select_by_threshold(ranked, threshold))
    projected = materialize(labelled.select("id", "label", selection.project("features", ordinals).alias("features")),
                            spark, "selected-rows")
    reps = sampling.repeated_holdouts(projected.select("id"), 5, seed)
    out = []
    for rep in range(5):
        rr = projected.join(reps.filter(F.col("repetition") == rep), "id")
        train = rr.filter(F.col("role") == "train")
        sc = FillAndStandardize.fit(train, width=len(ordinals))
        t = materialize(train.select("id", "label", sc.column().alias("features")), spark, "mc-train")
        test = rr.filter(F.col("role") == "test").select("id", "label", sc.column().alias("features"))
        model = registry.fit_forest_regressor(spark, t, len(sc.positions))
        p = model.predict(spark, test).join(test.select("id", "label"), "id")
        r = r2_score(p, y="label", pred="y", eps=0.0).first()
        out.append((rep, int(r["rows"]) if r else 0, float(r["r2"]) if r and r["r2"] is not None else None))
    valid = [x for _, _, x in out if x is not None]
    mean_r2 = sum(valid) / len(valid) if valid else None
    return spark.createDataFrame([(a, b, c, mean_r2) for a, b, c in out],
                                 "repetition int, test_rows bigint, r2 double, mean_r2 double")


def regression_network_submission(spark: SparkSession, table_dir: str, k: int = REG_WIDTH, epochs: int = 10,
                                  seed: int = SEED) -> DataFrame:
    """One-hidden-layer network on the first k stored-ranking features; best dev-R² epoch kept,
    saved with its normalisation, and used to predict."""
    ranking = stored_feature_ranking(spark, table_dir)
    ordinals = [int(r["feature"]) for r in selection.top_k(ranking, k, all_features=REG_WIDTH)
                .orderBy("position").collect()]
    project = selection.project("features", ordinals)
    labelled = materialize(ingest.labelled_matrix(spark, table_dir, REGRESSION, "label")
                           .select("id", "label", project.alias("features")), spark, "network-rows")
    roles = sampling.tenth_holdout(labelled.select("id"), seed)
    scaler = MeanMaxAbsScaler.fit(labelled.join(roles.filter(F.col("role") == "train"), "id"), width=len(ordinals))
    best, _ = regressors.train_regression_network(spark, labelled, scaler, ordinals, epochs, seed,
                                                  job="regression_network_submission")
    rows = ingest.prediction_rows(spark, table_dir, REGRESSION).select("id", project.alias("features"))
    out = best.predict(spark, rows.select("id", scaler.column(fill_after=0.0).alias("features")), kind="regression")
    out = materialize(out, spark, "network-predictions")
    write_csv(out, f"{run_dir(spark, 'regression_network_submission')}/submission.csv")
    return out


def classifier_comparison_submission(spark: SparkSession, table_dir: str, seed: int = SEED,
                                     models: tuple = tuple(registry.CLASSIFIERS)) -> DataFrame:
    """Every classifier scored on a dev tenth by balanced accuracy; a multinomial logistic
    meta-classifier, fitted on the members' classes for labelled rows that neither they nor the
    dev tenth contain, is scored there too and predicts the rest."""
    base = run_dir(spark, "classifier_comparison_submission")
    ids = ingest.clean_labels(spark, table_dir, CLASSIFICATION).select("id")
    roles = sampling.tenth_holdout(ids, seed)
    train, dev, scaler = split_prepared(spark, table_dir, CLASSIFICATION, roles)
    width = len(scaler.positions)
    to_predict = _with_predict_rows(spark, table_dir, CLASSIFICATION, scaler)
    truth = dev.select("id", "label")
    base_rows, blend = _set_aside(train, seed)

    def predictions(name: str) -> tuple[DataFrame, ...]:
        m = registry.CLASSIFIERS[name](spark, base_rows, width)
        return tuple(materialize(m.predict(spark, rows).select("id", "y"), spark, f"cmp-{part}-{name}")
                     for part, rows in (("blend", blend), ("dev", dev), ("test", to_predict)))

    found = together(spark, {name: partial(predictions, name) for name in models})
    blend_preds, dev_preds, test_preds = ({name: found[name][part] for name in models} for part in range(3))
    scores = []
    for name in models:
        r = balanced_accuracy(dev_preds[name].join(truth, "id").withColumnRenamed("y", "pred")).first()
        scores.append((name, float(r["balanced_accuracy"]) if r and r["balanced_accuracy"] is not None else None))

    def one_hot_members(preds):
        mat = _member_matrix(preds)
        cols = [F.when(F.col(f"m_{n}") == c, 1.0).otherwise(0.0) for n in models for c in range(3)]
        return mat.withColumn("fv", array_to_vector(F.array(*cols)))

    meta_in = one_hot_members(blend_preds).join(blend.select("id", F.col("label").cast("double").alias("label")), "id")
    meta = LogisticRegression(featuresCol="fv", labelCol="label", family="multinomial", regParam=1e-3,
                              maxIter=100).fit(meta_in)
    stack_dev = meta.transform(one_hot_members(dev_preds).join(truth, "id")).select("id", "label", F.col("prediction").cast("int").alias("pred"))
    r = balanced_accuracy(stack_dev).first()
    scores.append(("stack", float(r["balanced_accuracy"]) if r else None))
    write_table(spark.createDataFrame(scores, "model string, dev_balanced_accuracy double"), f"{base}/dev_scores")
    out = meta.transform(one_hot_members(test_preds)).select("id", F.col("prediction").cast("int").alias("y"))
    out = materialize(out, spark, "cmp-predictions")
    write_csv(out, f"{base}/submission.csv")
    return out


# --------------------------------------------------------------------------- network ensembles

def _member_outputs(spark: SparkSession, table_dir: str, trained: TrainedMembers, labelled: DataFrame, scored_role: str, base: str, tag: str) -> DataFrame:
    """Log, best model, pooled score and member probabilities of an ensemble as tables; its vote and average as CSV files."""
    best = trained.epochs.groupBy("member", "shard").agg(F.max(F.struct("score", -F.col("epoch"))).alias("best")).select(
        "member", "shard", (-F.col("best.col2")).alias("best_epoch"), F.col("best.score").alias("dev_macro_recall"))
    write_table(trained.epochs, f"{base}/epochs")
    write_table(best, f"{base}/members")
    winner = spark.read.parquet(f"{base}/members").groupBy("member").agg(F.avg("dev_macro_recall").alias("score")).orderBy(F.desc("score"), "member").first().member
    write_table(trained.networks.filter(F.col("member") == winner), f"{base}/best_member")
    pooled = sampling.expand_copies(trained.held_out.filter(F.col("role") == scored_role)).join(labelled.select("id", "label"), "id")
    write_table(balanced_accuracy(pooled.withColumn("pred", argmax(F.col("probability")))), f"{base}/pooled_{scored_role}_score")
    chances = predict_members(trained.networks, ingest.prediction_rows(spark, table_dir, CLASSIFICATION))
    write_table(chances.select(F.lit(0).cast("long").alias("run_id"), "member", F.lit("test").alias("split"), "id", "probability"), f"{base}/member_probabilities")
    combined = materialize(ens.vote_and_average(spark.read.parquet(f"{base}/member_probabilities")), spark, "combined")
    vote, average = (combined.select(F.lit(name).alias("combination"), "id", F.col(c).alias("y")) for name, c in (("vote", "vote_y"), ("average", "avg_y")))
    for name, rows in (("vote", vote), ("average", average)):
        write_csv(rows.select("id", "y"), f"{base}/{tag}_{name}.csv")
    return vote.unionByName(average)


def _member_specs(count: int, dropout: tuple, learning_rate: float, seed: int, units: int) -> dict[int, network.NetSpec]:
    return {m: classifiers.dropout_spec(CLASSIFICATION.width, dropout, learning_rate, seed + m, units) for m in range(count)}


def bootstrap_ensemble_submission(spark: SparkSession, table_dir: str, members: int = 50, epochs: int = 100,
                                  dropout=(0.0, 0.0, 0.0), learning_rate: float = 1e-4,
                                  seed: int = SEED, units: int = 1024) -> DataFrame:
    """Class-weighted networks, each on its own bootstrap holdout (dev: floor(n/10) draws with
    replacement; train: rows never drawn), combined by vote and by mean probability."""
    labelled = materialize(ingest.labelled_matrix(spark, table_dir, CLASSIFICATION, "label"), spark, "labelled")
    draws = materialize(sampling.bootstrap_holdout(spark, labelled.select("id"), members, seed), spark, "bootstrap-draws")
    trained = train_members(labelled, draws, _member_specs(members, dropout, learning_rate, seed, units), epochs, "bootstrap-members", seed)
    tag = f"bootstrap_{dropout[0]}_{dropout[1]}_{dropout[2]}_lr_{learning_rate:f}_members_{members}"
    return _member_outputs(spark, table_dir, trained, labelled, "dev", run_dir(spark, "bootstrap_ensemble_submission"), tag)


def repeated_cv_ensemble_submission(spark: SparkSession, table_dir: str, iterations: int = 5, epochs: int = 100,
                                    dropout=(0.0, 0.0, 0.0), learning_rate: float = 1e-4,
                                    seed: int = SEED, units: int = 1024) -> DataFrame:
    """Members over rotating ten-fold splits reshuffled each iteration (test fold f, dev fold
    f+1, train the rest), combined by vote and by mean probability."""
    labelled = materialize(ingest.labelled_matrix(spark, table_dir, CLASSIFICATION, "label"), spark, "labelled")
    base = run_dir(spark, "repeated_cv_ensemble_submission")
    write_table(sampling.repeated_kfold(labelled.select("id"), iterations, 10, seed), f"{base}/folds")
    folds = spark.read.parquet(f"{base}/folds")
    roles = sampling.rotating_splits(folds.select(F.struct("iteration", "id").alias("id"), "fold")).select(
        (F.col("id.iteration") * 10 + F.col("split")).cast("int").alias("member"), "id.id", "role", F.lit(1).alias("copies"))
    trained = train_members(labelled, roles, _member_specs(10 * iterations, dropout, learning_rate, seed, units), epochs, "cv-members", seed)
    tag = f"cv_{dropout[0]}_{dropout[1]}_{dropout[2]}_lr_{learning_rate:f}_iter_{iterations}"
    return _member_outputs(spark, table_dir, trained, labelled, "test", base, tag)


#: Dropout of the input, the first and the second hidden layer, as tried by the grid search.
DROPOUT_TRIPLES = (
    (0.0, 0.0, 0.0), (0.0, 0.1, 0.0), (0.0, 0.1, 0.1), (0.0, 0.2, 0.0), (0.0, 0.2, 0.1), (0.0, 0.3, 0.0), (0.0, 0.3, 0.1), (0.0, 0.3, 0.2),
    (0.0, 0.5, 0.0), (0.0, 0.5, 0.1), (0.0, 0.5, 0.3), (0.0, 0.5, 0.5), (0.0, 0.7, 0.1), (0.0, 0.7, 0.3), (0.0, 0.7, 0.5),
)


def dropout_grid_search(spark: SparkSession, table_dir: str, triples=DROPOUT_TRIPLES, epochs: int = 50,
                        seed: int = SEED, units: int = 1024) -> DataFrame:
    """Per dropout triple: ten rotating folds, the epoch chosen on dev by macro recall, and the
    pooled test balanced accuracy: ``(dropout1, dropout2, dropout3, folds, mean_dev_macro_recall,
    pooled_test_balanced_accuracy)``. All triples see the same folds and starting weights."""
    labelled = materialize(ingest.labelled_matrix(spark, table_dir, CLASSIFICATION, "label"), spark, "labelled")
    splits = materialize(sampling.rotating_splits(sampling.kfold(labelled.select("id"), 10, seed)), spark, "grid-folds")
    roles = splits.select(F.explode(F.array(*[(F.col("split") + 10 * t).cast("int") for t in range(len(triples))])).alias("member"), "id", "role", F.lit(1).alias("copies"))
    specs = {10 * t + f: classifiers.dropout_spec(CLASSIFICATION.width, triple, 1e-4, seed + f, units) for t, triple in enumerate(triples) for f in range(10)}
    trained = train_members(labelled, roles, specs, epochs, "grid-members", seed)
    triple_of = F.floor(F.col("member") / 10).cast("int").alias("triple")
    best = trained.epochs.groupBy("member", "shard").agg(F.max("score").alias("score")).groupBy(triple_of).agg(F.avg("score").alias("mean_dev_macro_recall"))
    tested = trained.held_out.filter("role = 'test'").join(labelled.select("id", "label"), "id").select(triple_of, "label", argmax(F.col("probability")).alias("pred"))
    settings = spark.createDataFrame([(t, *map(float, triple)) for t, triple in enumerate(triples)], "triple int, dropout1 double, dropout2 double, dropout3 double")
    return materialize(settings.join(best, "triple").join(balanced_accuracy(tested, ("triple",)), "triple").select(
        "dropout1", "dropout2", "dropout3", F.lit(10).alias("folds"), "mean_dev_macro_recall", F.col("balanced_accuracy").alias("pooled_test_balanced_accuracy")), spark, "dropout_grid_search")
