"""Tuned LSTM forecasts for every category of the daily panel, trained in parallel.

Data flow:

1. The panel is scaled per category and labelled: the position of each day,
   whether it is the target of a 30-step sample, its train/test split and,
   for training samples, a contiguous cross-validation fold.
2. ``candidates``: ten of the 36 grid settings per category, drawn without
   replacement by a seeded hash, independent of partitioning.
3. Tuning fans out one task per (category, candidate, held-out fold): the
   compact daily rows of that category are shipped to the task, which builds
   the 30-step windows as strided views, trains on the other folds and
   scores R^2 on the held-out one.  Mean R^2 ranks the candidates.
4. The best setting is refitted on all training samples; the model (weights
   as an array) is a table row, checkpointed to the shared folder.
5. Prediction cogroups each category's rows with its model row, so weights
   travel once per category; predictions are mapped back to revenue.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import lstm as net
from ..operators.metrics import MAPE_EPS
from ..session import shared_dir, ship_package
from .daily import KEY, STEPS, feature_vector, scaled_panel, series_lengths

# Hyper-parameter grid of the search: 3 x 3 x 2 x 2 = 36 settings.
GRID = {"units": [50, 100, 150], "dropout_rate": [0.2, 0.3, 0.4], "batch_size": [16, 32], "epochs": [10, 20]}
DEFAULT_PARAMS = {"units": 50, "dropout_rate": 0.2, "batch_size": 32, "epochs": 10}
PARAM_COLS = ["units", "dropout_rate", "batch_size", "epochs"]


def grid_rows() -> list[tuple]:
    return [(u, d, b, e) for u in GRID["units"] for d in GRID["dropout_rate"]
            for b in GRID["batch_size"] for e in GRID["epochs"]]


def _hash_int(*cols) -> F.Column:
    return F.conv(F.substring(F.md5(F.concat_ws("|", *[c.cast("string") for c in cols])), 1, 8), 16, 10) \
        .cast("long")


def candidates(keys_df: DataFrame, n_iter: int = 10, seed: int = 42) -> DataFrame:
    """``n_iter`` distinct grid settings per category, drawn by a seeded hash of (seed, category, setting)."""
    grid = F.array(*[F.struct(F.lit(i).alias("candidate"), F.lit(u).alias("units"), F.lit(d).alias("dropout_rate"),
                              F.lit(b).alias("batch_size"), F.lit(e).alias("epochs"))
                     for i, (u, d, b, e) in enumerate(grid_rows())])
    rows = keys_df.select(KEY).distinct().select(KEY, F.explode(grid).alias("g")).select(KEY, "g.*")
    w = Window.partitionBy(KEY).orderBy(_hash_int(F.lit(seed), F.col(KEY), F.col("candidate")), "candidate")
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n_iter).drop("_r") \
        .select(KEY, "candidate", F.col("units").cast("int"), F.col("dropout_rate").cast("double"),
                F.col("batch_size").cast("int"), F.col("epochs").cast("int"))


def labelled_panel(panel: DataFrame, steps: int = STEPS, frac: float = 0.8, k: int = 3) -> DataFrame:
    """Scaled panel rows with feature vector, sample split and training fold (ntile-equivalent)."""
    s = scaled_panel(panel).withColumn("features", feature_vector())
    whole = Window.partitionBy(KEY)
    pos = F.row_number().over(Window.partitionBy(KEY).orderBy("date"))
    s = s.withColumn("position", pos).withColumn("n_rows", F.count(F.lit(1)).over(whole))
    sp = F.col("position") - steps
    m = F.col("n_rows") - steps
    n_train = F.floor(m * F.lit(frac))
    split = F.when(sp >= 1, F.when(sp <= n_train, "train").otherwise("test"))
    base, extra = F.floor(n_train / k), n_train % k
    big = extra * (base + 1)
    fold = F.when(sp <= big, F.floor((sp - 1) / (base + 1)) + 1).otherwise(
        extra + F.floor((sp - big - 1) / F.greatest(base, F.lit(1))) + 1)
    return s.select(KEY, "date", "features", F.col("sales_scaled").alias("y"), "lo", "hi", split.alias("split"),
                    F.when(split == "train", fold.cast("int")).alias("fold"))


def _arrays(pdf: pd.DataFrame, steps: int):
    pdf = pdf.sort_values("date")
    feats = np.stack([np.asarray(v, dtype=float) for v in pdf["features"]]) if len(pdf) else np.zeros((0, 5))
    X, y = net.windows(feats, pdf["y"].to_numpy(dtype=float), steps)
    tail = pdf.iloc[steps:] if len(pdf) > steps else pdf.iloc[0:0]
    return X, y, tail


CV_SCHEMA = f"{KEY} string, candidate int, fold int, r2 double, n_train int, n_val int"


def cv_scores(labelled: DataFrame, cands: DataFrame, k: int = 3, seed: int = 42, steps: int = STEPS,
              partitions: int | None = None) -> DataFrame:
    """One R^2 per (category, candidate, held-out fold)."""
    tasks = cands.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("held_out"))
    tasks = tasks.withColumn("seed", _hash_int(F.lit(seed), F.col(KEY), F.col("candidate"), F.col("held_out")))
    rows = labelled.join(tasks, KEY, "inner")
    ship_package(labelled.sparkSession)
    group = [KEY, "candidate", "held_out"]
    # Fits differ up to twentyfold in cost (units x epochs / batch size); one
    # partition per fit lets the scheduler balance them across executors.
    n = partitions or max(labelled.sparkSession.sparkContext.defaultParallelism, cands.count() * k, 1)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        X, y, tail = _arrays(pdf, steps)
        fold = tail["fold"].to_numpy()
        train_m = (tail["split"].to_numpy() == "train") & (fold != first["held_out"])
        val_m = (tail["split"].to_numpy() == "train") & (fold == first["held_out"])
        r2 = None
        if train_m.sum() >= 1 and val_m.sum() >= 1:
            p, _ = net.train(X[train_m], y[train_m], int(first["units"]), float(first["dropout_rate"]),
                             int(first["batch_size"]), int(first["epochs"]), seed=int(first["seed"]))
            r2 = net.r2(y[val_m], net.predict(p, X[val_m]))
        return pd.DataFrame([[first[KEY], int(first["candidate"]), int(first["held_out"]), r2,
                              int(train_m.sum()), int(val_m.sum())]],
                            columns=[KEY, "candidate", "fold", "r2", "n_train", "n_val"])

    return rows.repartition(n, *group).groupBy(*group).applyInPandas(run, CV_SCHEMA)


def best_candidates(scores: DataFrame, cands: DataFrame) -> DataFrame:
    """Per category the candidate with the highest mean R^2 (lowest id on ties)."""
    mean = scores.groupBy(KEY, "candidate").agg(F.avg("r2").alias("cv_score"))
    w = Window.partitionBy(KEY).orderBy(F.col("cv_score").desc_nulls_last(), "candidate")
    best = mean.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return best.join(cands, [KEY, "candidate"], "inner")


MODEL_SCHEMA = (f"{KEY} string, units int, dropout_rate double, batch_size int, epochs int, cv_score double, "
                "n_train int, train_loss double, weights array<double>, status string")


def fit_models(labelled: DataFrame, params: DataFrame, seed: int = 42, steps: int = STEPS,
               learning_rate: float = 0.001, partitions: int | None = None) -> DataFrame:
    """Train one network per category on all its training samples with that category's parameters."""
    p = params if "cv_score" in params.columns else params.withColumn("cv_score", F.lit(None).cast("double"))
    p = p.select(KEY, *PARAM_COLS, "cv_score").withColumn("seed", _hash_int(F.lit(seed), F.col(KEY)))
    rows = labelled.join(p, KEY, "inner")
    ship_package(labelled.sparkSession)
    n = partitions or max(labelled.sparkSession.sparkContext.defaultParallelism, 1)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        X, y, tail = _arrays(pdf, steps)
        tr = tail["split"].to_numpy() == "train"
        base = [first[KEY], int(first["units"]), float(first["dropout_rate"]), int(first["batch_size"]),
                int(first["epochs"]), None if pd.isna(first["cv_score"]) else float(first["cv_score"]), int(tr.sum())]
        if tr.sum() < 3 or (~tr).sum() < 1:
            return pd.DataFrame([base + [None, [], "too_short"]], columns=MODEL_SCHEMA_COLS)
        model, loss = net.train(X[tr], y[tr], int(first["units"]), float(first["dropout_rate"]),
                                int(first["batch_size"]), int(first["epochs"]), learning_rate, int(first["seed"]))
        return pd.DataFrame([base + [float(loss), net.flatten(model), "ok"]], columns=MODEL_SCHEMA_COLS)

    return rows.repartition(n, KEY).groupBy(KEY).applyInPandas(run, MODEL_SCHEMA)


MODEL_SCHEMA_COLS = [f.split()[0] for f in MODEL_SCHEMA.split(", ")]
PRED_SCHEMA = f"{KEY} string, date date, actual double, prediction double"


def predict(labelled: DataFrame, models: DataFrame, steps: int = STEPS) -> DataFrame:
    """One-step predictions for every test sample, mapped back to revenue with the category's bounds."""
    def run(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        if mdf.empty or pdf.empty or mdf.iloc[0]["status"] != "ok":
            return pd.DataFrame(columns=[KEY, "date", "actual", "prediction"])
        mrow = mdf.iloc[0]
        p = net.unflatten(mrow["weights"], 5, int(mrow["units"]))
        X, y, tail = _arrays(pdf, steps)
        te = tail["split"].to_numpy() == "test"
        pred = net.predict(p, X[te])
        lo, hi = float(pdf["lo"].iloc[0]), float(pdf["hi"].iloc[0])
        back = (lambda v: np.full_like(v, lo)) if hi == lo else (lambda v: v * (hi - lo) + lo)
        return pd.DataFrame({KEY: mrow[KEY], "date": tail["date"].to_numpy()[te],
                             "actual": back(y[te]), "prediction": back(pred)})

    ship_package(labelled.sparkSession)
    return labelled.groupBy(KEY).cogroup(models.groupBy(KEY)).applyInPandas(run, PRED_SCHEMA)


def report(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Per category: best parameters, CV score, RMSE and MAPE of the hold-out predictions."""
    e = F.col("actual") - F.col("prediction")
    err = predictions.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_test"), F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.abs(e) / F.greatest(F.abs(F.col("actual")), F.lit(MAPE_EPS))) * 100).alias("mape"))
    params = F.to_json(F.struct(*[F.col(c) for c in PARAM_COLS]))
    return models.select(KEY, params.alias("best_params"), "cv_score", "status").join(err, KEY, "left") \
        .select(KEY, "best_params", "cv_score", "n_test", "rmse", "mape", "status")


def tune(panel: DataFrame, n_iter: int = 10, k: int = 3, seed: int = 42):
    """Candidates, CV scores and refitted best models; scores and models are checkpointed."""
    spark = panel.sparkSession
    shared_dir(spark)
    labelled = labelled_panel(panel).checkpoint(eager=True)
    cands = candidates(labelled, n_iter, seed)
    scores = cv_scores(labelled, cands, k, seed).checkpoint(eager=True)
    models = fit_models(labelled, best_candidates(scores, cands), seed).checkpoint(eager=True)
    return labelled, scores, models


def backtest(panel: DataFrame, n_iter: int = 10, k: int = 3, seed: int = 42):
    labelled, scores, models = tune(panel, n_iter, k, seed)
    preds = predict(labelled, models)
    return preds, report(preds, models)


def performance(panel: DataFrame, n_iter: int = 10, k: int = 3, seed: int = 42) -> DataFrame:
    """Per category: status and sample counts, the winning setting, its mean score and the hold-out errors.

    Categories too short for a model keep their row, with nulls.
    """
    labelled, scores, models = tune(panel, n_iter, k, seed)
    errors = report(predict(labelled, models), models).select(KEY, "rmse", "mape")
    found = models.where("status = 'ok'").select(KEY, *PARAM_COLS, "cv_score").join(errors, KEY, "left")
    lengths = series_lengths(panel).select(KEY, "status", "n_train", "n_test")
    return lengths.join(found, KEY, "left").select(KEY, "status", "n_train", "n_test", *PARAM_COLS, "cv_score", "rmse", "mape")


def params_json(row) -> str:
    return json.dumps({c: row[c] for c in PARAM_COLS})
