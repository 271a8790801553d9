"""Model jobs: per-group training, scoring both horizons, tuning, pooled comparison and storage."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.functions import calendar as cal
from loadcast.operators import backtest, explain, explore, forecast, models, origins
from loadcast.operators.learners import HistogramBooster, mape
from loadcast.plans import inputs
from loadcast.plans.backtest_jobs import profile_backtest_metrics
from loadcast.plans.dashboard_jobs import export_lines
from loadcast.sources import write_table
from loadcast.sources.sinks import exists
from loadcast.sources.text_files import read_forecast_files

MODEL_TABLES = ["meter_readings", "customer_groups", "weather_obs"]
WEATHER_PROFILE = ["temp", "rhum", "prcp", "wspd", "pres"]


def hour_features(t: F.Column) -> dict[str, F.Column]:
    return {
        "hour": F.hour(t), "day_of_week": cal.weekday0(t), "month": F.month(t), "season": cal.season(t),
        "is_weekend": (cal.weekday0(t) >= 5).cast("int"), "is_holiday": cal.holiday_flag(t),
    }


def hourly_training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible groups' enriched hourly rows with calendar features and the holdout split."""
    return hourly_rows(inputs.enriched_panel(spark, source_dir))


def hourly_rows(enriched: DataFrame) -> DataFrame:
    """The same for any enriched panel."""
    elig = backtest.hourly_eligible(enriched).filter("hourly_eligible").select("group_id")
    rows = enriched.filter(F.col("consumption").isNotNull()).join(elig, "group_id", "left_semi").withColumns(hour_features(F.col("measured_at")))
    split = backtest.holdout_split(rows, ["group_id"], "measured_at")
    return split.select("group_id", F.lit("hourly").alias("grain"), F.col("measured_at").alias("t"),
                        models.feature_vector(models.HOURLY_FEATURES).alias("x"),
                        F.col("consumption").alias("y"), "split")


def future_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next 48 hours of every group with the inputs of its hourly model (x)."""
    return hours_after(inputs.enriched_panel(spark, source_dir))


def hours_after(enriched: DataFrame) -> DataFrame:
    """The same for any enriched panel."""
    grid = forecast.future_grid(enriched, forecast.next_hour_after(enriched), 48)
    profile = enriched.groupBy("group_id").agg(*[F.avg(c).alias(c) for c in WEATHER_PROFILE])
    return grid.join(profile, "group_id", "left").withColumn("x", models.feature_vector(models.HOURLY_FEATURES))


def daily_training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible groups' daily rows with calendar features; the first 80% of each group trains."""
    daily = inputs.daily_panel(spark, source_dir)
    elig = eligible(spark, source_dir).filter("daily_eligible").select("group_id")
    rows = daily.join(elig, "group_id", "left_semi").withColumns(hour_features(F.col("date").cast("timestamp")))
    split = backtest.holdout_split(rows, ["group_id"], "date")
    return split.select("group_id", F.lit("daily").alias("grain"), F.col("date").cast("timestamp").alias("t"),
                        models.feature_vector(models.DAILY_FEATURES).alias("x"),
                        F.col("daily_consumption").alias("y"), "split")


def eligible(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtest.eligible_series(inputs.consumption_panel(spark, source_dir), inputs.daily_panel(spark, source_dir))


def grain_models(spark: SparkSession, source_dir: str, grain: str, params: dict | None = None) -> DataFrame:
    """Train (or reuse) the stored models of one grain: a forecast trains only the models that it reads."""
    settings = {g: p for g, p in (params or {}).items() if g == grain}
    rows = {"hourly": hourly_training_rows, "daily": daily_training_rows}[grain]
    return inputs.stored(spark, f"{grain}_group_models", source_dir, MODEL_TABLES, lambda: models.train_per_series(rows(spark, source_dir), settings),
                         params=json.dumps(settings, sort_keys=True))


def model_table(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """The stored models of both grains, one per group and grain."""
    return grain_models(spark, source_dir, "hourly", params).unionByName(grain_models(spark, source_dir, "daily", params))


def train_group_models(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """One boosted-tree model per eligible group and grain, written as a model table.

    ``params`` maps a grain to its settings, such as the ones ``best_settings`` finds.
    """
    return model_table(spark, source_dir, params)


def forecast_48h(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """Each group's hourly model scored on the next 48 hours; groups without a model get 0.0.

    The forecast is written as a table and as the dashboard's file.
    """
    def build() -> DataFrame:
        hourly = grain_models(spark, source_dir, "hourly", params)
        return models.score_per_series(future_hours(spark, source_dir), hourly, ["group_id", "measured_at"])

    out = stored_forecast(spark, source_dir, "forecast_48h", build, params)
    exported(spark, source_dir, "forecast_48h.csv", out, "measured_at", params)
    return out


def stored_forecast(spark: SparkSession, source_dir: str, name: str, build, params: object) -> DataFrame:
    return inputs.stored(spark, name, source_dir, MODEL_TABLES, build, params=json.dumps(params, sort_keys=True))


def exported(spark: SparkSession, source_dir: str, file_name: str, forecasts: DataFrame, time_col: str, params: object) -> str:
    """Write a forecast as the dashboard's file of that name, unless that is done, and return its path."""
    key = inputs.fingerprint(spark, source_dir, *MODEL_TABLES) + json.dumps(params, sort_keys=True)
    path = f"{inputs.output_path(spark, 'published_forecasts', key)}/{file_name}"
    if not exists(spark, path):
        export_lines(spark, forecasts, path, time_col)
    return path


def forecast_12m(spark: SparkSession, source_dir: str, months: int = 12, params: dict | None = None) -> DataFrame:
    """Per group and month: the sum of the daily model's predictions over every day of the month.

    Starts with the month after the panel's last hour. The forecast is written
    as a table and as the dashboard's file.
    """
    def build() -> DataFrame:
        panel = inputs.consumption_panel(spark, source_dir)
        first = panel.agg(F.add_months(F.trunc(F.max("measured_at"), "month"), 1).alias("first"))
        days = panel.select("group_id").distinct().join(F.broadcast(first)).select("group_id", F.explode(F.sequence(
            "first", F.date_sub(F.add_months("first", months), 1))).alias("date"))
        grid = days.withColumns(hour_features(F.col("date").cast("timestamp"))).withColumn("x", models.feature_vector(models.DAILY_FEATURES))
        daily = grain_models(spark, source_dir, "daily", params)
        return models.score_per_series(grid, daily, ["group_id", "date"]).groupBy("group_id", F.trunc("date", "month").alias("month")).agg(
            F.count(F.lit(1)).cast("int").alias("days"), F.sum("forecast").alias("forecast"), F.bool_and("has_model").alias("has_model"))

    out = stored_forecast(spark, source_dir, "forecast_12m", build, [months, params])
    exported(spark, source_dir, "forecast_12m.csv", out, "month", [months, params])
    return out


def holdout_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual consumption (y) and the hourly model's prediction for every validation hour of an eligible group."""
    valid = hourly_training_rows(spark, source_dir).where("split = 'valid'")
    return models.score_per_series(valid, grain_models(spark, source_dir, "hourly"), ["group_id", "t", "y"])


def boosted_backtest_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout errors per group of the boosted hourly models next to those of the seasonal-profile predictor."""
    measures = ["mae", "rmse", "mape", "r2"]
    profile = profile_backtest_metrics(spark, source_dir).select("group_id", "n_valid", *[F.col(m).alias(f"profile_{m}") for m in measures])
    boosted = backtest.regression_metrics(holdout_predictions(spark, source_dir), "y", "forecast", ["group_id"]).select("group_id", *measures)
    return profile.join(boosted, "group_id", "left").select(
        "group_id", "n_valid", F.col("mae").isNotNull().alias("has_model"), *measures, *[f"profile_{m}" for m in measures])


def forecast_intervals(spark: SparkSession, source_dir: str, level: float = 0.9) -> DataFrame:
    """The 48-hour forecast with a range as wide as ``level`` of the group's holdout hours need."""
    def build() -> DataFrame:
        off = holdout_predictions(spark, source_dir).select("group_id", F.abs(F.col("y") - F.col("forecast")).alias("off"))
        share = off.withColumn("share", F.cume_dist().over(Window.partitionBy("group_id").orderBy("off")))
        margin = share.where(F.col("share") >= level).groupBy("group_id").agg(F.min("off").alias("margin"), F.min("share").alias("coverage"))
        return forecast_48h(spark, source_dir).join(margin, "group_id", "left").select(
            "group_id", "measured_at", "forecast", (F.col("forecast") - F.col("margin")).alias("lower"),
            (F.col("forecast") + F.col("margin")).alias("upper"), "coverage", "has_model")

    return stored_forecast(spark, source_dir, "forecast_intervals", build, level)


def explain_forecast_48h(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """How much each input raises or lowers every hour of a group's 48-hour forecast; written as a table.

    The values of an hour and the group's mean prediction over its training rows add up to the forecast.
    """
    def build() -> DataFrame:
        known = hourly_training_rows(spark, source_dir).where("split = 'train'").select("group_id", "t", "x", "split")
        future = future_hours(spark, source_dir).select("group_id", F.col("measured_at").alias("t"), "x", F.lit("future").alias("split"))
        return explain.explain_per_series(known.unionByName(future), grain_models(spark, source_dir, "hourly", params))

    return stored_forecast(spark, source_dir, "explained_forecast_48h", build, params)


def backtest_forecast_12m(spark: SparkSession, source_dir: str, min_days: int = 60, params: dict | None = None) -> DataFrame:
    """How accurate the 12-month forecast would have been from every past month start; written as a table."""
    def build() -> DataFrame:
        daily = inputs.daily_panel(spark, source_dir).withColumns(hour_features(F.col("date").cast("timestamp")))
        rows = daily.select("group_id", "date", models.feature_vector(models.DAILY_FEATURES).alias("x"), F.col("daily_consumption").alias("y"))
        return origins.backtest_months(rows, min_days, params)

    return inputs.stored(spark, "backtest_forecast_12m", source_dir, ["meter_readings", "customer_groups"], build,
                         params=json.dumps([min_days, params], sort_keys=True))


def trial_settings(n_trials: int, seed: int) -> list[dict]:
    """Seeded random draws from the boosting search space."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n_trials):
        out.append({
            "trial": i,
            "n_trees": int(rng.integers(200, 801)),
            "learning_rate": float(math.exp(rng.uniform(math.log(0.01), math.log(0.2)))),
            "max_depth": int(rng.integers(3, 11)),
            "max_leaves": int(rng.integers(31, 129)),
            "min_leaf": int(rng.integers(20, 201)),
            "subsample": float(rng.uniform(0.6, 1.0)),
            "colsample": float(rng.uniform(0.6, 1.0)),
            "l1": float(rng.uniform(0.0, 5.0)),
            "l2": float(rng.uniform(0.0, 10.0)),
            "seed": int(seed + i),
        })
    return out


def tune_hyperparameters(spark: SparkSession, source_dir: str, n_trials: int = 50, seed: int = 42, grain: str = "hourly") -> DataFrame:
    """Seeded parallel search of boosting settings on the holdout MAPE of the group with most rows.

    One row per trial with its settings, error and whether it is the best. Each
    trial is a task of its own that gets the series (one group's history) from a
    shuffle. The scored trials are written once.
    """
    trials = trial_settings(n_trials, seed)

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        trial = trials[int(pdf["trial"].iloc[0])]
        pdf = pdf.sort_values("t", kind="stable")
        train, valid = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "valid"]
        model = HistogramBooster(params=trial).fit(np.array(train["x"].tolist(), dtype=float), train["y"].to_numpy(float))
        error = mape(valid["y"].to_numpy(float), model.predict(np.array(valid["x"].tolist(), dtype=float)))
        return pd.DataFrame({"trial": [trial["trial"]], "settings": [json.dumps(trial)], "valid_mape": [error]})

    def build() -> DataFrame:
        rows = hourly_training_rows(spark, source_dir) if grain == "hourly" else daily_training_rows(spark, source_dir)
        largest = rows.groupBy("group_id").count().orderBy(F.desc("count"), "group_id").limit(1).select("group_id")
        series = rows.join(F.broadcast(largest), "group_id").withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(n_trials - 1))))
        scored = series.repartition(n_trials, "trial").groupBy("trial").applyInPandas(score, "trial int, settings string, valid_mape double")
        best = F.row_number().over(Window.orderBy("valid_mape", "trial")) == 1  # as many rows as trials
        return scored.select(F.lit(grain).alias("grain"), "trial", "settings", "valid_mape", best.alias("is_best"))

    return inputs.stored(spark, "tuning", source_dir, MODEL_TABLES, build, params=(grain, n_trials, seed))


def best_settings(spark: SparkSession, source_dir: str) -> dict[str, dict]:
    """The winning settings of both grains, for ``train_group_models`` and the forecasts."""
    trials = tune_hyperparameters(spark, source_dir).unionByName(tune_hyperparameters(spark, source_dir, grain="daily"))
    return {row["grain"]: json.loads(row["settings"]) for row in trials.where("is_best").collect()}


def publish_tuned_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tune both kinds of model, train every eligible group with the winners, and publish both dashboard files.

    Returns the values read back from the files, with the settings of each group's model.
    """
    settings = best_settings(spark, source_dir)
    out = []
    for file_name, grain, time_col, params, forecasts in (
        ("forecast_48h.csv", "hourly", "measured_at", settings, forecast_48h(spark, source_dir, settings)),
        ("forecast_12m.csv", "daily", "month", [12, settings], forecast_12m(spark, source_dir, params=settings)),
    ):
        path = exported(spark, source_dir, file_name, forecasts, time_col, params)
        published = explore.read_published_forecast(read_forecast_files(spark, path))
        known = forecasts.groupBy("group_id").agg(F.bool_and("has_model").alias("has_model"))
        text = F.lit(json.dumps(settings[grain], sort_keys=True) if grain in settings else None).cast("string")
        out.append(published.join(known, "group_id").select(
            F.lit(file_name).alias("file_name"), "group_id", "measured_at", "value", "has_model", F.when(F.col("has_model"), text).alias("settings")))
    return out[0].unionByName(out[1])


def save_and_load_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persist models with their feature lists and validation summary, reload, and check the reload.

    Returns the reloaded table with ``reload_matches``: whether the reloaded
    model predicts exactly what the stored one does on its own series' grid.
    """
    table = model_table(spark, source_dir)
    feats = F.when(F.col("grain") == "hourly", F.array(*[F.lit(c) for c in models.HOURLY_FEATURES])).otherwise(
        F.array(*[F.lit(c) for c in models.DAILY_FEATURES]))
    summary = table.groupBy("grain").agg(F.avg("valid_mape").alias("mean_valid_mape"),
                                         F.stddev_pop("valid_mape").alias("std_valid_mape"))
    bundle = table.withColumn("features", feats).join(summary, "grain", "left")
    path = inputs.output_path(spark, "model_bundle", inputs.fingerprint(spark, source_dir, "meter_readings",
                                                                       "customer_groups", "weather_obs"))
    write_table(bundle, path)
    loaded = spark.read.parquet(path)

    def check(pdf: pd.DataFrame) -> pd.DataFrame:
        h = np.arange(48)
        probe = np.column_stack([h % 24, h % 7, 1 + h % 12, h % 4, (h % 7 >= 5).astype(int), np.zeros(48),
                                 np.full(48, 5.0), np.full(48, 80.0), np.full(48, 0.1), np.full(48, 10.0),
                                 np.full(48, 1010.0)]).astype(float)
        ok = []
        for before, after, grain in zip(pdf["model_before"], pdf["model"], pdf["grain"]):
            x = probe if grain == "hourly" else probe[:, 1:6]
            m0, m1 = HistogramBooster.from_bytes(bytes(before)), HistogramBooster.from_bytes(bytes(after))
            ok.append(bool(np.array_equal(m0.predict(x), m1.predict(x))))
        return pdf.drop(columns=["model", "model_before"]).assign(reload_matches=ok)

    schema = ("grain string, group_id bigint, n_train bigint, n_valid bigint, valid_mape double, "
              "features array<string>, mean_valid_mape double, std_valid_mape double, reload_matches boolean")
    before = table.select("group_id", "grain", F.col("model").alias("model_before"))
    both = loaded.join(before, ["group_id", "grain"])
    return both.select("grain", "group_id", "n_train", "n_valid", "model", "valid_mape", "features",
                       "mean_valid_mape", "std_valid_mape", "model_before").mapInPandas(
        lambda it: (check(p) for p in it), schema)
