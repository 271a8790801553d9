"""End-to-end feature tables, the feature encoder and the training tables the models read."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.functions import calendar as cal
from loadcast.operators import aggregate, encoder, enrich, grid, prices, windows
from loadcast.operators.backtest import positions
from loadcast.plans import calendar_jobs, inputs
from loadcast.sources import is_complete, read_table, write_table

MODEL_TABLES = ["meter_readings", "customer_groups", "weather_obs"]
ALL_TABLES = ["meter_readings", "customer_groups", "spot_prices", "weather_obs", "grid_flows", "zone_prices",
              "locations"]
KEYS = ["group_id", "measured_at"]
HOURLY_DIM, DAILY_DIM = 8, 12
KEY_COLUMNS = {"group_id", "measured_at", "date", "day", "year"}
CATEGORICAL = {"customer_type", "region", "season", "is_weekend", "is_holiday", "hour", "day_of_week", "month"}
NUMBERS = ("double", "integer", "long", "float")


def latitudes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latitude of every weather location."""
    places = read_table(spark, source_dir, "locations").where("kind = 'weather' and name is not null")
    return places.groupBy(F.col("name").alias("city_key")).agg(F.avg("lat").alias("latitude"))


def _hourly_build(spark: SparkSession, source_dir: str, panel: DataFrame) -> DataFrame:
    """Hourly features of ``panel``, the panel with its weather; further columns of it stay.

    The windows come first: their exchange then moves the panel's few columns, not every feature.
    """
    feats = {**windows.lag_columns("consumption", [1, 7, 14, 30], ["group_id"], "measured_at"),
             **windows.rolling_columns("consumption", [7, 14, 30], ["group_id"], "measured_at", include_current=False)}
    e = enrich.attach_dimension(panel.withColumns(feats), inputs.group_dimension(spark, source_dir))
    e = enrich.attach_hourly(e, inputs.spot(spark, source_dir))
    balance = grid.grid_daily_balance(read_table(spark, source_dir, "grid_flows"))
    zone = prices.zone_price_features(read_table(spark, source_dir, "zone_prices")).select(
        F.col("price_date").alias("date"), "elec_price_finland", "elec_price_nordic_avg", "price_fi_vs_nordic")
    e = enrich.attach_daily(enrich.attach_daily(e, balance), zone)
    t = F.col("measured_at")
    parts = cal.calendar_parts(t)
    e = e.withColumns(parts).withColumns(cal.calendar_flags(t)).withColumns(cal.cyclical_encoding(t))
    e = e.join(latitudes(spark, source_dir), "city_key", "left").withColumn(
        "daylight_hours", cal.daylight_hours(t, F.coalesce("latitude", F.lit(cal.DEFAULT_LATITUDE)))).drop("latitude")
    e = e.withColumns({"season": cal.season(t), **cal.special_periods(t), "is_holiday": cal.holiday_flag(t),
                       "week_of_heating_season": cal.week_of_season(t), **cal.degree_days(F.col("temp"))})
    return e.select(*[c for c in e.columns if c not in feats], *feats)


def hourly_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.stored(spark, "hourly_features", source_dir, ALL_TABLES, lambda: _hourly_build(spark, source_dir, inputs.enriched_panel(spark, source_dir)))


def build_hourly_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel with groups, prices, weather and daily sources, plus calendar, lag, rolling and seasonal features.

    Lags and rolling statistics share one window ordering per group, so they
    cost one exchange and one sort; every calendar feature is a projection.
    Statistics of consumption end before the row's own hour.
    """
    return hourly_feature_table(spark, source_dir)


def _daily_build(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = aggregate.daily_summary(inputs.enriched_panel(spark, source_dir), inputs.spot(spark, source_dir))
    w = Window.orderBy("date")
    d = summary.withColumns({
        **{f"consumption_lag_{n}": F.lag("consumption_daily", n).over(w) for n in (1, 7, 14, 30, 365)},
        **{f"price_lag_{n}": F.lag("price_finland_daily", n).over(w) for n in (1, 7)},
        **{f"temperature_lag_{n}": F.lag("temperature_mean_daily", n).over(w) for n in (1, 7)},
        "consumption_mean_7d": F.avg("consumption_daily").over(w.rowsBetween(-7, -1)),
        "consumption_std_7d": F.stddev_samp("consumption_daily").over(w.rowsBetween(-7, -1)),
        "consumption_mean_30d": F.avg("consumption_daily").over(w.rowsBetween(-30, -1)),
        "consumption_std_30d": F.stddev_samp("consumption_daily").over(w.rowsBetween(-30, -1)),
        "price_mean_7d": F.avg("price_finland_daily").over(w.rowsBetween(-6, 0)),
        "wet_days_7": F.count_if(F.col("precipitation_total_daily") > 0).over(w.rowsBetween(-6, 0)),
        "temperature_range_daily": F.col("temperature_max_daily") - F.col("temperature_min_daily"),
    })
    d = windows.add_rolling_slope(d.withColumn("_k", F.lit(0)), "consumption_daily", "consumption_trend_30",
                                  ["_k"], "date").drop("_k")
    d = d.withColumn("consumption_trend_30", F.lag("consumption_trend_30").over(w))
    latitude = latitudes(spark, source_dir).agg(F.avg("latitude")).first()[0] or cal.DEFAULT_LATITUDE
    first = d.agg(F.min("date")).first()[0]
    d = d.withColumns({
        "days_since_start": F.datediff("date", F.lit(first)),
        "consumption_vs_year_mean": F.col("consumption_daily") - F.avg("consumption_daily").over(
            Window.partitionBy(F.year("date"))),
        "is_holiday": cal.holiday_flag(F.col("date")),
        "daylight_hours": cal.daylight_hours(F.col("date"), latitude),
        **cal.degree_days(F.col("temperature_mean_daily")),
        **cal.fourier_terms(F.col("date")),
    })
    d = d.withColumn("daylight_change", F.col("daylight_hours") - F.lag("daylight_hours").over(w))
    nxt = calendar_jobs.days_to_next_event(d.select("date", "is_holiday"), "is_holiday")
    d = d.join(F.broadcast(nxt), "date", "left")
    hourly = inputs.enriched_panel(spark, source_dir).select(*KEYS, "consumption")
    return enrich.attach_daily(hourly, d)


def daily_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ["meter_readings", "customer_groups", "spot_prices", "weather_obs", "locations"]
    return inputs.stored(spark, "daily_features", source_dir, tables, lambda: _daily_build(spark, source_dir))


def build_daily_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily features over all groups (summary, lags, rolling, trend, holidays, daylight, degree days) on hourly rows.

    The daily table has one row per date, so its unpartitioned windows are
    bounded by the calendar; it is broadcast back onto the hourly rows.
    """
    return daily_feature_table(spark, source_dir)


def feature_leak_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Role of every hourly feature column, and whether it reveals current or later consumption.

    The table is built a second time from a panel whose consumption differs from
    a certain hour on, after 80 % of all hours. ``changed_rows`` counts the rows
    up to that hour in which a column differs; only a column without any is an input.
    The second build carries the first one's rows along, so the two need no join.
    """
    def build() -> DataFrame:
        panel, table = inputs.enriched_panel(spark, source_dir), hourly_feature_table(spark, source_dir)
        hours = positions(panel, "measured_at")  # as many rows as the calendar has hours
        turn = hours.join(F.broadcast(hours.agg(F.floor(F.lit(0.8) * F.count(F.lit(1))).alias("at")))).where("pos = at").select(F.col("measured_at").alias("turn"))
        t, turned = F.col("measured_at"), F.col("turn")
        altered = table.join(F.broadcast(turn)).withColumns({
            "as_is": F.when(t <= turned, F.struct(*table.columns)),
            "consumption": F.when(t >= turned, 1 + 2 * F.abs("consumption")).otherwise(F.col("consumption"))})
        both = _hourly_build(spark, source_dir, altered.select(*panel.columns, "as_is")).where("as_is is not null")

        def changed(field) -> Column:
            a, b = F.col(f"as_is.{field.name}"), F.col(field.name)
            same = a.eqNullSafe(b)
            if field.dataType.typeName() == "double":
                same = same | F.coalesce(F.abs(a - b) <= 1e-9 * (1 + F.greatest(F.abs(a), F.abs(b))), F.lit(False))
            return F.lit(0).cast("long") if field.name in KEYS else F.count_if(~same)

        def role(field) -> str:
            if field.name in KEY_COLUMNS:
                return "key"
            if field.name == "consumption":
                return "target"
            return "categorical" if field.name in CATEGORICAL else "text" if field.dataType.typeName() == "string" else "numeric"

        fields = table.schema.fields
        counts = both.agg(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(role(f)).alias("role"), changed(f).alias("changed_rows")) for f in fields]).alias("columns"))
        return counts.select(F.inline("columns")).withColumn("is_input", F.col("role").isin("categorical", "numeric") & (F.col("changed_rows") == 0))

    return inputs.stored(spark, "feature_leak_audit", source_dir, ALL_TABLES, build)


def model_inputs(spark: SparkSession, source_dir: str) -> list[str]:
    """Number columns of the hourly feature table that a model may learn from: those that pass the leak audit."""
    passed = {r["column_name"] for r in feature_leak_audit(spark, source_dir).where("is_input").collect()}
    return [f.name for f in hourly_feature_table(spark, source_dir).schema.fields if f.dataType.typeName() in NUMBERS and f.name in passed]


def with_split(spark: SparkSession, source_dir: str, table: DataFrame) -> DataFrame:
    """``table`` with its ``split``: train for the first 80 % of a group's hours with consumption, valid for the rest, NULL without consumption.

    Only the last training hour of each group is worked out and stored; the table itself is not shuffled.
    """
    def build() -> DataFrame:
        known = inputs.enriched_panel(spark, source_dir).where("consumption is not null").select(*KEYS)
        place = F.count(F.lit(1)).over(Window.partitionBy("group_id").orderBy("measured_at"))
        n = F.count(F.lit(1)).over(Window.partitionBy("group_id"))
        return known.withColumn("trains", place <= F.floor(F.lit(0.8) * n)).where("trains").groupBy("group_id").agg(F.max("measured_at").alias("last_train"))

    ends = inputs.stored(spark, "training_ends", source_dir, MODEL_TABLES, build)
    part = F.when(F.col("measured_at") <= F.col("last_train"), "train").otherwise("valid")
    return table.join(F.broadcast(ends), "group_id", "left").withColumn(
        "split", F.when(F.col("consumption").isNotNull(), part)).drop("last_train")


def trained_encoder(spark: SparkSession, source_dir: str, grain: str, epochs: int = 30, seed: int = 42) -> tuple[encoder.Encoder, DataFrame]:
    """The encoder of a grain and the history of its training, from storage or trained on all training rows.

    Both encoders learn from the hourly feature rows; the daily one is wider, since its latents are averaged over a day.
    """
    path = inputs.output_path(spark, f"encoder_{grain}", inputs.fingerprint(spark, source_dir, *ALL_TABLES), epochs, seed)
    if not is_complete(spark, path + "_history"):
        table = hourly_feature_table(spark, source_dir)
        train = with_split(spark, source_dir, table).where("split = 'train'")
        start = encoder.start_encoder(train, model_inputs(spark, source_dir), HOURLY_DIM if grain == "hourly" else DAILY_DIM, seed=seed)
        rows = encoder_rows(spark, source_dir, start.cols)
        model, history = encoder.fit_encoder(rows.where("split = 'train'"), start, epochs, seed=seed)
        arrays = {"centre": model.centre, "scale": model.scale, "axes": model.axes, **{f"layer_{i}": w for i, w in enumerate(model.layers)}}
        write_table(spark.createDataFrame(
            [(name, model.cols, list(a.shape), a.ravel().tolist()) for name, a in arrays.items()],
            "name string, cols array<string>, shape array<int>, numbers array<double>"), path)
        write_table(spark.createDataFrame([(grain, *h) for h in history], "grain string, epoch int, loss double, rows long"), path + "_history")
    stored = {r["name"]: r for r in spark.read.parquet(path).collect()}
    arrays = {name: np.array(r["numbers"]).reshape(r["shape"]) for name, r in stored.items()}
    model = encoder.Encoder(list(stored["axes"]["cols"]), arrays["centre"], arrays["scale"], arrays["axes"], [arrays[f"layer_{i}"] for i in range(8)])
    return model, spark.read.parquet(path + "_history")


def encoder_rows(spark: SparkSession, source_dir: str, cols: list[str]) -> DataFrame:
    """Inputs (x) and split of every row with consumption, read from the stored features without a copy of them."""
    return with_split(spark, source_dir, hourly_feature_table(spark, source_dir)).where("split is not null").select(encoder.inputs_of(cols).alias("x"), "split")


def train_feature_encoder(spark: SparkSession, source_dir: str, epochs: int = 30) -> DataFrame:
    """Train the hourly (8-dimensional) and daily (12-dimensional) encoders; return their loss history."""
    return trained_encoder(spark, source_dir, "hourly", epochs)[1].unionByName(trained_encoder(spark, source_dir, "daily", epochs)[1])


def encoder_reconstruction_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each encoder restores held-out rows, next to principal components of the same number.

    ``trained`` tells whether the encoder is at least as good as the components.
    """
    out = []
    for name, grain in (("ae_h", "hourly"), ("ae_d", "daily")):
        model, _ = trained_encoder(spark, source_dir, grain)
        rows = encoder_rows(spark, source_dir, model.cols)
        n_valid, own, components, mean = encoder.reconstruction_errors(rows.where("split = 'valid'"), model)
        n_train = rows.where("split = 'train'").count()
        out.append((name, HOURLY_DIM if grain == "hourly" else DAILY_DIM, len(model.cols), n_train, n_valid, own, components, mean, own <= components))
    return spark.createDataFrame(out, "encoder string, n_latents int, n_features int, n_train long, n_valid long, "
                                      "encoder_mse double, pca_mse double, mean_mse double, trained boolean")


def encode_latents(spark: SparkSession, source_dir: str, grain: str = "hourly") -> DataFrame:
    """Every hourly feature row with the encoder's latent columns ae_h_1..8 (or ae_d_1..12) appended."""
    model, _ = trained_encoder(spark, source_dir, grain)
    return encoder.encode(hourly_feature_table(spark, source_dir), model, "ae_h" if grain == "hourly" else "ae_d")


def hourly_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys, group attributes, calendar columns, hourly latents and the target, per group and hour; written as a table."""
    cols = [*KEYS, "date", "customer_type", "region", "year", "month", "hour", "day_of_week", "season", "is_weekend", "is_holiday"]
    return inputs.stored(
        spark, "hourly_training_table", source_dir, ALL_TABLES,
        lambda: encode_latents(spark, source_dir).select(
            *cols, *[f"ae_h_{i + 1}" for i in range(HOURLY_DIM)], F.col("consumption").alias("hourly_consumption")))


def daily_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per group and day: mean daily latents, calendar columns and the summed daily target; written as a table."""
    names = [f"ae_d_{i + 1}" for i in range(DAILY_DIM)]

    def build() -> DataFrame:
        daily = encode_latents(spark, source_dir, "daily").groupBy("group_id", F.to_date("measured_at").alias("date")).agg(
            *[F.avg(n).alias(n) for n in names], F.coalesce(F.sum("consumption"), F.lit(0.0)).alias("daily_consumption"))
        d = F.col("date")
        dim = inputs.group_dimension(spark, source_dir).select("group_id", "customer_type", "region")
        return daily.join(dim, "group_id", "left").select(
            "group_id", "date", "customer_type", "region", F.month(d).alias("month"), cal.weekday0(d).alias("day_of_week"),
            cal.season(d).alias("season"), (cal.weekday0(d) >= 5).cast("int").alias("is_weekend"), cal.holiday_flag(d).alias("is_holiday"),
            *names, "daily_consumption")

    return inputs.stored(spark, "daily_training_table", source_dir, ALL_TABLES, build)
