"""Delay prediction from route, stop, planned hour and weekday.

Both models train on events up to a cut-off date and score the later ones.
Events are first reduced to the latest row per (service_date, trip, stop).

* ``severe_delay_classifier`` -- logistic regression on hashed route, stop,
  hour and weekday (Spark ML), giving the chance that an arrival is more than
  five minutes late.  Hashing needs no list of all stops on the driver.
* ``delay_minutes_regressor`` -- conditional medians with back-off: the
  median training delay of the arrival's (route, hour) cell when it holds
  enough training events, else of its route, else of all training events.
  Medians minimise absolute error, which suits the long right tail of
  delays; every level is one exact-percentile aggregation.  The support a
  cell needs is chosen on the last training week held out (route medians
  alone are one of the candidates), then the medians are refitted on all
  training rows.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.service_time import service_hour
from delayscope.operators.quality import latest_per_key
from delayscope.session import new_work_path

TRAIN_UNTIL = "2025-11-23"
FEATURES = ("route_id", "stop_id", "hour", "weekday")
HASHED_FEATURES = 1 << 18


def model_events(delays: DataFrame) -> DataFrame:
    """Latest row per call and date, with a delay, and the model features."""
    latest = latest_per_key(delays).where(F.col("delay_min").isNotNull())
    return latest.select(
        "service_date", "trip_id", "stop_id", "route_id", "delay_min",
        service_hour("planned_arrival").alias("hour"),
        ((F.dayofweek("service_date") + 5) % 7 + 1).alias("weekday"),
    )


def split_by_date(events: DataFrame, train_until: str = TRAIN_UNTIL) -> tuple[DataFrame, DataFrame]:
    cut = F.to_date(F.lit(train_until))
    return events.where(F.col("service_date") <= cut), events.where(F.col("service_date") > cut)


def _categorical(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(f"_{c}") for c in FEATURES]
    )


def severe_delay_classifier(
    delays: DataFrame, train_until: str = TRAIN_UNTIL, reg_param: float = 1e-4, max_iter: int = 30
) -> DataFrame:
    """p_severe for every test arrival from a model fitted on training rows."""
    train, test = split_by_date(model_events(delays), train_until)
    train = _categorical(train).withColumn("label", (F.col("delay_min") > 5).cast("double"))
    test = _categorical(test)
    hasher = FeatureHasher(inputCols=[f"_{c}" for c in FEATURES], outputCol="features", numFeatures=HASHED_FEATURES)
    # On such features the ranking quality stops improving after about 30
    # L-BFGS iterations (each one a pass over the training rows).
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, standardization=False)
    # Fitting reads the training rows once per iteration; they are kept for
    # the (eager) fit only and released right after.
    train = hasher.transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = lr.fit(train)
    finally:
        train.unpersist()
    # A fitted model holds its session, which cannot be sent to executors once
    # any query of it was observed; a stored one holds the coefficients only.
    path = new_work_path(delays.sparkSession, "severe_delay_classifier")
    fitted.save(path)
    model = LogisticRegressionModel.load(path)
    scored = model.transform(hasher.transform(test))
    return scored.select(
        "service_date", "trip_id", "stop_id", vector_to_array("probability").getItem(1).alias("p_severe")
    )


# A (route, hour) cell needs this many training events to be considered.
MIN_CELL_EVENTS = 30
VALIDATION_DAYS = 7
FAMILY_ERROR = 0.05


def _medians(train: DataFrame, keys: list[str], name: str) -> DataFrame:
    return train.groupBy(*keys).agg(F.percentile("delay_min", 0.5).alias(name), F.count(F.lit(1)).alias(f"{name}_n"))


def _with_medians(rows: DataFrame, train: DataFrame) -> DataFrame:
    cell = _medians(train, ["route_id", "hour"], "_cell")
    route = _medians(train, ["route_id"], "_route")
    keyed = rows.join(cell, [rows.route_id.eqNullSafe(cell.route_id), rows.hour.eqNullSafe(cell.hour)], "left").select(
        rows["*"], "_cell", "_cell_n"
    )
    return keyed.join(route, keyed.route_id.eqNullSafe(route.route_id), "left").select(keyed["*"], "_route")


def helpful_cells(train: DataFrame, train_until: str) -> DataFrame:
    """(route, hour) cells whose own median beat the route median on held-out data.

    Medians are fitted on the training weeks before the last one and compared
    on the last training week; only cells with a positive absolute-error gain
    there keep their own median.
    """
    cut = F.date_sub(F.to_date(F.lit(train_until)), VALIDATION_DAYS)
    fit, held = train.where(F.col("service_date") <= cut), train.where(F.col("service_date") > cut)
    keyed = _with_medians(held, fit).where((F.col("_cell_n") >= MIN_CELL_EVENTS) & F.col("_route").isNotNull())
    gain = F.abs(F.col("delay_min") - F.col("_route")) - F.abs(F.col("delay_min") - F.col("_cell"))
    per_cell = keyed.groupBy("route_id", "hour").agg(
        F.avg(gain).alias("_mean"), F.stddev_samp(gain).alias("_sd"), F.count(F.lit(1)).alias("_n")
    )
    # Keep a cell only when its held-out gain is significant after a
    # Bonferroni correction over all candidate cells (one-sided test at
    # level FAMILY_ERROR), so noise in some of many cells is not learned.
    per_cell = per_cell.persist()
    z = NormalDist().inv_cdf(1.0 - FAMILY_ERROR / max(per_cell.count(), 1))
    significant = (F.col("_n") >= 2) & (F.col("_mean") > F.lit(z) * F.col("_sd") / F.sqrt(F.col("_n")))
    return per_cell.where(significant).select("route_id", "hour", F.lit(True).alias("_use_cell"))


def delay_minutes_regressor(delays: DataFrame, train_until: str = TRAIN_UNTIL) -> DataFrame:
    """predicted_delay_min for every test arrival (back-off conditional medians)."""
    train, test = split_by_date(model_events(delays), train_until)
    chosen = helpful_cells(train, train_until)
    overall = train.select(F.percentile("delay_min", 0.5)).scalar()
    keyed = _with_medians(test, train)
    keyed = keyed.join(chosen, [keyed.route_id.eqNullSafe(chosen.route_id), keyed.hour.eqNullSafe(chosen.hour)], "left").select(
        keyed["*"], "_use_cell"
    )
    prediction = (
        F.when(F.col("_use_cell") & (F.col("_cell_n") >= MIN_CELL_EVENTS), F.col("_cell"))
        .when(F.col("_route").isNotNull(), F.col("_route"))
        .otherwise(overall)
    )
    return keyed.select("service_date", "trip_id", "stop_id", prediction.cast("double").alias("predicted_delay_min"))


def route_baseline_scores(delays: DataFrame, train_until: str = TRAIN_UNTIL) -> DataFrame:
    """Comparison scores: each route's training severe share and median delay."""
    train, test = split_by_date(model_events(delays), train_until)
    per_route = train.groupBy("route_id").agg(
        F.avg((F.col("delay_min") > 5).cast("double")).alias("baseline_p"),
        F.percentile("delay_min", 0.5).alias("baseline_median"),
    )
    overall = train.agg(F.avg((F.col("delay_min") > 5).cast("double")).alias("p"), F.percentile("delay_min", 0.5).alias("m"))
    o = overall.select(F.struct("p", "m")).scalar()
    joined = test.join(per_route, test.route_id.eqNullSafe(per_route.route_id), "left").select(test["*"], "baseline_p", "baseline_median")
    return joined.select(
        "service_date", "trip_id", "stop_id", "delay_min",
        F.coalesce("baseline_p", o.getField("p")).alias("baseline_p"),
        F.coalesce("baseline_median", o.getField("m")).alias("baseline_median"),
    )
