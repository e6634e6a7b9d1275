"""Model jobs over model-input readings: windows, training, scoring, fine-tuning, adaptation.

Rows of ``sim_readings`` are split by position in (link, lane, date) order: the first 70%
train, the next 20% validate, the rest test; windows are cut inside each split. The three
measures are standardised by the training rows' mean and population deviation.

Trained weights are stored as a table (one row per tensor) under the job's output folder
and reused by the scoring jobs; they are trained on first use.
"""

from __future__ import annotations

import hashlib

from lanewatch.session import checkpoint_dir

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.model import network as N
from lanewatch.operators import adapt as A
from lanewatch.operators import detect as D
from lanewatch.operators import drift as R
from lanewatch.operators import model_ops as MO
from lanewatch.operators import training as T
from lanewatch.operators import windows as W
from lanewatch.plans.common import persist_table
from lanewatch.plans.drift_jobs import q_values_by_episode_job
from lanewatch.plans.window_jobs import ORDER_COLS, model_rows
from lanewatch.session import output_dir, path_exists
from lanewatch.sources.versions import POINTER, publish, read_current

CFG = N.Config()
EPOCHS = 10
SEED = 0

# Models that one job trains side by side and averages. The number changes the weights, so it
# follows neither the cluster nor the data.
AVERAGED_SHARDS = 8


def split_rows(spark: SparkSession, data_dir: str, train: float = 0.7, validation: float = 0.2) -> DataFrame:
    """Model-input rows with a positional split and standardised measures."""
    rows = model_rows(spark, data_dir)
    indexed, n = W.series_order_index(rows, order_by=ORDER_COLS)
    checkpoint_dir(spark)
    indexed = indexed.checkpoint()
    n_train, n_val = int(n * train), int(n * validation)
    split = (
        F.when(F.col("_g") < n_train, F.lit("train"))
        .when(F.col("_g") < n_train + n_val, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    indexed = indexed.withColumn("split", split)
    return standardize_measures(indexed, feature_stats(indexed.where(F.col("split") == "train")))


def feature_stats(train_rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each measure over the training rows."""
    stats = train_rows.agg(
        *[F.avg(c).alias(f"m_{c}") for c in W.MEASURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in W.MEASURES]
    ).first()
    return {c: (stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0) for c in W.MEASURES}


def standardize_measures(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z-score the measures (a zero deviation only centres them).

    A missing measure is imputed at the training mean (z = 0), so one gap does not turn
    every window containing it into NaN.
    """
    return df.withColumns({
        c: F.coalesce((F.col(c) - F.lit(m)) / F.lit(s if s > 0 else 1.0), F.lit(0.0)).cast("float")
        for c, (m, s) in stats.items()
    })


def model_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of every split: link_id, lane, split, ts (last row), key, x, label."""
    rows = split_rows(spark, data_dir)
    win = W.sliding_windows(rows, keys=("link_id", "lane", "split"), order_by=ORDER_COLS)
    return win.select(
        "link_id", "lane", "split", F.col("end_ts").alias("ts"),
        F.xxhash64("link_id", "lane", "split", "window").alias("key"), "x", "label",
    )


def _weights_dir(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark, 'train_reconstruction_model')}/{tag}"


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_windows(spark, data_dir).where(F.col("split") == "train")


def trained_weights(spark: SparkSession, data_dir: str) -> dict[str, np.ndarray]:
    """The stored model for ``data_dir``, training (and storing) it on first use."""
    where = _weights_dir(spark, data_dir)
    if not path_exists(spark, f"{where}/loss_stats/{POINTER}"):
        train_reconstruction_model_job(spark, data_dir)
    return MO.params_from_frame(read_current(spark, f"{where}/weights"))


def loss_reference(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    """Mean and deviation of the stored model's epoch losses."""
    return R.collect_stats(read_current(spark, f"{_weights_dir(spark, data_dir)}/loss_stats"))


def train_reconstruction_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one autoencoder for all lanes; write weights, the batch loss log and loss
    statistics; return the batch loss log."""
    params, log = T.fit_model(training_windows(spark, data_dir), CFG, EPOCHS, seed=SEED)
    where = _weights_dir(spark, data_dir)
    publish(MO.weights_frame(spark, params), f"{where}/weights")
    stored = publish(log, f"{where}/loss_log")
    publish(R.loss_statistics(R.epoch_losses(stored)), f"{where}/loss_stats")
    return stored


def fit_model_distributed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models trained side by side and averaged after each epoch; returns the epoch loss log
    (epoch, loss, n_batches)."""
    _, log = MO.fit_by_averaging(
        training_windows(spark, data_dir), CFG, EPOCHS, n_shards=AVERAGED_SHARDS, seed=SEED
    )
    return R.epoch_losses(log.checkpoint())


def reconstruct_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model's 30 x 8 reconstruction of every window."""
    params = trained_weights(spark, data_dir)
    return MO.reconstruct(model_windows(spark, data_dir).drop("label"), params, CFG)


def scored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    params = trained_weights(spark, data_dir)
    return MO.score_windows(model_windows(spark, data_dir), params, CFG)


def score_windows_with_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction error and the six window means of every window, one model pass."""
    return scored_windows(spark, data_dir).drop("key")


def _batches_of(spark: SparkSession, data_dir: str) -> DataFrame:
    val = model_windows(spark, data_dir).where(F.col("split") == "validation")
    return val.join(R.assign_batches(val, seed=42, key="key"), "key")


def fine_tune_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune each scope on the validation windows (fresh optimiser per batch); returns
    the per-batch loss log of every scope and the validation loss after it."""
    params = trained_weights(spark, data_dir)
    val = model_windows(spark, data_dir).where(F.col("split") == "validation").checkpoint()
    out = None
    for scope in R.ACTIONS:
        tuned, log = T.fine_tune(val, params, scope, CFG)
        scored = MO.score_windows(val, tuned, CFG)
        after = scored.agg(F.avg(D.clean_error()).alias("loss_after_scope")).first()[0]
        log = log.withColumn("scope", F.lit(scope)).withColumn("validation_loss_after", F.lit(after))
        out = log if out is None else out.unionByName(log)
    return out


def trial_actions_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each validation batch's loss before and after the fine-tuning action chosen for it.

    The action follows from the batch's drift state, the Q-table learned from the trial log and
    the exploration rate.
    """
    params, (mean, std) = trained_weights(spark, data_dir), loss_reference(spark, data_dir)
    batches = _batches_of(spark, data_dir).drop("label").checkpoint()
    losses = A.trial_actions(batches.withColumn("action", F.lit(R.ACTIONS[0])), params, CFG).select(
        F.col("batch_id").alias("step"), F.col("batch_id").alias("g"),
        R.drift_state(F.col("loss_before"), mean, std).alias("state"),
    ).checkpoint()
    chosen = R.choose_actions(losses, q_values_by_episode_job(spark, data_dir), losses.count(), seed)
    chosen = chosen.select(F.col("step").alias("batch_id"), "action")
    return A.trial_actions(batches.join(chosen, "batch_id"), params, CFG)


def adapt_model_to_drift_job(spark: SparkSession, data_dir: str, episodes: int = 100,
                             n_shards: int = AVERAGED_SHARDS) -> DataFrame:
    """Q-learning adaptation on validation batches; writes the best episode's weights and
    their batch losses, the Q-table and the transition log; returns the Q-table."""
    params = trained_weights(spark, data_dir)
    mean, std = loss_reference(spark, data_dir)
    checkpoint_dir(spark)
    val = model_windows(spark, data_dir).where(F.col("split") == "validation").checkpoint()
    best, q, log, _, losses = A.adapt_model(val, params, mean, std, CFG, episodes=episodes, n_shards=n_shards)
    job = "adapt_model_to_drift"
    persist_table(MO.weights_frame(spark, best), job, "weights")
    persist_table(losses, job, "batch_losses")
    persist_table(log, job, "transitions")
    return persist_table(q, job, "q_table")
