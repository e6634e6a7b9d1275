"""Drift states, rewards and tabular Q-learning over fine-tuning trial logs.

A trial measures a validation batch's loss, applies a fine-tuning action and measures the
loss again. Losses are binned into drift states against the training loss statistics; the
reward is the loss drop in units of the training deviation.

Only the loss statistics (two numbers) and the 16 Q-values ever reach the Spark driver.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.operators.ordering import GlobalOrder, global_index, hash_order_key
from lanewatch.session import checkpoint_dir, delete_own_path

# Drift states, from below the training mean to beyond three deviations, in order.
STATES = ("NI_0", "0_1.5", "1.5_3", "3_PI")
# Fine-tuning actions, in order: nothing, encoder layers, last linear map, all weights.
ACTIONS = ("FT_NONE", "FT_ENC", "FT_DEC", "FT_ALL")
ALPHA = 0.2
GAMMA = 0.9
EPS_START = 0.3
EPS_END = 0.05
EPS_K = 3.0
MIN_STD = 1e-12
BATCH_SIZE = 32


# -- training loss statistics ---------------------------------------------------------------

def epoch_losses(loss_log: DataFrame) -> DataFrame:
    """Per epoch: the unweighted mean of its batch losses (a short batch counts in full)."""
    return loss_log.groupBy("epoch").agg(
        F.avg("loss").alias("loss"), F.count(F.lit(1)).alias("n_batches")
    )


def loss_statistics(epochs: DataFrame) -> DataFrame:
    """One row: mean and population deviation across epoch losses (deviation >= 1e-12)."""
    std = F.stddev_pop("loss")
    return epochs.agg(
        F.avg("loss").alias("mean"),
        F.when(F.coalesce(std, F.lit(0.0)) <= 0, F.lit(MIN_STD)).otherwise(std).alias("std"),
    )


def collect_stats(stats: DataFrame) -> tuple[float, float]:
    """The (mean, std) pair of a one-row statistics table, as driver-side numbers."""
    row = stats.first()
    std = row["std"] if row["std"] is not None and row["std"] > 0 else MIN_STD
    return float(row["mean"]), float(std)


def training_loss_summary(loss_log: DataFrame) -> DataFrame:
    """Per epoch: loss, change from the previous epoch, and z against the drift reference."""
    epochs = epoch_losses(loss_log)
    mean, std = collect_stats(loss_statistics(epochs))
    w = Window.orderBy("epoch")  # one row per epoch: a handful of rows
    return epochs.select(
        "epoch",
        "loss",
        (F.col("loss") - F.lag("loss").over(w)).alias("change"),
        ((F.col("loss") - F.lit(mean)) / F.lit(std)).alias("z"),
    )


# -- states and rewards -----------------------------------------------------------------------

def drift_state(loss: Column, mean: float, std: float) -> Column:
    """Bin a loss: < mean, < mean + 1.5 std, < mean + 3 std, otherwise beyond."""
    std = std if std > 0 else MIN_STD
    return (
        F.when(loss < F.lit(mean), F.lit(STATES[0]))
        .when(loss < F.lit(mean + 1.5 * std), F.lit(STATES[1]))
        .when(loss < F.lit(mean + 3.0 * std), F.lit(STATES[2]))
        .otherwise(F.lit(STATES[3]))
    )


def transition_rewards(trials: DataFrame, mean: float, std: float, allow_negative: bool = True) -> DataFrame:
    """State, reward and next state of every trial."""
    reward = (F.col("loss_before") - F.col("loss_after")) / F.lit(std)
    if not allow_negative:
        reward = F.greatest(reward, F.lit(0.0))
    return trials.select(
        "episode",
        "step",
        drift_state(F.col("loss_before"), mean, std).alias("state"),
        "action",
        reward.alias("reward"),
        drift_state(F.col("loss_after"), mean, std).alias("next_state"),
    )


def episode_returns(transitions: DataFrame) -> DataFrame:
    """Total reward and number of steps of each episode."""
    return transitions.groupBy("episode").agg(
        F.sum("reward").alias("total_reward"), F.count(F.lit(1)).alias("n_steps")
    )


def best_episode(returns: DataFrame) -> DataFrame:
    """The episode with the largest total reward; the earliest wins ties (one aggregate)."""
    best = F.max_by(F.struct("episode", "total_reward"), F.struct("total_reward", -F.col("episode")))
    return returns.agg(best.alias("b")).select("b.episode", "b.total_reward")


# -- exploration ----------------------------------------------------------------------------

def epsilon_expr(g: Column, total_steps: int, schedule: str = "exp", epsilon: float = 0.2,
                 start: float = EPS_START, end: float = EPS_END, k: float = EPS_K) -> Column:
    """Exploration rate at global step ``g`` of ``total_steps``.

    ``exp``: end + (start - end) exp(-k u); ``linear``: end + (start - end)(1 - u);
    ``constant``: epsilon; with u = clamp(g, 0, T - 1) / max(T - 1, 1), clamped to [end, start].
    """
    name = schedule.lower()
    t = max(int(total_steps), 1)
    u = F.least(F.greatest(g, F.lit(0)), F.lit(t - 1)).cast("double") / F.lit(max(t - 1, 1))
    if name in ("exp", "exponential"):
        eps = F.lit(end) + F.lit(start - end) * F.exp(-F.lit(k) * u)
    elif name == "linear":
        eps = F.lit(end) + F.lit(start - end) * (F.lit(1.0) - u)
    elif name == "constant":
        return F.lit(float(epsilon))
    else:
        raise ValueError(f"unknown epsilon schedule: {schedule}")
    lo, hi = min(start, end), max(start, end)
    return F.least(F.greatest(eps, F.lit(lo)), F.lit(hi))


def epsilon_schedule(trials: DataFrame, **kw) -> DataFrame:
    """Exploration rate of every trial step, steps ranked 0..T-1 in ascending order."""
    ranked, n = global_index(trials.select("step"), ["step"], name="_g")
    return ranked.select("step", epsilon_expr(F.col("_g"), n, **kw).alias("epsilon"))


# -- Q-table --------------------------------------------------------------------------------

Q_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("q", T.DoubleType()),
])


def zero_q() -> np.ndarray:
    return np.zeros((len(STATES), len(ACTIONS)))


def q_frame(spark: SparkSession, q: np.ndarray) -> DataFrame:
    """The 16-cell Q-table as a DataFrame (state, action, q)."""
    rows = [(s, a, float(q[i, j])) for i, s in enumerate(STATES) for j, a in enumerate(ACTIONS)]
    return spark.createDataFrame(rows, Q_SCHEMA)


def q_array(q_df: DataFrame) -> np.ndarray:
    """A 16-row Q table back into a 4 x 4 array (driver side; 16 numbers)."""
    q = zero_q()
    for r in q_df.collect():
        q[STATES.index(r["state"]), ACTIONS.index(r["action"])] = r["q"]
    return q


def _replay(pdf: pd.DataFrame, q: np.ndarray, round_size: int, alpha: float, gamma: float) -> np.ndarray:
    """Replay transitions (sorted by step) through Q-learning, ``round_size`` at a time.

    Within a round every target r + gamma max Q(s', .) uses the table as it was at the
    round's start; each visit then moves its cell by alpha towards its target, in order.
    ``round_size`` = 1 is plain sequential Q-learning.
    """
    q = q.copy()
    s = pdf["state"].map(STATES.index).to_numpy()
    a = pdf["action"].map(ACTIONS.index).to_numpy()
    r = pdf["reward"].to_numpy(dtype=float)
    s2 = pdf["next_state"].map(STATES.index).to_numpy()
    n = len(pdf)
    if round_size == 1:
        for i in range(n):
            q[s[i], a[i]] = (1 - alpha) * q[s[i], a[i]] + alpha * (r[i] + gamma * q[s2[i]].max())
        return q
    for lo in range(0, n, round_size):
        hi = min(lo + round_size, n)
        targets = r[lo:hi] + gamma * q[s2[lo:hi]].max(axis=1)
        for i in range(hi - lo):
            q[s[lo + i], a[lo + i]] = (1 - alpha) * q[s[lo + i], a[lo + i]] + alpha * targets[i]
    return q


def q_learning(
    transitions: DataFrame,
    round_size: int = 1,
    alpha: float = ALPHA,
    gamma: float = GAMMA,
    chunk_rows: int = 1 << 22,
    q0: np.ndarray | None = None,
) -> DataFrame:
    """Final Q-table after replaying all transitions in ascending step order.

    Q-learning is a recurrence over steps, so the replay is sequential by nature. The
    transitions are ranked by step (two-level global index), cut into chunks of whole
    rounds and written once, partitioned by chunk, under the checkpoint folder. Each
    chunk is then replayed inside one task (``applyInPandas`` on that chunk's partition),
    starting from the previous chunk's 16 Q-values; nothing else passes through the driver.
    """
    spark = transitions.sparkSession
    chunk_rows = max(round_size, (chunk_rows // round_size) * round_size)
    cols = transitions.select("step", "state", "action", "reward", "next_state")
    ranked, n = global_index(cols, ["step"], name="_g")
    q = zero_q() if q0 is None else np.asarray(q0, dtype=float).copy()
    if n == 0:
        return q_frame(spark, q)
    n_chunks = math.ceil(n / chunk_rows)
    path = _scratch_table(spark, "q_replay")
    ranked.withColumn("_chunk", (F.col("_g") / F.lit(chunk_rows)).cast("long").cast("int")).write.mode(
        "overwrite"
    ).partitionBy("_chunk").parquet(path)
    stored = spark.read.parquet(path)
    for chunk in range(n_chunks):
        fold = _chunk_fold(q.copy(), round_size, alpha, gamma)
        part = stored.where(F.col("_chunk") == chunk).groupBy("_chunk").applyInPandas(fold, Q_SCHEMA)
        q = q_array(part)
    delete_own_path(spark, path)
    return q_frame(spark, q)


def _chunk_fold(q_in: np.ndarray, round_size: int, alpha: float, gamma: float):
    """A grouped-map function replaying one chunk from ``q_in``; emits the 16 Q-values."""

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        out = _replay(pdf.sort_values("_g"), q_in, round_size, alpha, gamma)
        return pd.DataFrame(
            [(s, a, float(out[i, j])) for i, s in enumerate(STATES) for j, a in enumerate(ACTIONS)],
            columns=["state", "action", "q"],
        )

    return fold


def round_sums(transitions: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """What one Q-learning round per episode needs from each (episode, state, action).

    A round's targets use the table as it was at the round's start, so a cell's visits add up:
    each counts ``alpha`` times (1 - alpha) per later visit. Given are the visits, the weighted
    rewards, and the weight that goes to each next state.
    """
    cell = ["episode", "state", "action"]
    order = GlobalOrder(transitions.withColumn("_back", -F.col("step")), ["_back"], partition_by=cell)
    ranked = order.finish(order.with_index(order.df, "_later"))
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("_later"))
    return ranked.groupBy(*cell).agg(
        F.count("*").alias("visits"),
        F.sum(weight * F.col("reward")).alias("reward"),
        *[F.sum(F.when(F.col("next_state") == s, weight).otherwise(0.0)).alias(f"to_{i}") for i, s in enumerate(STATES)],
    )


def fold_rounds(sums: DataFrame, q: np.ndarray, alpha: float = ALPHA, gamma: float = GAMMA) -> np.ndarray:
    """The Q-table after the rounds in ``sums``; at most 16 rows per episode reach the driver."""
    rounds: dict[int, list] = {}
    for row in sums.collect():
        rounds.setdefault(row["episode"], []).append(row)
    for episode in sorted(rounds):
        best, new = q.max(axis=1), q.copy()
        for row in rounds[episode]:
            at = STATES.index(row["state"]), ACTIONS.index(row["action"])
            ahead = sum(row[f"to_{i}"] * value for i, value in enumerate(best))
            new[at] = (1 - alpha) ** row["visits"] * q[at] + row["reward"] + gamma * ahead
        q = new
    return q


def _scratch_table(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/lanewatch-{name}-{uuid.uuid4().hex}"


def greedy_policy(q_df: DataFrame) -> DataFrame:
    """Per state the action with the largest Q; ties go to the earliest action."""
    order = F.array_position(F.array(*[F.lit(a) for a in ACTIONS]), F.col("action"))
    best = F.max_by(F.struct("action", "q"), F.struct("q", -order))
    return q_df.groupBy("state").agg(best.alias("b")).select("state", "b.action", "b.q")


def q_table_grid(q_df: DataFrame) -> DataFrame:
    """The Q-table as one row per state and one column per action."""
    return q_df.groupBy("state").pivot("action", list(ACTIONS)).agg(F.first("q"))


def choose_actions(
    steps: DataFrame,
    q_df: DataFrame,
    total_steps: int,
    seed: int = 42,
    schedule: str = "exp",
) -> DataFrame:
    """Epsilon-greedy action per step from Q-values and the decay schedule.

    ``steps`` carries (step, state) and a 0-based global step ``g``. Draws come from a
    seeded hash of the step, so they do not depend on partitioning. With probability
    epsilon a uniform action, otherwise the greedy action of the state (earliest on ties).
    """
    greedy = greedy_policy(q_df).select("state", F.col("action").alias("greedy_action"))
    u = (hash_order_key(f"{seed}:explore", "step") % F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))
    pick = (hash_order_key(f"{seed}:action", "step") % F.lit(len(ACTIONS))).cast("int")
    random_action = F.element_at(F.array(*[F.lit(a) for a in ACTIONS]), pick + 1)
    eps = epsilon_expr(F.col("g"), total_steps, schedule=schedule)
    out = steps.join(F.broadcast(greedy), "state", "left").withColumn("epsilon", eps).withColumn("_u", u)
    return out.select(
        "step",
        "state",
        "epsilon",
        (F.col("_u") < F.col("epsilon")).alias("explore"),
        F.when(F.col("_u") < F.col("epsilon"), random_action)
        .otherwise(F.coalesce(F.col("greedy_action"), F.lit(ACTIONS[0])))
        .alias("action"),
    )


# -- batches and episodes ---------------------------------------------------------------

def assign_batches(windows: DataFrame, size: int = BATCH_SIZE, seed: int = 42, key: str = "window_id") -> DataFrame:
    """Seeded shuffle of distinct windows into batches of ``size`` (the last may be short)."""
    keyed = windows.select(key).distinct().withColumn("_h", hash_order_key(seed, key))
    ranked, _ = global_index(keyed, ["_h", key], name="_g")
    return ranked.select(key, (F.col("_g") / F.lit(size)).cast("long").alias("batch_id"))


def numbered_batches(windows: DataFrame, size: int = BATCH_SIZE, key: str = "window_id") -> DataFrame:
    """Windows numbered by ``key`` and cut into consecutive batches of ``size``."""
    ranked, _ = global_index(windows, [key], name="_g")
    return ranked.withColumn("batch_id", (F.col("_g") / F.lit(size)).cast("long")).drop("_g")


def batch_losses(scored: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Per batch: window count and loss = mean reconstruction error of its windows."""
    batches = numbered_batches(scored, size)
    return batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_windows"), F.avg("recon_error").alias("loss")
    )


#: Rounds of the keyed shuffle; each moves about half of all places.
SHUFFLE_ROUNDS = 48


def shuffled_place(place: Column, n: int, seed: int, *key: Column) -> Column:
    """Where ``place`` (0 to ``n`` - 1) goes in an order drawn from ``seed`` and ``key``.

    The swap-or-not shuffle: each round pairs up all places by a random sum and swaps a pair or not
    by the hash of its larger place. So every place is computed on its own, without a sort.
    """
    draw = lambda round_, *more: F.xxhash64(F.lit(seed), *key, round_, *more)

    def step(at: Column, round_: Column) -> Column:
        partner = F.pmod(F.pmod(draw(round_), F.lit(n)) - at, F.lit(n))
        return F.when(draw(round_, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), place.cast("long"), step)


def sample_episodes(batches: DataFrame, episodes: int = 100, budget: int | None = None,
                    seed: int = 42, key: str = "batch_id") -> DataFrame:
    """Each episode visits its own seeded order of the batches, cut to the budget.

    Batches are numbered once. An episode's order is a keyed permutation of these numbers, computed
    row by row, so episodes add no sort, shuffle or join.
    """
    numbered, n = global_index(batches.select(key).distinct(), [key], name="_number")
    every = numbered.withColumn("episode", F.explode(F.sequence(F.lit(0), F.lit(episodes - 1))))
    placed = every.withColumn("step", shuffled_place(F.col("_number"), max(n, 1), seed, F.col("episode")))
    if budget is not None:
        placed = placed.where(F.col("step") < F.lit(int(budget)))
    return placed.select(F.col("episode").cast("int"), F.col("step").cast("long"), key)
