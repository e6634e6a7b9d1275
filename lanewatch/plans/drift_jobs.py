"""Drift-adaptation jobs over the training loss log and fine-tuning trial log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import drift as R
from lanewatch.plans.common import path, persist_table
from lanewatch.plans.detect_jobs import scores
from lanewatch.sources.readers import read_train_losses, read_tune_trials

EPOCHS_CTE = """
epochs AS (SELECT epoch, avg(loss) AS loss, count(*) AS n_batches FROM train_losses GROUP BY epoch),
stats AS (
  SELECT avg(loss) AS mean,
         CASE WHEN coalesce(stddev_pop(loss), 0) <= 0 THEN 1e-12 ELSE stddev_pop(loss) END AS std
  FROM epochs
)"""

STATE_OF = """CASE WHEN {x} < mean THEN 'NI_0' WHEN {x} < mean + 1.5 * std THEN '0_1.5'
     WHEN {x} < mean + 3 * std THEN '1.5_3' ELSE '3_PI' END"""

TRANSITIONS_CTE = EPOCHS_CTE + f""",
transitions AS (
  SELECT episode, step, {STATE_OF.format(x='loss_before')} AS state, action,
         (loss_before - loss_after) / std AS reward, {STATE_OF.format(x='loss_after')} AS next_state
  FROM tune_trials, stats
)"""


def _losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_train_losses(spark, path(data_dir, "train_losses"))


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tune_trials(spark, path(data_dir, "tune_trials"))


def drift_reference(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    """(mean, std) of the epoch losses: the drift reference, two numbers."""
    return R.collect_stats(R.loss_statistics(R.epoch_losses(_losses(spark, data_dir))))


def transitions(spark: SparkSession, data_dir: str, allow_negative: bool = True) -> DataFrame:
    mean, std = drift_reference(spark, data_dir)
    return R.transition_rewards(_trials(spark, data_dir), mean, std, allow_negative)


EPOCH_LOSSES_SQL = "WITH " + EPOCHS_CTE + "\nSELECT epoch, loss, n_batches FROM epochs"


def epoch_losses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per epoch: the unweighted mean of its batch losses."""
    return R.epoch_losses(_losses(spark, data_dir))


LOSS_STATISTICS_SQL = "WITH " + EPOCHS_CTE + "\nSELECT mean, std FROM stats"


def loss_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the epoch losses (the drift reference)."""
    return R.loss_statistics(R.epoch_losses(_losses(spark, data_dir)))


TRAINING_LOSS_SUMMARY_SQL = "WITH " + EPOCHS_CTE + """
SELECT epoch, loss, loss - lag(loss) OVER (ORDER BY epoch) AS change, (loss - mean) / std AS z
FROM epochs, stats"""


def training_loss_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: loss, change from the previous epoch, and z against the reference."""
    return R.training_loss_summary(_losses(spark, data_dir))


DRIFT_STATES_SQL = "WITH " + EPOCHS_CTE + f"""
SELECT step, {STATE_OF.format(x='loss_before')} AS state FROM tune_trials, stats"""


def drift_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift state of each trial's batch loss against the training loss statistics."""
    mean, std = drift_reference(spark, data_dir)
    return _trials(spark, data_dir).select("step", R.drift_state(F.col("loss_before"), mean, std).alias("state"))


TRANSITION_REWARDS_SQL = "WITH " + TRANSITIONS_CTE + "\nSELECT * FROM transitions"


def transition_rewards_job(spark: SparkSession, data_dir: str, allow_negative: bool = True) -> DataFrame:
    """State, reward and next state of every trial (transition log written)."""
    log = transitions(spark, data_dir, allow_negative)
    return persist_table(log, "transition_rewards", "transitions")


EPISODE_RETURNS_SQL = "WITH " + TRANSITIONS_CTE + """
SELECT episode, sum(reward) AS total_reward, count(*) AS n_steps FROM transitions GROUP BY episode"""


def episode_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total reward and number of steps of every adaptation episode."""
    return R.episode_returns(transitions(spark, data_dir))


BEST_EPISODE_SQL = "WITH " + TRANSITIONS_CTE + """,
totals AS (SELECT episode, sum(reward) AS total_reward FROM transitions GROUP BY episode)
SELECT episode, total_reward FROM totals ORDER BY total_reward DESC, episode ASC LIMIT 1"""


def best_episode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The episode with the largest total reward (earliest on ties)."""
    return R.best_episode(R.episode_returns(transitions(spark, data_dir)))


EPSILON_SCHEDULE_SQL = """
WITH g AS (SELECT step, row_number() OVER (ORDER BY step) - 1 AS g, count(*) OVER () AS t FROM tune_trials)
SELECT step, least(greatest(0.05 + (0.3 - 0.05) * exp(-3 * (least(greatest(g, 0), greatest(t, 1) - 1)
       / greatest(greatest(t, 1) - 1, 1))), 0.05), 0.3) AS epsilon
FROM g"""


def epsilon_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration rate at every trial step under exponential decay from 0.3 to 0.05."""
    return R.epsilon_schedule(_trials(spark, data_dir))


def q_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final 4 x 4 Q-table after replaying every transition in step order."""
    return R.q_learning(transitions(spark, data_dir), round_size=1)


def q_values_in_rounds_job(spark: SparkSession, data_dir: str, round_size: int = 1) -> DataFrame:
    """Q-learning with targets fixed at the start of each round of ``round_size`` steps."""
    return R.q_learning(transitions(spark, data_dir), round_size=round_size)


def q_values_by_episode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q-table learned in one round per episode, from one distributed aggregate of the log."""
    q = R.fold_rounds(R.round_sums(transitions(spark, data_dir)), R.zero_q())
    return R.q_frame(spark, q)


def greedy_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best action of every drift state under the final Q-table."""
    return R.greedy_policy(q_values_job(spark, data_dir))


def q_table_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final Q-table as a state x action grid."""
    return R.q_table_grid(q_values_job(spark, data_dir))


def choose_actions_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Epsilon-greedy action per trial step from the final Q-values and the decay schedule."""
    trans = transitions(spark, data_dir)
    q = R.q_learning(trans, round_size=1)
    steps = trans.select("step", "state")
    from lanewatch.operators.ordering import global_index

    ranked, n = global_index(steps, ["step"], name="g")
    return R.choose_actions(ranked, q, n, seed=seed)


BATCH_LOSSES_SQL = """
WITH v AS (SELECT DISTINCT * FROM window_scores
           WHERE split = 'validation' AND recon_error IS NOT NULL),
n AS (SELECT *, (row_number() OVER (ORDER BY window_id) - 1) // 32 AS batch_id FROM v)
SELECT batch_id, count(*) AS n_windows, avg(recon_error) AS loss FROM n GROUP BY batch_id"""


def batch_losses_job(spark: SparkSession, data_dir: str, size: int = R.BATCH_SIZE) -> DataFrame:
    """Loss of each validation batch (windows numbered by id, batches of 32).

    A window whose error isn't a number keeps its place, and makes its batch's loss NaN too.
    """
    val = scores(spark, data_dir).where((F.col("split") == "validation") & F.col("recon_error").isNotNull())
    return R.batch_losses(val.distinct(), size)


def assign_batches_job(spark: SparkSession, data_dir: str, size: int = R.BATCH_SIZE, seed: int = 42) -> DataFrame:
    """Seeded shuffle of validation windows into batches of 32."""
    val = scores(spark, data_dir).where(F.col("split") == "validation")
    return R.assign_batches(val, size, seed)


def sample_episodes_job(spark: SparkSession, data_dir: str, episodes: int = 100,
                        budget: int | None = None, seed: int = 42) -> DataFrame:
    """Each adaptation episode's own seeded order of the trial batches."""
    return R.sample_episodes(_trials(spark, data_dir), episodes, budget, seed)
