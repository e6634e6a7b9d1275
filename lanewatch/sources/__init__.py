"""Readers with explicit schemas and writers that overwrite safely."""

from lanewatch.sources.readers import (
    EVENT_RULES_SCHEMA,
    LANE_FEED_SCHEMA,
    SIM_READINGS_SCHEMA,
    TRAIN_LOSSES_SCHEMA,
    TUNE_TRIALS_SCHEMA,
    WINDOW_SCORES_SCHEMA,
    read_event_rules,
    read_lane_feed,
    read_model_input,
    read_prepared_csv,
    read_raw_csv,
    read_raw_readings,
    read_sim_readings,
    read_train_losses,
    read_tune_trials,
    read_window_scores,
)
from lanewatch.sources.writers import write_splits, write_table
