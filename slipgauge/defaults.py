"""Default values of the business parameters. Every job that uses one also accepts it as an argument."""

from datetime import date

# Reference date for evaluating open tasks. Fixed so that library calls are reproducible.
AS_OF = date(2026, 7, 1)

# Days from a task's planned start to the checkpoint at which its risk is predicted.
HORIZON_DAYS = 7

# Fraction of eligible tasks, ordered by planned start, used for training.
TRAIN_FRACTION = 0.8

# Tasks at or above this risk score are flagged for review.
ALERT_THRESHOLD = 0.4

# Classification thresholds evaluated in a training run.
TRAINING_THRESHOLDS = (0.1, 0.4, 0.6, 0.9)

# Classification thresholds evaluated in a score review.
REVIEW_THRESHOLDS = (0.1, 0.4, 0.5, 0.6, 0.9)

# Scores in this inclusive range are considered uncertain.
UNCERTAINTY_BAND = (0.4, 0.6)

# Validation fails if more than this many tasks have a different department from their position.
MAX_CONFLICTS = 31

# Minimum number of tasks for a department to be ranked by overdue rate.
MIN_RANKED_TASKS = 20

# Number of positions listed in the ranking by task count.
TOP_POSITIONS = 15
