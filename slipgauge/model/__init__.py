"""The overdue-risk model: feature preparation, training, scoring and evaluation."""
