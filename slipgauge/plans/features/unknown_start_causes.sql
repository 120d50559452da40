SELECT
    count(*) FILTER (start_state = 'unknown') AS unknown_starts,
    count(*) FILTER (actual_start_date IS NULL) AS never_recorded,
    count(*) FILTER (actual_start_date > prediction_date) AS started_after_checkpoint,
    count(*) FILTER (start_state = 'unknown' AND split = 'train') AS train_unknown,
    count(*) FILTER (start_state = 'unknown' AND split = 'train' AND position_id IS NULL) AS train_unknown_no_position
FROM ${checkpoint_tasks}
