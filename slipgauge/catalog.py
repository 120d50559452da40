"""Registry of the queries and jobs exposed by the CLI, grouped by topic. Commands are named after their functions."""

from slipgauge.jobs import (
    analysis,
    dataset,
    quality,
    reporting,
    risk,
    snapshot,
    validation,
)
from slipgauge.model import backtest, drift, matrix, refinement, training
from slipgauge.plans.dataset import children, hierarchy, organisation, tasks
from slipgauge.plans.features import checkpoint, diagnostics, hindsight, refined, split
from slipgauge.plans.history import changes, recovery
from slipgauge.plans.indicators import (
    adjustment,
    exploration,
    performance,
    strategy,
    trends,
)
from slipgauge.plans.quality import consistency, fanout, links, profiles, records
from slipgauge.streaming import history as history_streams
from slipgauge.streaming import scoring
from slipgauge.streaming import tasks as task_streams

COMMAND_GROUPS = {
    "Runs": (
        snapshot.source_snapshot_load,
        reporting.reporting_run,
        validation.validation_suite,
        analysis.full_analysis_run,
    ),
    "Data quality": (
        quality.source_profile_report,
        quality.data_quality_audit,
        profiles.key_profile,
        profiles.approx_key_profile,
        records.missing_assignments,
        records.invalid_dates,
        records.parent_child_violations,
        records.task_quality_flags,
        consistency.overdue_consistency,
        consistency.department_consistency,
        consistency.missing_department_causes,
        consistency.department_data_quality,
        consistency.zero_weight_check,
        links.dangling_references,
        links.position_user_mismatches,
        links.kpi_goal_mismatches,
        fanout.join_fanout,
    ),
    "Task dataset": (
        dataset.analytical_dataset,
        dataset.dataset_csv_handoff,
        dataset.refresh_dataset,
        tasks.overdue_label,
        tasks.completion_delay,
        hierarchy.hierarchy_join,
        hierarchy.bridge_pick_one,
        organisation.org_join,
        children.subtask_rollup,
        children.revision_rollup,
        children.dedup_by_key,
    ),
    "Indicators": (
        reporting.performance_report,
        performance.org_kpis,
        performance.department_kpis,
        performance.department_avg_delay,
        performance.department_overdue_ranking,
        performance.position_kpis,
        performance.top_positions,
        performance.employee_kpis,
        exploration.status_distribution,
        exploration.planned_vs_unplanned,
        exploration.cross_department_impact,
        exploration.weight_delay_correlation,
        exploration.department_delay_spread,
        exploration.approx_delay_quantiles,
        strategy.hierarchy_kpi_rollup,
        strategy.goal_kpis,
        trends.department_monthly_trend,
        trends.daily_overdue_backlog,
        adjustment.adjusted_position_rates,
    ),
    "Change history": (
        changes.task_status_periods,
        changes.deadline_changes,
        changes.history_reconciliation,
        recovery.employee_at_assignment,
        recovery.completion_date_recovery,
    ),
    "Features": (
        checkpoint.feature_table,
        checkpoint.eligible_population,
        checkpoint.revisions_before_prediction,
        checkpoint.employee_workload,
        hindsight.task_state_at_checkpoint,
        hindsight.workload_without_hindsight,
        quality.feature_leakage_audit,
        refined.refined_risk_inputs,
        split.time_split,
        split.department_target_encoding,
        split.department_prior_overdue_rate,
        diagnostics.class_balance,
        diagnostics.start_state_crosstab,
        diagnostics.unknown_start_causes,
        diagnostics.early_warning_rule,
    ),
    "Risk model": (
        risk.risk_training_run,
        risk.model_score_review,
        risk.review_scores,
        risk.active_task_risk,
        matrix.model_matrix,
        drift.feature_drift,
        training.risk_scores,
        training.feature_importances,
        training.model_error_analysis,
        backtest.risk_model_backtest,
        refinement.refined_risk_model,
    ),
    "Streams": (
        task_streams.stream_task_intake,
        task_streams.stream_department_kpis,
        task_streams.stream_subtask_rollup,
        history_streams.stream_revision_counts,
        history_streams.stream_task_current_state,
        history_streams.stream_daily_change_activity,
        scoring.stream_checkpoint_scores,
    ),
}

COMMANDS = {
    command.__name__: command
    for commands in COMMAND_GROUPS.values()
    for command in commands
}
