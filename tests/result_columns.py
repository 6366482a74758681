"""Expected output schema of each job, which downstream consumers rely on."""

RESULT_COLUMNS = {
    "advance_horizon": """
        report_date date, parent_id string, action string, old_net_seconds double,
        new_net_seconds double""",
    "agreement_history": """
        agreement_id string, version int, from_parent_id string, to_parent_id string,
        during string, valid_from timestamp, valid_to timestamp, is_current boolean""",
    "all_parents": """
        parent_id string, parent_name string, household_id string, household_name string""",
    "approx_active_parents": "level string, period string, n_entries bigint, approx_parents bigint",
    "approx_frequent_reasons": "reason string, approx_rows bigint, total_rows bigint",
    "approx_length_quantiles": """
        month date, percent int, n_agreements bigint, length_seconds bigint""",
    "approx_source_profile": """
        table_name string, column_name string, n_rows bigint, n_null bigint,
        approx_distinct bigint""",
    "bronze_agreement_details": """
        additional_agreements_id string, reason string, created_at timestamp,
        updated_at timestamp""",
    "bronze_agreements": """
        agreement_id string, from_parent_id string, to_parent_id string, during string,
        start_time timestamp, end_time timestamp, created_at timestamp, updated_at timestamp""",
    "bronze_checks": "table_name string, check_name string, failures bigint, passed boolean",
    "bronze_households": """
        household_id string, household_name string, created_at timestamp, updated_at timestamp""",
    "bronze_parents": """
        parent_id string, parent_name string, household_id string, created_at timestamp,
        updated_at timestamp""",
    "bronze_schedules": """
        parent_id string, calendar string, created_at timestamp, updated_at timestamp""",
    "build_all_layers": "table_name string, layer string, row_count bigint",
    "calendar_events": """
        parent_id string, uid string, start_at timestamp, end_at timestamp, tzid string,
        all_day boolean, rrule string, recurrence_at timestamp""",
    "calendar_occurrences": "parent_id string, start_at timestamp, end_at timestamp",
    "check_expression": "agreement_id string, check_name string, during string, n_rows bigint",
    "check_interval_shape": "opening string, closing string, n_rows bigint, n_unreadable bigint",
    "check_not_null": "table_name string, row_id string, column_name string, n_rows bigint",
    "check_range": """
        report_date date, parent_id string, column_name string, hours double, side string""",
    "check_relationship": "table_name string, column_name string, missing_id string, n_rows bigint",
    "check_unique": "table_name string, key_value string, n_rows bigint, n_versions bigint",
    "check_zero_sum": "layer string, report_date date, imbalance_seconds bigint, n_parents bigint",
    "coverage_gaps": """
        household_id string, gap_start timestamp, gap_end timestamp, gap_seconds bigint,
        parent_before string, parent_after string""",
    "daily_additional_time": """
        report_date date, parent_id string, total_transfer_seconds bigint,
        total_transfer_hours double, num_agreements bigint, transfer_reasons string""",
    "daily_overlap": "agreement_id string, report_date date, seconds bigint",
    "daily_report": """
        report_date date, parent_id string, parent_name string, household_id string,
        household_name string, schedule_time_seconds double, schedule_time_hours double,
        num_schedule_blocks bigint, additional_time_seconds bigint,
        additional_time_hours double, num_additional_agreements bigint,
        additional_agreement_reasons string, net_time_seconds double, net_time_hours double""",
    "daily_schedule_time": """
        report_date date, parent_id string, parent_name string, household_id string,
        household_name string, total_schedule_seconds double, total_schedule_hours double,
        num_schedule_blocks bigint""",
    "daily_time_local": """
        parent_id string, local_date date, schedule_seconds bigint, transfer_seconds bigint,
        net_seconds bigint, day_seconds bigint""",
    "date_spine": "report_date date",
    "dense_grid": """
        report_date date, parent_id string, parent_name string, household_id string,
        household_name string""",
    "double_entry": """
        agreement_id string, report_date date, transfer_type string, parent_id string,
        counterpart_id string, signed_seconds bigint""",
    "double_submissions": """
        agreement_id string, original_id string, surplus_seconds bigint, delay_micros bigint""",
    "effective_care_periods": """
        parent_id string, start_at timestamp, end_at timestamp, care_seconds bigint""",
    "erase_departed_parents": """
        table_name string, rows_before bigint, rows_after bigint, gone_rows bigint,
        new_rows bigint""",
    "export_parent_documents": """
        parent_id string, month date, parent_name string, household_id string, n_days bigint,
        days array<struct<report_date:date,net_seconds:bigint,reasons:string>>""",
    "gold_checks": "table_name string, check_name string, failures bigint, passed boolean",
    "handovers": """
        household_id string, taken_at timestamp, released_at timestamp, from_parent_id string,
        to_parent_id string, unclear_seconds bigint""",
    "hours_checks": "table_name string, check_name string, failures bigint, passed boolean",
    "household_daily_coverage": """
        household_id string, report_date date, covered_seconds bigint, shared_seconds bigint,
        uncovered_seconds bigint""",
    "household_networks": """
        household_id string, network_id string, network_size bigint, n_neighbours bigint""",
    "incremental_daily_report": """
        report_date date, parent_id string, action string, old_net_seconds double,
        new_net_seconds double""",
    "lapsing_schedules": "parent_id string, plan string, plan_ends_at timestamp, days_left int",
    "longest_absence": """
        parent_id string, contact_days bigint, n_absences bigint, longest_days bigint,
        first_day date, last_day date""",
    "makeup_time_settlement": """
        agreement_id string, settled_seconds bigint, open_seconds bigint, settled_by string""",
    "merge_agreement_changes": """
        agreement_id string, from_parent_id string, to_parent_id string, during string,
        start_time timestamp, end_time timestamp, created_at timestamp, updated_at timestamp,
        last_change_id bigint""",
    "merge_parent_changes": """
        report_date date, parent_id string, action string, old_household_id string,
        parent_name string, household_id string, household_name string, net_time_seconds double""",
    "merge_schedule_changes": """
        report_date date, parent_id string, action string, old_seconds double,
        new_seconds double""",
    "merged_schedule_blocks": """
        parent_id string, start_at timestamp, end_at timestamp, stay_seconds bigint,
        n_occurrences bigint, double_counted_seconds bigint""",
    "monthly_statement": """
        parent_id string, month date, household_id string, schedule_seconds double,
        additional_seconds bigint, net_seconds double, net_hours double, days_with_time bigint,
        household_share double""",
    "notice_periods": """
        from_parent_id string, n_agreements bigint, n_unknown bigint, n_backdated bigint,
        n_short bigint, median_notice_seconds double""",
    "occurrences_between": """
        parent_id string, start_at timestamp, end_at timestamp, seconds_in_window bigint""",
    "over_given": """
        parent_id string, report_date date, time_given_away_seconds bigint,
        schedule_seconds_available double, excess_time_given double""",
    "overlapping_agreements": """
        agreement_id string, from_parent_id string, n_overlapping bigint,
        overlapped_seconds bigint""",
    "pair_balances": """
        parent_a string, parent_b string, month date, a_gave_seconds bigint,
        b_gave_seconds bigint, n_agreements bigint, balance_seconds bigint""",
    "parsed_ranges": "agreement_id string, during string, start_time timestamp, end_time timestamp",
    "publish_checked_report": """
        month date, published_rows bigint, quarantined_rows bigint, failing_rows bigint""",
    "reason_ranking": """
        month date, position int, reason string, n_agreements bigint, total_seconds bigint""",
    "reason_topics": "reason string, topic string, keyword string, n_rows bigint",
    "rolling_time_share": """
        parent_id string, week_end date, schedule_seconds double, net_seconds double,
        scheduled_share double, actual_share double""",
    "run_checks": """
        table_name string, layer string, n_checks bigint, failed_checks bigint, failures bigint,
        status string""",
    "schedule_conflicts": """
        parent_a string, parent_b string, conflict_start timestamp, conflict_end timestamp,
        household_id string, conflict_seconds bigint""",
    "schedule_dates": "schedule_id string, event_date date, start_at timestamp, end_at timestamp",
    "schedule_dates_recurring": """
        schedule_id string, event_date date, start_at timestamp, end_at timestamp""",
    "schedule_exceptions": """
        parent_id string, uid string, kind string, planned_at timestamp, actual_at timestamp""",
    "schedule_pattern_clusters": "parent_id string, profile array<double>, cluster int",
    "schedule_rejects": "parent_id string, reason string, n_rows bigint",
    "schedule_time_as_in_force": """
        parent_id string, report_date date, schedule_seconds bigint, change_id bigint""",
    "silver_checks": "table_name string, check_name string, failures bigint, passed boolean",
    "source_checks": "table_name string, check_name string, failures bigint, passed boolean",
    "split_days": """
        agreement_id string, report_date date, piece_start timestamp, piece_end timestamp,
        overlap_micros bigint""",
    "store_check_failures": """
        table_name string, check_name string, row_id string, row_date date, failures bigint""",
    "time_reconciliation": """
        month date, transfer_type string, fate string, n_entries bigint, agreed_seconds bigint,
        booked_seconds bigint""",
    "transfer_chains": """
        agreement_id string, predecessor_id string, root_id string, depth int,
        origin_parent_id string, returned boolean""",
    "transfer_forecast": """
        from_parent_id string, previous_count bigint, actual_count bigint, forecast double""",
    "unbacked_transfers": """
        agreement_id string, from_parent_id string, agreed_seconds bigint,
        backed_seconds bigint, unbacked_seconds bigint""",
    "unusual_household_months": """
        household_id string, month date, has_plan boolean, agreement_days bigint,
        moved_hours double, net_hours_per_day double, shifted_share double,
        impossible_days bigint, score double, main_measure string, direction string,
        is_unusual boolean""",
    "validate_agreements": """
        agreement_id string, from_parent_id string, to_parent_id string, start_time timestamp,
        end_time timestamp, status string, same_household boolean, copies bigint""",
    "withdrawal_risk": "agreement_id string, withdrawn boolean, risk double",
    "yearly_main_carer": """
        parent_id string, report_year int, household_id string, main_days bigint,
        tied_days bigint, is_main_carer boolean""",
    "yearly_overnights": """
        parent_id string, report_year int, household_id string, sole_nights bigint,
        contested_nights bigint, household_nights bigint, sole_share double""",
}
