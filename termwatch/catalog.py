"""All jobs by name, as the command line offers them.

Each job takes ``(spark, tables_dir, ...)`` and returns a DataFrame.
"""

from __future__ import annotations

from termwatch.plans import (
    analytics_jobs,
    change_jobs,
    digest_jobs,
    hierarchy_jobs,
    quality_jobs,
    renewal_jobs,
    report_jobs,
    sql_jobs,
    stage_jobs,
)
from termwatch.streaming import alerts, latest_state


JOBS = {
    "contract_expiry_report": report_jobs.contract_expiry_report,
    "contract_attr_expiry_report": report_jobs.contract_attr_expiry_report,
    "subscription_expiry_report": report_jobs.subscription_expiry_report,
    "equipment_address_expiry_report": report_jobs.equipment_address_expiry_report,
    "equipment_attr_expiry_report": report_jobs.equipment_attr_expiry_report,
    "contract_expiry_within": report_jobs.contract_expiry_within,
    "contract_attr_expiry_within": report_jobs.contract_attr_expiry_within,
    "subscription_expiry_within": report_jobs.subscription_expiry_within,
    "equipment_address_expiry_within": report_jobs.equipment_address_expiry_within,
    "equipment_attr_expiry_within": report_jobs.equipment_attr_expiry_within,
    "contract_expiry_subscriber_codes": report_jobs.contract_expiry_subscriber_codes,
    "equipment_address_expiry_collapsed": report_jobs.equipment_address_expiry_collapsed,
    "equipment_attr_expiry_collapsed": report_jobs.equipment_attr_expiry_collapsed,
    "contract_expiry_ordered": report_jobs.contract_expiry_ordered,
    "subscription_expiry_ordered": report_jobs.subscription_expiry_ordered,
    "contract_attr_expiry_ordered": report_jobs.contract_attr_expiry_ordered,
    "equipment_address_expiry_ordered": report_jobs.equipment_address_expiry_ordered,
    "equipment_attr_expiry_ordered": report_jobs.equipment_attr_expiry_ordered,
    "matching_groups": report_jobs.matching_groups,
    "subscriber_group_tags": report_jobs.subscriber_group_tags,
    "contract_parties": report_jobs.contract_parties,
    "contract_end_attributes": report_jobs.contract_end_attributes,
    "active_addenda_own_date": report_jobs.active_addenda_own_date,
    "addenda_inherited_attr_date": report_jobs.addenda_inherited_attr_date,
    "root_subscription_details": report_jobs.root_subscription_details,
    "equipment_main_address_rows": report_jobs.equipment_main_address_rows,
    "equipment_attr_rows": report_jobs.equipment_attr_rows,
    "equipment_open_contracts": report_jobs.equipment_open_contracts,
    "expiry_reports_union": report_jobs.expiry_reports_union,
    "report_mailing_lists": digest_jobs.report_mailing_lists,
    "digest_sections": digest_jobs.digest_sections,
    "recipient_row_counts": digest_jobs.recipient_row_counts,
    "expiry_digest_run": digest_jobs.expiry_digest_run,
    "expiry_digest_within": digest_jobs.expiry_digest_within,
    "digest_as_shipped": digest_jobs.digest_as_shipped,
    "per_recipient_digests": digest_jobs.per_recipient_digests,
    "expiry_backfill": digest_jobs.expiry_backfill,
    "outbox_rerun_replace": digest_jobs.outbox_rerun_replace,
    "addenda_descendants": hierarchy_jobs.addenda_descendants,
    "subscription_root_chain": hierarchy_jobs.subscription_root_chain,
    "contract_expiry_all_addenda": hierarchy_jobs.contract_expiry_all_addenda,
    "child_subscription_expiry": hierarchy_jobs.child_subscription_expiry,
    "expiry_forecast_by_day": analytics_jobs.expiry_forecast_by_day,
    "approx_distinct_due_subscribers": analytics_jobs.approx_distinct_due_subscribers,
    "subscriber_expiry_summary": analytics_jobs.subscriber_expiry_summary,
    "group_expiry_workload": analytics_jobs.group_expiry_workload,
    "group_expiry_calendar": analytics_jobs.group_expiry_calendar,
    "recipient_workload": analytics_jobs.recipient_workload,
    "duplicate_row_counts": quality_jobs.duplicate_row_counts,
    "unresolved_references": quality_jobs.unresolved_references,
    "subscriptions_missing_documents": quality_jobs.subscriptions_missing_documents,
    "expired_parent_addenda": quality_jobs.expired_parent_addenda,
    "contract_attr_conflicts": quality_jobs.contract_attr_conflicts,
    "inactive_document_subscriptions": quality_jobs.inactive_document_subscriptions,
    "equipment_row_multiplicity": quality_jobs.equipment_row_multiplicity,
    "subscriptions_outliving_contracts": quality_jobs.subscriptions_outliving_contracts,
    "shared_subscriber_codes": quality_jobs.shared_subscriber_codes,
    "stage_contract_docs": stage_jobs.stage_contract_docs,
    "stage_subscriptions": stage_jobs.stage_subscriptions,
    "sql_subscription_report_day_shift": sql_jobs.sql_subscription_report_day_shift,
    "subscription_expiry_stream": alerts.subscription_expiry_stream,
    "equipment_attr_expiry_stream": alerts.equipment_attr_expiry_stream,
    "digest_markup_parity": digest_jobs.digest_markup_parity,
    "subscriptions_refresh": change_jobs.subscriptions_refresh,
    "subscription_history": change_jobs.subscription_history,
    "subscription_extract_changes": change_jobs.subscription_extract_changes,
    "subscription_alert_corrections": change_jobs.subscription_alert_corrections,
    "subscription_alert_outcomes": change_jobs.subscription_alert_outcomes,
    "subscribers_without_recipient": quality_jobs.subscribers_without_recipient,
    "services_without_contract": hierarchy_jobs.services_without_contract,
    "subscription_latest_state_stream": latest_state.subscription_latest_state_stream,
    "renewal_likelihood": renewal_jobs.renewal_likelihood,
    "renewal_packages": renewal_jobs.renewal_packages,
}
