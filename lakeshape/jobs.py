"""Job registry, keyed by function name."""

from lakeshape.plans.applicants.form_lists import (
    list_access_edit,
    list_combine,
    map_edit,
    map_lookup,
    sequence_transform,
)
from lakeshape.plans.applicants.values import cast_values, nested_to_text
from lakeshape.plans.landing.crm import (
    csv_append_sink,
    csv_lake_round_trip,
    ingest_crm_entities,
)
from lakeshape.plans.landing.erp import ingest_erp_entities, land_postings_resumably
from lakeshape.plans.landing.files import collect_files
from lakeshape.plans.landing.store import dump_store_database
from lakeshape.plans.ledger.accounts import ledger_accounts
from lakeshape.plans.ledger.facts import ledger_posting_facts
from lakeshape.plans.ledger.key_order import balanced_key_ranges, global_row_number
from lakeshape.plans.ledger.reports import (
    approx_amount_quantiles,
    approx_distinct_profile,
    ledger_trial_balance,
    ledger_voucher_check,
)
from lakeshape.plans.marketing.attribution import campaign_attribution
from lakeshape.plans.marketing.engagement import campaign_engagement
from lakeshape.plans.marketing.folders import load_export_folder
from lakeshape.plans.marketing.loads import (
    csv_typed_scan,
    load_marketing_archives,
    load_marketing_exports,
)
from lakeshape.plans.marts.activities import (
    csv_legacy_scan,
    mart_lead_followup,
    mart_opportunity_task,
)
from lakeshape.plans.marts.admissions import (
    mart_enrollment,
    mart_financial_aid,
    mart_opportunity,
)
from lakeshape.plans.marts.applications import (
    mart_oa_application,
    mart_oa_details,
    mart_oa_person,
)
from lakeshape.plans.marts.catalog import (
    mart_offering,
    mart_program,
    mart_program_schools,
)
from lakeshape.plans.marts.database_marts import export_database_marts
from lakeshape.plans.marts.export import export_crm_marts, export_oa_marts
from lakeshape.plans.marts.people import (
    mart_academic_training,
    mart_admission_test,
    mart_event_registration,
    mart_historic_contact,
    mart_language_competence,
    mart_nationality_record,
    mart_person,
    mart_professional_experience,
)
from lakeshape.plans.opportunities.changes import (
    merge_opportunities,
    opportunity_snapshot_diff,
)
from lakeshape.plans.opportunities.history import opportunity_history
from lakeshape.plans.opportunities.reports import (
    admissions_funnel,
    aid_by_school,
    channel_comparison,
    contacts_in_same_channel,
    event_conversion,
    opportunity_status_as_of,
)
from lakeshape.plans.opportunities.win_model import (
    opportunity_win_model,
    score_opportunities,
)
from lakeshape.plans.people.careers import (
    country_set_ops,
    covered_duration,
    merge_job_intervals,
)
from lakeshape.plans.people.contacts import (
    clean_text_columns,
    normalize_missing,
    random_ints,
    union_people,
)
from lakeshape.plans.people.fuzzy import fuzzy_applicant_match, fuzzy_match_quality
from lakeshape.plans.people.identity import (
    link_applicants,
    merged_contacts,
    person_identity_clusters,
)
from lakeshape.plans.people.overview import person_overview
from lakeshape.plans.programs.cores import program_core_closure
from lakeshape.plans.programs.dimension import crm_landing_to_process, program_dimension
from lakeshape.plans.quality.audits import (
    fellowship_overflow_audit,
    key_audit,
    landed_file_audit,
    option_code_audit,
    orphan_audit,
    profile_table,
)
from lakeshape.plans.store.listings import (
    assign_pages,
    csv_split_sink,
    first_invoices,
    limit_offset,
    slice_find_text,
    sorted_track_export,
    split_text,
)
from lakeshape.plans.store.playlists import csv_blocks_scan, csv_inferred_scan
from lakeshape.plans.store.sales import (
    store_landing_to_process,
    top_artists_by_genre,
    track_buyer_pages,
    track_buyers_nested,
    track_sales_wide,
)
from lakeshape.streaming.file_sync import sync_files
from lakeshape.streaming.folder_sync import sync_folder
from lakeshape.streaming.ledger_totals import update_daily_totals
from lakeshape.streaming.marketing_activity import update_marketing_activity
from lakeshape.streaming.opportunity_states import update_opportunity_states

JOBS = {
    job.__name__: job
    for job in (
        ingest_crm_entities,
        csv_append_sink,
        csv_lake_round_trip,
        ingest_erp_entities,
        land_postings_resumably,
        collect_files,
        dump_store_database,
        program_core_closure,
        program_dimension,
        crm_landing_to_process,
        mart_opportunity_task,
        mart_lead_followup,
        csv_legacy_scan,
        mart_opportunity,
        mart_enrollment,
        mart_financial_aid,
        mart_oa_person,
        mart_oa_application,
        mart_oa_details,
        mart_program,
        mart_program_schools,
        mart_offering,
        export_crm_marts,
        export_oa_marts,
        export_database_marts,
        mart_person,
        mart_event_registration,
        mart_admission_test,
        mart_academic_training,
        mart_language_competence,
        mart_nationality_record,
        mart_professional_experience,
        mart_historic_contact,
        ledger_accounts,
        ledger_posting_facts,
        global_row_number,
        balanced_key_ranges,
        ledger_trial_balance,
        ledger_voucher_check,
        approx_amount_quantiles,
        approx_distinct_profile,
        assign_pages,
        limit_offset,
        sorted_track_export,
        csv_split_sink,
        first_invoices,
        split_text,
        slice_find_text,
        csv_blocks_scan,
        csv_inferred_scan,
        track_sales_wide,
        store_landing_to_process,
        track_buyers_nested,
        track_buyer_pages,
        top_artists_by_genre,
        campaign_engagement,
        campaign_attribution,
        load_marketing_exports,
        load_export_folder,
        load_marketing_archives,
        csv_typed_scan,
        merge_opportunities,
        opportunity_snapshot_diff,
        opportunity_history,
        admissions_funnel,
        channel_comparison,
        contacts_in_same_channel,
        event_conversion,
        opportunity_status_as_of,
        aid_by_school,
        opportunity_win_model,
        score_opportunities,
        merge_job_intervals,
        covered_duration,
        country_set_ops,
        clean_text_columns,
        normalize_missing,
        union_people,
        random_ints,
        fuzzy_applicant_match,
        fuzzy_match_quality,
        link_applicants,
        person_identity_clusters,
        merged_contacts,
        person_overview,
        list_access_edit,
        list_combine,
        map_lookup,
        map_edit,
        sequence_transform,
        cast_values,
        nested_to_text,
        profile_table,
        key_audit,
        orphan_audit,
        option_code_audit,
        fellowship_overflow_audit,
        landed_file_audit,
        sync_files,
        sync_folder,
        update_daily_totals,
        update_marketing_activity,
        update_opportunity_states,
    )
}
