SELECT application_num AS online_application_num, person_id_oa, opportunity_id, program_id, offering_id,
    enrollment_id, progress, transferred_to_crm, remarks, price, last_update,
    EXISTS (SELECT 1 FROM crm_opportunity o WHERE o.opportunity_id = a.opportunity_id) AS opportunity_linked,
    EXISTS (SELECT 1 FROM crm_admission WHERE entity = 'admission' AND record_id = enrollment_id) AS enrollment_linked
FROM oa_applicant a
WHERE application_num IS NOT NULL
