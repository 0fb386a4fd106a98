SELECT upper(dataareaid) AS company, transdate, count(*) AS postings,
    coalesce(sum(amountmst) FILTER (amountmst > 0), 0)::DECIMAL(28, 2) AS debit,
    coalesce(-sum(amountmst) FILTER (amountmst < 0), 0)::DECIMAL(28, 2) AS credit,
    count(*) FILTER (createddatetime::DATE > transdate + 7) AS late_postings
FROM erp_ledgertrans
GROUP BY company, transdate
