SELECT reportingdate AS business_date,
       clearingorganizationid AS house,
       clearingfirmid AS firm_id,
       firmname,
       marketsegment AS market,
       CASE WHEN market = 'FuturesOptions' THEN 'FO'
            WHEN market IN ('IRS', 'CDS') THEN 'Swaps' END AS segment,
       CASE WHEN clearingfundsegregationtype LIKE 'C%' THEN 'C' ELSE 'H' END AS origin,
       -totalmarginamount AS held,
       isodow(reportingdate) <= 5 AS on_weekday,
       on_weekday AND month(reportingdate)
           <> month(reportingdate + if(isodow(reportingdate) = 5, 3, 1)) AS on_month_end
FROM margin_accounts
