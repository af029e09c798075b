-- uses: product_lines
WITH first_reports AS (
    SELECT DISTINCT upi, file_id, description AS d FROM product_lines
    WHERE asset_class IN ('CR', 'FX', 'IR') AND try_cast(f[216] AS date) = file_date
    QUALIFY rank() OVER (PARTITION BY upi ORDER BY arrived_at, file_id) = 1
)
SELECT upi, file_id, d[1] AS dsbastcl, d[2] AS dsbinstrtyp, d[4] AS dsbprd, d[12] AS dsbnotlccy,
       d[29]::int AS dsbrefrttrmval, d[46]::timestamp AS dsblstuptdttm, d[47] AS dsbsts,
       d[53] AS dsbshrtnm, d[58] AS dsbgrp
FROM first_reports
