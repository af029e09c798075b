-- uses: mart_lines
WITH counted_once AS (
    SELECT file_date, asset_class, f[39][:3] AS currency, f[6][:1] AS cld,
           nullif(upper(trim(f[18][:72], ' ')), '') AS party,
           try_cast(f[37] AS decimal(28, 10)) AS amount
    FROM mart_lines
    QUALIFY row_number() OVER (
        PARTITION BY file_date, asset_class, record_key
        ORDER BY arrived_at DESC, file_id DESC, line_no DESC
    ) = 1
), parties AS (
    SELECT file_date, asset_class, currency, party, count(*) AS listed,
           coalesce(sum(amount), 0) AS total, coalesce(sum(amount) FILTER (cld = 'Y'), 0) AS cleared
    FROM counted_once GROUP BY ALL
)
SELECT file_date, asset_class, currency, sum(listed)::bigint AS swaps, sum(total) AS notional,
       sum(cleared) AS cleared_notional,
       list_sum(max(total, 5))::double / nullif(sum(total), 0) AS share_top5
FROM parties GROUP BY ALL
