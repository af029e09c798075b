-- uses: account_rows
WITH days AS (
    SELECT business_date,
           coalesce(sum(held) FILTER (segment = 'FO'), 0) AS total_futures,
           coalesce(sum(held) FILTER (segment = 'Swaps'), 0) AS total_swaps,
           coalesce(sum(held), 0) AS total_margin,
           list_sum(max(held, 5) FILTER (segment = 'FO'))::double AS top_futures,
           list_sum(max(held, 5) FILTER (segment = 'Swaps'))::double AS top_swaps,
           list_sum(max(held, 5))::double AS top_margin
    FROM account_rows
    WHERE on_weekday
      AND (house IN ('CME', 'ICC', 'ICEU', 'ICUS', 'LCHSA', 'EUX')
           OR house = 'LCHLTD' AND coalesce(market NOT IN ('FuturesOptions', 'FX'), true))
    GROUP BY ALL
)
SELECT business_date, total_futures, total_swaps, total_margin,
       if(total_futures > 0, top_futures / total_futures, 0) AS fo_top5,
       if(total_swaps > 0, top_swaps / total_swaps, 0) AS swaps_top5,
       if(total_margin > 0, top_margin / total_margin, 0) AS total_top5
FROM days
