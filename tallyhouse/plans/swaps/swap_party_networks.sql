-- uses: mart_lines
WITH RECURSIVE pairs AS (
    SELECT nullif(upper(trim(f[18][:72], ' ')), '') AS one,
           nullif(upper(trim(f[19][:72], ' ')), '') AS other
    FROM mart_lines
), links AS (
    SELECT one, other FROM pairs UNION SELECT other, one FROM pairs
), reached AS (
    SELECT DISTINCT one AS party, one AS member FROM links WHERE one IS NOT NULL
    UNION
    SELECT party, other FROM reached JOIN links ON one = member WHERE other IS NOT NULL
)
SELECT party, min(member) AS network_id, count(*) AS network_size,
       (SELECT count(*) FROM links WHERE one = party AND other <> party) AS partners
FROM reached GROUP BY party
