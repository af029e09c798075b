-- uses: account_rows
SELECT * FROM account_rows
WHERE held > 0
  AND (market = 'FuturesOptions' AND house IN ('CME', 'ICEU', 'ICUS')
       OR market = 'IRS' AND house IN ('CME', 'LCHLTD', 'EUX')
       OR market = 'CDS' AND house IN ('CME', 'ICC', 'ICEU', 'LCHSA'))
