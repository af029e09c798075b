-- uses: account_rows
SELECT * FROM account_rows
WHERE on_weekday AND segment IS NOT NULL
  AND house IN ('CME', 'ICC', 'ICEU', 'ICUS', 'LCHSA', 'EUX')
