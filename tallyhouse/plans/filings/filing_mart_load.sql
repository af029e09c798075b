-- uses: mart_lines
SELECT file_id, line_no, asset_class, filer, file_date, try_cast(f[1] AS bigint) AS recordid,
       f[139][:52] AS uti, f[18][:72] AS cp1, f[19][:72] AS cp2,
       try_cast(f[133] AS timestamp) AS exects, f[132][:500] AS expdt,
       try_cast(f[37] AS decimal(28, 10)) AS notlamtleg1, f[39][:3] AS notlccyleg1,
       try_cast(f[148] AS decimal(28, 10)) AS valuamt, try_cast(f[208] AS int) AS numofaccrdays,
       try_cast(f[216] AS date) AS rptdt, f[217][:12] AS upi, record_key
FROM mart_lines
