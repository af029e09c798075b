-- uses: mart_lines
SELECT file_id, line_no, asset_class, filer, file_date, layout, f[1] AS recordid, f[18][:72] AS cp1,
       f[139][:52] AS uti, f[133] AS exects, f[37] AS notlamtleg1, f[39][:3] AS notlccyleg1,
       f[41][:500] AS notlamtefctassoeffdtleg1,
       if(layout = 216, NULL, f[76][:4]) AS fltrtdaycntconvleg2, f[181][:100] AS prodnm,
       f[216] AS rptdt, f[217][:12] AS upi, f[272][:35] AS dsbshrtnm, f[277][:500] AS dsbgrp
FROM mart_lines
