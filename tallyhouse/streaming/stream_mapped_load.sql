-- uses: mapped_customer_load
-- uses: mapped_load_rejects
SELECT file_id, if(can_load, 'loaded', 'refused') AS outcome,
       (SELECT count(*) FROM mapped_customer_load l WHERE l.file_id = f.file_id) AS loaded_records,
       (SELECT count(DISTINCT line_no) FROM mapped_load_rejects r WHERE r.file_id = f.file_id)
           AS rejected_records
FROM mapping_source_check f
