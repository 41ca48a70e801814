select * from tariff_lines where file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1) and coalesce(status, 2) = 2
