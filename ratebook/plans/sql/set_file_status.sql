select file_id, file_name, loaded_at, effective_at,
  case when file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1) then 100 else status end as status,
  case when file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1) then 'published' else error_text end as error_text
from tariff_files
