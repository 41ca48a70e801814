select file_id, file_name, effective_at,
  cast(row_number() over (order by effective_at asc nulls last, file_id) as integer) as queue_pos
from tariff_files where status = 0
