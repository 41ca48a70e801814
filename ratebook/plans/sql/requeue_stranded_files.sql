select file_id, file_name, effective_at, status = 2 as was_stranded,
  cast(row_number() over (order by effective_at asc nulls last, file_id) as integer) as queue_pos
from tariff_files where status in (0, 2)
