select kind, code, count(distinct code_id) as id_count, list_sort(list(distinct code_id)) as code_ids
from catalogue_codes group by kind, code having count(distinct code_id) > 1
