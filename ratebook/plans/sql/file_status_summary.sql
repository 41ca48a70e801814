with n as (select file_id, count(*) c from tariff_lines where file_id is not null group by file_id)
select f.status, count(*) as files, coalesce(sum(n.c), 0)::bigint as lines
from tariff_files f left join n on n.file_id = f.file_id group by f.status
