with k as (select distinct file_id, service, destination from tariff_lines
  where file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1) and tariff is null)
select l.file_id, l.service, l.destination, l.tariff,
  case when k.file_id is not null and coalesce(l.status, 2) = 2 then 40 else l.status end as status
from tariff_lines l left join k
  on k.file_id = l.file_id and k.service = l.service and k.destination = l.destination
