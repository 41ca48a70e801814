with d as (
  select file_name, received_at,
    coalesce(try_strptime(nullif(effective_on, ''), '%Y-%m-%d'), try_strptime(nullif(effective_on, ''), '%d/%m/%Y'))::date as d
  from tariff_uploads),
per_file as (select file_name, min(received_at) loaded_at, count(distinct d) n, min(d) d from d group by file_name)
select file_name, (select max(file_id) from tariff_files) + row_number() over (order by file_name) as file_id,
  loaded_at, case when n = 1 then d::timestamp end as effective_at, 0 as status
from per_file
