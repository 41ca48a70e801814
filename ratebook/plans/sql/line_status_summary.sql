with n as (
  select file_id, count(*) lines, count(*) filter (where coalesce(status, 2) = 2) open_lines,
    count(*) filter (where status = 10) f10, count(*) filter (where status = 20) f20,
    count(*) filter (where status = 30) f30, count(*) filter (where status = 40) f40,
    count(distinct struct_pack(s := service, d := destination)) keys
  from tariff_lines where file_id is not null group by file_id)
select f.file_id, coalesce(lines, 0) lines, coalesce(open_lines, 0) open_lines, coalesce(f10, 0) flagged_10,
  coalesce(f20, 0) flagged_20, coalesce(f30, 0) flagged_30, coalesce(f40, 0) flagged_40, coalesce(keys, 0) source_keys
from tariff_files f left join n on n.file_id = f.file_id
