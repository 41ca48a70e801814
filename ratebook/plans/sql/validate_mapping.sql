with u as (select count(*) n from tariff_lines l where l.file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1) and not exists (
  select 1 from tariff_mapping m where m.service = l.service and m.destination = l.destination))
select (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1)::bigint as file_id, case when n = 0 then 1 else 0 end as valid, n as flagged_lines from u
