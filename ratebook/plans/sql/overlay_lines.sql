with m as (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping),
staged as (select distinct service from tariff_lines where file_id is not null)
select distinct m.*, l.tariff, true as staged
from m join tariff_lines l on l.service = m.service and l.destination = m.destination and l.file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1)
union
select distinct m.*, null::decimal(10,4) as tariff, false as staged
from m where not exists (select 1 from staged s where s.service = m.service)
