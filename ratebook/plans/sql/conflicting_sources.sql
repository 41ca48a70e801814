with t as (select m.package_code, m.service_code, m.zone_name, m.time_band_name, m.usage_code, m.rate_type_code, m.tier,
  count(distinct l.tariff) as tariff_count
from tariff_lines l join (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping) m on m.service = l.service and m.destination = l.destination
where l.file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1)
group by m.package_code, m.service_code, m.zone_name, m.time_band_name, m.usage_code, m.rate_type_code, m.tier
having count(distinct l.tariff) > 1)
select distinct m.service, m.destination from (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping) m join t
  on m.package_code = t.package_code and m.service_code = t.service_code and m.zone_name = t.zone_name
 and m.time_band_name = t.time_band_name and m.usage_code = t.usage_code and m.rate_type_code = t.rate_type_code
 and m.tier = t.tier
