select l.service, l.destination, l.tariff, m.package_code, m.service_code, m.zone_name,
  m.time_band_name, m.usage_code, m.rate_type_code, m.tier
from tariff_lines l join (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping) m on m.service = l.service and m.destination = l.destination
where l.file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1)
