with resolved as (
  select distinct m.service, m.destination, p.code_id package_id, s.code_id service_id, u.code_id usage_id,
         z.code_id zone_id, t.code_id time_band_id, r.code_id rate_type_id, m.tier
  from (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping) m
  join catalogue_codes p on p.kind = 'package' and p.code = m.package_code
  join catalogue_codes s on s.kind = 'service' and s.code = m.service_code
  join catalogue_codes u on u.kind = 'usage' and u.code = m.usage_code
  join catalogue_codes z on z.kind = 'zone' and z.code = m.zone_name
  join catalogue_codes t on t.kind = 'time_band' and t.code = m.time_band_name
  join catalogue_codes r on r.kind = 'rate_type' and r.code = m.rate_type_code)
select * from resolved
