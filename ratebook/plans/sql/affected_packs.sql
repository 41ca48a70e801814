with f as (select file_id, effective_at from tariff_files where file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1)),
codes as (
  select distinct m.package_code, m.service_code, m.usage_code
  from tariff_lines l join (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping) m on m.service = l.service and m.destination = l.destination
  where l.file_id = (select file_id from f)),
ids as (
  select c.*, (select min(code_id) from catalogue_codes where kind = 'package' and code = c.package_code) package_id,
         (select min(code_id) from catalogue_codes where kind = 'service' and code = c.service_code) service_id,
         (select min(code_id) from catalogue_codes where kind = 'usage' and code = c.usage_code) usage_id
  from codes c),
links as (select l.* from plan_links l
  join (select map_id, max(version) v from map_versions where kind = 'plan' group by map_id) c
    on l.plan_id = c.map_id and l.version = c.v),
latest as (select v.pack_id, v.version, v.valid_from from pack_versions v join (select pack_id, max(version) as version from pack_versions where version > 0 group by pack_id) l using (pack_id, version)),
affected as (
  select distinct l.pack_id, a.version, a.valid_from, f.effective_at,
         case when a.valid_from > f.effective_at then 'ERR' else 'ADD' end as action
  from ids join links l on l.package_id = ids.package_id and l.service_id = ids.service_id and l.usage_id = ids.usage_id
  join latest a on a.pack_id = l.pack_id cross join f)
select pack_id, version, valid_from, effective_at, action from affected
