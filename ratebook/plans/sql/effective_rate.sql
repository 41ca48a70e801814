with resolved as (
  select distinct m.service, m.destination, p.code_id package_id, s.code_id service_id, u.code_id usage_id,
         z.code_id zone_id, t.code_id time_band_id, r.code_id rate_type_id, m.tier
  from (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping) m
  join catalogue_codes p on p.kind = 'package' and p.code = m.package_code
  join catalogue_codes s on s.kind = 'service' and s.code = m.service_code
  join catalogue_codes u on u.kind = 'usage' and u.code = m.usage_code
  join catalogue_codes z on z.kind = 'zone' and z.code = m.zone_name
  join catalogue_codes t on t.kind = 'time_band' and t.code = m.time_band_name
  join catalogue_codes r on r.kind = 'rate_type' and r.code = m.rate_type_code),
links as (select l.* from plan_links l
  join (select map_id, max(version) v from map_versions where kind = 'plan' group by map_id) c
    on l.plan_id = c.map_id and l.version = c.v),
reach as (
  select distinct r.service, r.destination, l.pack_id, r.zone_id, r.time_band_id, r.rate_type_id, r.tier map_tier
  from resolved r join links l
    on l.package_id = r.package_id and l.service_id = r.service_id and l.usage_id = r.usage_id),
zm as (select map_id, max(version) v from map_versions where kind = 'zone_map' group by map_id),
tm as (select map_id, max(version) v from map_versions where kind = 'time_map' group by map_id),
pub_entries as (
  select e.* from rate_entries e join (select pack_id, max(version) as version from pack_versions where version > 0 group by pack_id) l on l.pack_id = e.pack_id and l.version = e.version
  join zm on zm.map_id = e.zone_map_id and zm.v = e.zone_map_version
  join tm on tm.map_id = e.time_map_id and tm.v = e.time_map_version),
pub_cells as (
  select e.pack_id, e.zone_id, e.time_band_id, e.rate_type_id, el.element_id, el.quantity_id, p.tier, p.value
  from pub_entries e join rate_elements el on el.entry_id = e.entry_id
  join rate_params p on p.element_id = el.element_id and p.slot = case when el.module_id = 3 then 1 else 4 end),
lines as (select distinct service, destination, tariff from tariff_lines where file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1)),
hits as (
  select lines.service, lines.destination, lines.tariff, c.pack_id, c.zone_id, c.time_band_id, c.rate_type_id, c.tier, c.value
  from lines join reach r on r.service = lines.service and r.destination = lines.destination
  join pub_cells c on c.pack_id = r.pack_id and c.zone_id = r.zone_id and c.time_band_id = r.time_band_id
   and c.rate_type_id = r.rate_type_id and (coalesce(r.map_tier, 0) = 0 or r.map_tier = c.tier))
select distinct pack_id, zone_id, time_band_id, rate_type_id, tier, service, destination, tariff, value,
  coalesce(tariff::decimal(20,8), value) as rate from hits
