with zm as (select map_id, max(version) v from map_versions where kind = 'zone_map' group by map_id),
tm as (select map_id, max(version) v from map_versions where kind = 'time_map' group by map_id),
pub_entries as (
  select e.* from rate_entries e join (select pack_id, max(version) as version from pack_versions where version > 0 group by pack_id) l on l.pack_id = e.pack_id and l.version = e.version
  join zm on zm.map_id = e.zone_map_id and zm.v = e.zone_map_version
  join tm on tm.map_id = e.time_map_id and tm.v = e.time_map_version),
pub_cells as (
  select e.pack_id, e.zone_id, e.time_band_id, e.rate_type_id, el.element_id, el.quantity_id, p.tier, p.value
  from pub_entries e join rate_elements el on el.entry_id = e.entry_id
  join rate_params p on p.element_id = el.element_id and p.slot = case when el.module_id = 3 then 1 else 4 end),
names as (select kind, code_id, min(code) code from catalogue_codes group by kind, code_id)
select c.pack_id, l.version, z.code zone_name, t.code time_band_name, r.code rate_type_code,
  c.element_id, c.quantity_id, c.tier, c.value as price
from pub_cells c join (select pack_id, max(version) as version from pack_versions where version > 0 group by pack_id) l on l.pack_id = c.pack_id
left join names z on z.kind = 'zone' and z.code_id = c.zone_id
left join names t on t.kind = 'time_band' and t.code_id = c.time_band_id
left join names r on r.kind = 'rate_type' and r.code_id = c.rate_type_id
