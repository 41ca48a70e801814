with zm as (select map_id, max(version) v from map_versions where kind = 'zone_map' group by map_id),
tm as (select map_id, max(version) v from map_versions where kind = 'time_map' group by map_id),
e as (
  select e.*, 'published' side from rate_entries e join (select pack_id, max(version) as version from pack_versions where version > 0 group by pack_id) l on l.pack_id = e.pack_id and l.version = e.version
  union all select e.*, 'draft' side from rate_entries e where e.version = 0)
select e.entry_id, e.pack_id, e.version, e.zone_id, e.time_band_id, e.rate_type_id, e.side from e
join zm on zm.map_id = e.zone_map_id and zm.v = e.zone_map_version
join tm on tm.map_id = e.time_map_id and tm.v = e.time_map_version
