with packs as (
  select pack_id, max(version) filter (version > 0) as latest, max(version) + 1 as next from pack_versions group by pack_id),
newest as (select kind, map_id, max(version) as version from map_versions group by kind, map_id),
ranked as (
  select e.*, p.next, row_number() over (
    partition by e.pack_id, e.version, zone_map_id, zone_id, time_map_id, time_band_id, rate_type_id
    order by zone_map_version desc nulls last, time_map_version desc nulls last, entry_id desc) as place
  from rate_entries e left join packs p using (pack_id)
  where e.version = 0 or e.version = p.latest)
select entry_id, pack_id, case when r.version = 0 then 0 else next end as version,
       greatest(zone_map_version, z.version) as zone_map_version, greatest(time_map_version, t.version) as time_map_version
from ranked r
left join newest z on z.kind = 'zone_map' and z.map_id = zone_map_id
left join newest t on t.kind = 'time_map' and t.map_id = time_map_id
where place = 1 and (coalesce(z.version > coalesce(zone_map_version, -1), false)
                     or coalesce(t.version > coalesce(time_map_version, -1), false))
