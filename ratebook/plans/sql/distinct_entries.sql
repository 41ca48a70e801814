with pe as (select el.element_id, el.entry_id, e.pack_id, el.module_id is not null as has_module
from rate_elements el join rate_entries e on e.entry_id = el.entry_id and e.version = 0
where el.module_id is not null or coalesce(e.external_charge, false))
select pack_id, zone_map_id, zone_map_version, zone_id, time_map_id, time_map_version, time_band_id, rate_type_id,
  rec_version, perform_rating, external_scale, count(*) as entry_count, list_sort(list(entry_id)) as old_entry_ids
from rate_entries e where version = 0 and entry_id in (select entry_id from pe)
group by pack_id, zone_map_id, zone_map_version, zone_id, time_map_id, time_map_version, time_band_id, rate_type_id,
  rec_version, perform_rating, external_scale
