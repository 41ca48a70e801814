with pub as (
  select e.pack_id, e.zone_id, e.time_band_id, e.rate_type_id, el.quantity_id, p.slot, p.tier, p.value
  from rate_entries e join (select pack_id, max(version) as version from pack_versions where version > 0 group by pack_id) l on l.pack_id = e.pack_id and l.version = e.version
  join rate_elements el on el.entry_id = e.entry_id join rate_params p on p.element_id = el.element_id),
dr as (
  select e.pack_id, e.zone_id, e.time_band_id, e.rate_type_id, el.quantity_id, p.slot, p.tier, p.value
  from rate_entries e join rate_elements el on el.entry_id = e.entry_id join rate_params p on p.element_id = el.element_id
  where e.version = 0),
both_sides as (select pack_id from pack_versions where version > 0 intersect select pack_id from dr),
j as (
  select coalesce(a.pack_id, b.pack_id) pack_id, coalesce(a.zone_id, b.zone_id) zone_id,
    coalesce(a.time_band_id, b.time_band_id) time_band_id, coalesce(a.rate_type_id, b.rate_type_id) rate_type_id,
    coalesce(a.quantity_id, b.quantity_id) quantity_id, coalesce(a.slot, b.slot) slot, coalesce(a.tier, b.tier) tier,
    a.value published_value, b.value draft_value
  from (select * from pub where pack_id in (select pack_id from both_sides)) a
  full outer join (select * from dr where pack_id in (select pack_id from both_sides)) b
    on a.pack_id = b.pack_id and a.zone_id is not distinct from b.zone_id and a.time_band_id is not distinct from b.time_band_id
   and a.rate_type_id is not distinct from b.rate_type_id and a.quantity_id is not distinct from b.quantity_id and a.slot = b.slot and a.tier = b.tier)
select distinct * from j where published_value is distinct from draft_value
