with cells as (
  select e.pack_id, e.version, e.zone_id, e.time_band_id, e.rate_type_id, l.quantity_id, p.*
  from rate_entries e join rate_elements l using (entry_id) join rate_params p using (element_id)),
latest as (select pack_id, max(version) as version from pack_versions where version > 0 group by pack_id),
matched as (
  select d.element_id, d.slot, d.tier, any_value(d.value) as old_value,
         count(p.element_id) as n, max(p.value) as published
  from cells d
  left join (select c.* from cells c join latest using (pack_id, version)) p
    on p.pack_id = d.pack_id and p.slot = d.slot and p.tier = d.tier
   and p.zone_id is not distinct from d.zone_id and p.time_band_id is not distinct from d.time_band_id
   and p.rate_type_id is not distinct from d.rate_type_id and p.quantity_id is not distinct from d.quantity_id
  where d.version = 0
  group by d.element_id, d.slot, d.tier)
select element_id, slot, tier, old_value, case when n > 0 then published else old_value end as value,
       old_value is distinct from (case when n > 0 then published else old_value end) as changed
from matched
