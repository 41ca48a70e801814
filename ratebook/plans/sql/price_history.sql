-- Looks at every date on which some version of a pack begins, and takes the version that applies then.
with moments as (
  select distinct pack_id, valid_from as begun from pack_versions where version > 0 and valid_from is not null),
applied as (
  select m.pack_id, m.begun, max(v.version) as version
  from moments m join pack_versions v on v.pack_id = m.pack_id and v.version > 0 and v.valid_from <= m.begun
  group by m.pack_id, m.begun),
spans as (
  select *, lead(begun) over (partition by pack_id order by begun) as until,
         row_number() over (partition by pack_id order by begun) as n from applied),
prices as (
  select e.pack_id, e.zone_id, e.time_band_id, e.rate_type_id, l.quantity_id, p.tier, e.version, max(p.value) as price
  from rate_entries e join rate_elements l using (entry_id)
  join rate_params p on p.element_id = l.element_id and p.slot = case when l.module_id = 3 then 1 else 4 end
  group by all),
runs as (
  select p.*, s.begun, s.until, s.n,
         s.n - row_number() over (partition by p.pack_id, zone_id, time_band_id, rate_type_id, quantity_id, tier, price
                                  order by s.n) as run
  from prices p join spans s using (pack_id, version))
select pack_id, zone_id, time_band_id, rate_type_id, quantity_id, tier, min(begun) as valid_from,
       arg_max_null(until, n) as valid_to, min(version) as version, price
from runs
group by pack_id, zone_id, time_band_id, rate_type_id, quantity_id, tier, price, run
