with m as (
  select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier
  from tariff_mapping),
r as (select row_number() over () as id, * from m),
k as (
  select r.id, r.tier, p.code_id as package_id, s.code_id as service_id, u.code_id as usage_id, z.code_id as zone_id,
    t.code_id as time_band_id, y.code_id as rate_type_id
  from r join catalogue_codes p on p.kind = 'package' and p.code = package_code
  join catalogue_codes s on s.kind = 'service' and s.code = service_code
  join catalogue_codes u on u.kind = 'usage' and u.code = usage_code
  join catalogue_codes z on z.kind = 'zone' and z.code = zone_name
  join catalogue_codes t on t.kind = 'time_band' and t.code = time_band_name
  join catalogue_codes y on y.kind = 'rate_type' and y.code = rate_type_code),
now as (select kind, map_id, max(version) as version from map_versions group by 1, 2),
l as (
  select k.*, pack_id from k join plan_links x using (package_id, service_id, usage_id)
  join now on now.kind = 'plan' and now.map_id = x.plan_id and now.version = x.version),
v as (select l.*, p.version from l join (select pack_id, max(version) as version from pack_versions where version > 0 group by 1) p using (pack_id)),
e as (
  select v.id, v.tier, x.* from v
  join rate_entries x using (pack_id, version, zone_id, time_band_id, rate_type_id)),
o as (
  select e.* from e join now z on z.kind = 'zone_map' and z.map_id = zone_map_id and z.version = zone_map_version
  join now t on t.kind = 'time_map' and t.map_id = time_map_id and t.version = time_map_version),
cell as (select entry_id, p.tier as cell_tier from rate_elements x join rate_params p
  on p.element_id = x.element_id and p.slot = case when x.module_id = 3 then 1 else 4 end),
c as (select o.*, cell_tier from o join cell using (entry_id) where coalesce(tier, 0) = 0 or tier = cell_tier),
d as (
  select c.id from c join rate_entries x on x.version = 0 and x.pack_id = c.pack_id and x.zone_id = c.zone_id
    and x.time_band_id = c.time_band_id and x.rate_type_id = c.rate_type_id
  join cell on cell.entry_id = x.entry_id and cell.cell_tier = c.cell_tier)
select service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier,
  case when id not in (select id from k) then 'unknown_code' when id not in (select id from l) then 'no_link'
    when id not in (select id from v) then 'no_version' when id not in (select id from e) then 'no_entry'
    when id not in (select id from o) then 'old_map' when id not in (select id from c) then 'no_cell' else 'no_draft_cell' end as reason
from r where id not in (select id from d)
