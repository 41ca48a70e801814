with p as (select distinct file_id from tariff_files where status = 0),
m as (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping),
un as (
  select l.file_id, count(*) n from tariff_lines l join p on p.file_id = l.file_id
  where not exists (select 1 from tariff_mapping x where x.service = l.service and x.destination = l.destination)
  group by l.file_id),
hits as (
  select l.file_id, l.service, l.destination, l.tariff, m.package_code, m.service_code, m.zone_name, m.time_band_name,
    m.usage_code, m.rate_type_code, m.tier
  from tariff_lines l join p on p.file_id = l.file_id
  join m on m.service = l.service and m.destination = l.destination where m.tier is not null),
bad as (
  select file_id, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier
  from hits group by all having count(distinct tariff) > 1),
keys as (
  select h.file_id, count(distinct struct_pack(s := h.service, d := h.destination)) k
  from hits h join bad b on b.file_id = h.file_id and b.package_code = h.package_code and b.service_code = h.service_code
   and b.zone_name = h.zone_name and b.time_band_name = h.time_band_name and b.usage_code = h.usage_code
   and b.rate_type_code = h.rate_type_code and b.tier = h.tier
  group by h.file_id),
v as (
  select p.file_id, coalesce(un.n, 0) unmapped_lines, coalesce(keys.k, 0) k,
    case when coalesce(un.n, 0) > 0 then 10 when coalesce(keys.k, 0) > 0 then 40 else 2 end as status
  from p left join un on un.file_id = p.file_id left join keys on keys.file_id = p.file_id)
select file_id, status from v
