with p as (select * from pack_versions where version > 0),
g as (select pack_id, max(version) as source_version from p where modified_at is null or modified_at < timestamp '2023-01-01' group by 1),
k as (
  select pack_id, source_version, min(valid_from) as valid_from from p left join g using (pack_id)
  where version > coalesce(source_version, 0) group by 1, 2),
n as (select pack_id, max(version) + 1 as version from pack_versions group by 1),
entries as (select e.pack_id, e.entry_id from rate_entries e join k on k.pack_id = e.pack_id and k.source_version = e.version),
elements as (select e.pack_id, l.element_id from entries e join rate_elements l using (entry_id))
select k.pack_id, source_version, case when source_version > 0 then n.version end as version,
  case when source_version > 0 then valid_from end as valid_from,
  (select count(*) from pack_zones z where z.pack_id = k.pack_id and z.version = k.source_version) as zones,
  (select count(*) from entries e where e.pack_id = k.pack_id) as entries,
  (select count(*) from elements l where l.pack_id = k.pack_id) as elements,
  (select count(*) from elements l join rate_params using (element_id) where l.pack_id = k.pack_id) as params
from k join n using (pack_id)
