with packs as (
  select pack_id, max(version) as source_version from pack_versions
  group by pack_id having max(version) > 0 and min(version) > 0),
begun as (select pack_id from pack_zones where version = 0 union select pack_id from rate_entries where version = 0),
bare as (select pack_id, source_version as version from packs where pack_id not in (select pack_id from begun)),
entries as (select e.pack_id, e.entry_id from rate_entries e join bare using (pack_id, version)),
elements as (select e.pack_id, l.element_id from entries e join rate_elements l using (entry_id))
select pack_id, source_version,
       (select count(*) from pack_zones z join bare using (pack_id, version) where z.pack_id = k.pack_id) as zones,
       (select count(*) from entries e where e.pack_id = k.pack_id) as entries,
       (select count(*) from elements l where l.pack_id = k.pack_id) as elements,
       (select count(*) from elements l join rate_params using (element_id) where l.pack_id = k.pack_id) as params
from packs k
