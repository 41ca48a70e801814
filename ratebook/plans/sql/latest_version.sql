with l as (select pack_id, max(version) as version from pack_versions where version > 0 group by pack_id),
d as (select distinct pack_id from pack_versions where version = 0)
select l.pack_id, l.version as latest_version, p.valid_from, d.pack_id is not null as has_draft
from l join pack_versions p on p.pack_id = l.pack_id and p.version = l.version
left join d on d.pack_id = l.pack_id
