with p as (select * from pack_versions where version > 0),
l as (select pack_id, max(version) v, max(valid_from) mx from p group by pack_id)
select l.pack_id, l.v as latest_version, p.valid_from as latest_valid_from, l.mx as max_valid_from
from l join p on p.pack_id = l.pack_id and p.version = l.v
where p.valid_from < l.mx or (p.valid_from is null and l.mx is not null)
