with c as (select kind, map_id, max(version) v from map_versions group by kind, map_id)
select c.kind, c.map_id, c.v as current_version, m.valid_from
from c join map_versions m on m.kind = c.kind and m.map_id = c.map_id and m.version = c.v
