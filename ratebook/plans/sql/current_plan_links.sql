select l.* from plan_links l
  join (select map_id, max(version) v from map_versions where kind = 'plan' group by map_id) c
    on l.plan_id = c.map_id and l.version = c.v
