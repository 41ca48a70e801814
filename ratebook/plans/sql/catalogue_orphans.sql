select 'rate_entries' child_table, 'pack_versions' parent_table, count(*) orphan_rows from rate_entries e
  where not exists (select 1 from pack_versions v where v.pack_id = e.pack_id and v.version = e.version)
union all select 'pack_zones', 'pack_versions', count(*) from pack_zones z
  where not exists (select 1 from pack_versions v where v.pack_id = z.pack_id and v.version = z.version)
union all select 'rate_elements', 'rate_entries', count(*) from rate_elements el
  where not exists (select 1 from rate_entries e where e.entry_id = el.entry_id)
union all select 'rate_params', 'rate_elements', count(*) from rate_params p
  where not exists (select 1 from rate_elements el where el.element_id = p.element_id)
union all select 'plan_links', 'pack_versions', count(*) from plan_links l
  where not exists (select 1 from pack_versions v where v.pack_id = l.pack_id)
