select el.element_id, el.entry_id, e.pack_id, el.module_id is not null as has_module
from rate_elements el join rate_entries e on e.entry_id = el.entry_id and e.version = 0
where el.module_id is not null or coalesce(e.external_charge, false)
