select element_id, module_id, case when module_id = 3 then 1 else 4 end as price_slot from rate_elements
