select m.tier as mapping_tier, c.tier as cell_tier,
  coalesce(coalesce(m.tier, 0) = 0 or m.tier = c.tier, false) as matches
from (select distinct tier from tariff_mapping) m, (select distinct tier from rate_params where tier is not null) c
