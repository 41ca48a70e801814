select service, destination, count(*) as targets, count(distinct zone_name) as zones
from (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping) m group by service, destination
