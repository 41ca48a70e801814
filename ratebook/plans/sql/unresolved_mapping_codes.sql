with m as (select distinct service, destination, package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier from tariff_mapping),
u as (
  select 'package' kind, package_code code, m.* from m where package_code not in (select code from catalogue_codes where kind = 'package')
  union all select 'service', service_code, m.* from m where service_code not in (select code from catalogue_codes where kind = 'service')
  union all select 'usage', usage_code, m.* from m where usage_code not in (select code from catalogue_codes where kind = 'usage')
  union all select 'zone', zone_name, m.* from m where zone_name not in (select code from catalogue_codes where kind = 'zone')
  union all select 'time_band', time_band_name, m.* from m where time_band_name not in (select code from catalogue_codes where kind = 'time_band')
  union all select 'rate_type', rate_type_code, m.* from m where rate_type_code not in (select code from catalogue_codes where kind = 'rate_type'))
select kind, code, count(*) as mapping_rows, count(distinct struct_pack(s := service, d := destination)) as sources
from u group by kind, code
