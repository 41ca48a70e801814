with t as (
  select distinct service, destination <> '*' as per_zone, package_code, service_code, time_band_name, usage_code,
    rate_type_code, tier from tariff_mapping where service is not null and destination is not null),
z as (select distinct code from catalogue_codes where kind = 'zone' and starts_with(code, 'ZN '))
select distinct t.service, case when t.per_zone then substr(z.code, 4) else '*' end as destination,
  t.package_code, t.service_code, z.code as zone_name, t.time_band_name, t.usage_code, t.rate_type_code, t.tier
from t, z
