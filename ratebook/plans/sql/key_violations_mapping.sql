select package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier,
  count(*) as row_count, count(distinct struct_pack(s := service, d := destination)) as source_count
from tariff_mapping
group by package_code, service_code, zone_name, time_band_name, usage_code, rate_type_code, tier
having count(*) > 1 or package_code is null or service_code is null or zone_name is null
  or time_band_name is null or usage_code is null or rate_type_code is null or tier is null
