select * from tariff_mapping
