select file_id, service, destination, tariff, status from tariff_lines
