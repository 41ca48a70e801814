select file_id, service, destination, count(*) as line_count, count(distinct tariff) as tariff_count
from tariff_lines group by file_id, service, destination
having count(*) > 1 or file_id is null or service is null or destination is null
