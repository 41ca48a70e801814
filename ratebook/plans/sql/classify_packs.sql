with l as (select pack_id, max(version) as version from pack_versions where version > 0 group by pack_id), e as (select effective_at from tariff_files where file_id = (select file_id from tariff_files where status = 0 order by effective_at nulls last, file_id limit 1))
select l.pack_id, l.version, p.valid_from,
  case when p.valid_from > (select effective_at from e) then 'ERR' else 'ADD' end as action
from l join pack_versions p on p.pack_id = l.pack_id and p.version = l.version
