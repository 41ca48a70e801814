select l.* from tariff_lines l
where l.file_id in (select file_id from tariff_files where status is null or status not in (0, 2))
