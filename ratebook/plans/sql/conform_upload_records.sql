with recs as (
  select distinct file_name, line_no, nullif(service, '') service, nullif(destination, '') destination,
    nullif(tariff, '') tariff, nullif(effective_on, '') effective_on, received_at from tariff_uploads),
typed as (
  select *, case
    when service is null or destination is null then 'missing_key'
    when octet_length(encode(service)) > 128 or octet_length(encode(destination)) > 128 then 'too_long'
    when tariff is not null and not (regexp_matches(tariff, '^[+-]?[0-9]*\.?[0-9]*$') and regexp_matches(tariff, '[0-9]')) then 'bad_number'
    when tariff is not null and (try_cast(tariff as decimal(38,18)) is null
         or abs(round(try_cast(tariff as decimal(38,18)), 4)) >= 1000000) then 'overflow'
  end as reason from recs),
verdict as (
  select *, case when reason is null and count(*) filter (where reason is null)
      over (partition by file_name, service, destination) > 1 then 'repeated_key' else reason end as final_reason
  from typed)
select file_name, line_no, final_reason is null as accepted, final_reason as reason from verdict
