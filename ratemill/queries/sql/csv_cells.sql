-- Each cell, null if missing, with the moment that it reads as.
with spread as (
    select file_name, line_no, generate_subscripts(cells, 1)::int as position, nullif(unnest(cells), '') as cell
    from {{csv_records}}
), cut as (
    select *, regexp_extract(cell,
        '^(\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4})(?:[ T](\d\d?):([0-5]\d)(?::([0-5]\d))?( [AP]M)?)?$',
        ['day', 'h', 'm', 's', 'half']) as p
    from spread
), read as (
    select *, translate(p.day, '/.', '--') as dashed, coalesce(try_cast(p.h as int), 0) as hours,
           if(regexp_matches(dashed, '^\d{4}'), try_strptime(dashed, '%Y-%m-%d'),
              try_strptime(dashed, ['%m-%d-%Y', '%d-%m-%Y'])) as midnight
    from cut
)
select file_name, line_no, position, cell,
       case when year(midnight) >= 1 and if(p.half = '', hours <= 23, hours between 1 and 12) then
           midnight + to_hours(case p.half when '' then hours when ' AM' then hours % 12 else hours % 12 + 12 end)
           + to_minutes(coalesce(try_cast(p.m as int), 0)) + to_seconds(coalesce(try_cast(p.s as int), 0)) end as moment
from read
