with good as (
    select file_id, count(*) as good_lines,
           count(*) filter (g.series_key <> f.series_key or s.currency is null) as foreign_lines,
           count(*) - count(distinct (g.currency, g.time_period)) as repeated_lines,
           count(*) filter (o.series_key <> f.series_key) as clashing_lines
    from {{parse_feed_lines}} g join landing_files f using (file_id)
    left join rate_series s on s.series_key = g.series_key and s.currency = g.currency
    left join observations o on o.currency = g.currency and o.time_period = g.time_period
    group by file_id
), counted as (
    select file_id, series_key, file_date,
           row_number() over (partition by series_key order by file_date desc, file_id desc) = 1 as is_newest,
           coalesce(n, 0) as data_lines, data_lines - coalesce(good_lines, 0) as bad_lines,
           coalesce(foreign_lines, 0) as foreign_lines, coalesce(repeated_lines, 0) as repeated_lines,
           coalesce(clashing_lines, 0) as clashing_lines
    from {{dated_files}} left join good using (file_id)
    left join (select file_id, count(*) as n from landing_lines where line_no > 1 group by 1) using (file_id)
)
select *, greatest(bad_lines, foreign_lines, repeated_lines, clashing_lines) = 0 as is_sound from counted
