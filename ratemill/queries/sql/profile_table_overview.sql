select *, n_duplicates > 0 as has_duplicates from (
    select 'observations' as table_name, 33 as n_cols, count(*) as n_rows, count(*) - count(distinct o) as n_duplicates
    from observations o
    union all select 'rate_history', 9, count(*), count(*) - count(distinct h) from rate_history h
)
