-- Rows, nulls and distinct values of every column of the two large tables.
select table_name, column_name, count(*) as n_rows, n_rows - count(content) as n_missing,
       n_missing / n_rows as pct_missing, count(distinct content) + least(n_missing, 1) as n_distinct
from (
    select 'observations' as table_name, *
    from (select columns(*)::text from observations) unpivot include nulls (content for column_name in (columns(*)))
    union all select 'rate_history', *
    from (select columns(*)::text from rate_history) unpivot include nulls (content for column_name in (columns(*)))
) group by 1, 2
