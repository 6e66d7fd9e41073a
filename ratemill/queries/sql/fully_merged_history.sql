with merge_span as (select min(time_period) as first_day, max(time_period) as last_day from observations)
from {{merged_history}}
