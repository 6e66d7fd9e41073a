select series_key, currency, time_period, obs_value, obs_status
from (select *, split(series_key, '.') as k from observations)
where len(k) = 6 and k[1] = 'EXR' and k[2] in ('D', 'W') and k[4] = 'EUR' and k[5] = 'SP00' and k[6] in ('A', 'F')
  and year(time_period) = 2025
