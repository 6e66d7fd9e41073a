select series_key from {{select_series_metadata}}
