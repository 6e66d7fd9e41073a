-- Each active series' newest file, if it is sound.
select file_id, series_key from {{check_landing_files}}
where is_newest and is_sound and series_key in (select series_key from {{active_series}})
