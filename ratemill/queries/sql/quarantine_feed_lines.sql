select file_id, line_no, series_key, line, reason, field_name from {{judged_feed_lines}} where reason is not null
