select file_id, line_no, g[1] as series_key, g[2] as freq, g[3] as currency, g[4] as currency_denom, g[5] as exr_type,
       g[6] as exr_suffix, try_cast(g[7] as date) as time_period, try_cast(g[8] as decimal(18, 6)) as obs_value,
       g[9] as obs_status, g[10] as obs_conf, g[11] as obs_pre_break, g[12] as obs_com, g[13] as time_format,
       g[14] as breaks, g[15] as collection_code, g[16] as compiling_org, g[17] as diss_org, g[18] as dom_ser_ids,
       g[19] as publ_cb, g[20] as publ_mu, g[21] as publ_public, g[22] as unit_index_base, g[23] as compilation,
       g[24] as coverage, try_cast(g[25] as smallint) as decimals, g[26] as nat_title, g[27] as source_agency,
       g[28] as source_pub, g[29] as title, g[30] as title_compl, g[31] as unit,
       try_cast(g[32] as smallint) as unit_mult
from (select file_id, line_no, [nullif(v, '') for v in f] as g from {{judged_feed_lines}} where reason is null)
