"""DuckDB reference queries for validating some of the corpus reports. They favour clarity over scalability."""

EXACT_DUPLICATES_SQL = r"""
with contents as (
    select doc_id,
           length(coalesce(text, '')) as n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
select doc_id,
       first_value(doc_id) over best_first as keep_id,
       count(*) over (partition by content) as group_size,
       row_number() over best_first = 1 as kept,
       sha256(content) as text_sha256
from contents
window best_first as (partition by content order by n_chars desc, doc_id nulls last)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
# Sliding windows of up to ten words, one starting at each word of each text.
_WORD_WINDOWS_SQL = """
    select *, list(word) over (partition by number order by place rows between current row and 9 following) as onward
    from (select * exclude (words), unnest(words) as word, unnest(range(len(words))) as place from {texts})"""

BENCHMARK_CONTAMINATION_SQL = f"""
with docs as materialized (select row_number() over () as number, doc_id, {_WORDS_SQL} as words from documents),
items as (
    select row_number() over () as number, item_id, {_WORDS_SQL} as words, least(len(words), 10) as width from benchmark
),
windows as (select * from ({_WORD_WINDOWS_SQL.format(texts="items")}) where len(onward) = width),
passages as (
    select number, place, list_slice(onward, 1, width) as onward
    from ({_WORD_WINDOWS_SQL.format(texts="docs")}) join (select distinct width from windows) on width <= len(onward)
),
hits as (
    select passages.number, item_id::varchar as item, unnest(range(passages.place, passages.place + width)) as word
    from passages join windows using (onward)
),
quoted as (
    select number,
           count(distinct word) as n_hit,
           count(distinct item) as n_items,
           string_agg(distinct item, ',' order by item) as listed
    from hits
    group by number
)
select doc_id,
       len(words) as n_words,
       coalesce(n_hit, 0) as n_hit,
       coalesce(n_items, 0) as n_items,
       sha256(coalesce(listed, '')) as items_sha256,
       quoted.n_hit is not null as contaminated
from docs left join quoted using (number)
"""

TOP_COLLOCATIONS_SQL = r"""
with texts as (
    select coalesce(lang, 'und') as lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
),
pieces as (
    select lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') as words
    from texts
),
numbered as (select row_number() over () as number, * from pieces),
starts as (
    select lang, list(word) over (partition by number order by place rows between current row and 2 following) as onward
    from (select number, lang, unnest(words) as word, unnest(range(len(words))) as place from numbered)
),
counts as materialized (
    select lang, array_to_string(onward[:width], ' ') as phrase, width, count(*) as f
    from (select *, unnest(range(1, len(onward) + 1)) as width from starts)
    group by all
),
candidates as materialized (select *, string_split(phrase, ' ') as words from counts where width > 1 and f >= 10),
weakest as (
    select c.lang, c.phrase, c.f as a, front.f as l, back.f as r,
           (1000000::hugeint * c.f * c.f // (front.f::hugeint * back.f))::bigint as score
    from (select *, unnest(range(1, width)) as k from candidates) c
    join counts front on front.lang = c.lang and front.phrase = array_to_string(words[:k], ' ')
    join counts back on back.lang = c.lang and back.phrase = array_to_string(words[k + 1:], ' ')
    qualify row_number() over (partition by c.lang, c.phrase order by score, k) = 1
),
inside as (
    select lang, unnest([words[1] || ' ' || words[2], words[2] || ' ' || words[3]]) as phrase, f
    from candidates
    where width = 3
)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
       phrase, a, l, r, n, score
from weakest w join (select lang, sum(f)::bigint as n from counts where width = 1 group by lang) using (lang)
where not exists (from inside i where i.lang = w.lang and i.phrase = w.phrase and 100 * i.f >= 50 * w.a)
qualify rank <= 2000
"""

HARD_NEGATIVES_SQL = """
with vectors as materialized (
    select row_number() over () as number, vec_id, label,
           list_transform(embedding, lambda x: floor(256 * x::double)::bigint) as vector
    from embeddings
    where label is not null and len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored as materialized (
    select a.number as anchor, a.vec_id as anchor_id, v.number, v.vec_id, a.label = v.label as is_alike,
           coalesce(list_sum([pair[1] * pair[2] for pair in list_zip(a.vector, v.vector)]), 0)::bigint as score
    from vectors a join vectors v on a.number <> v.number
    where a.vec_id % 100 = 0
),
positives as (
    from scored where is_alike qualify row_number() over (partition by anchor order by score desc, vec_id) <= 5
)
select p.anchor_id, p.vec_id as positive_id,
       row_number() over (partition by p.anchor, p.number order by n.score desc, n.vec_id)::int as rank,
       n.vec_id as negative_id, p.score as positive_score, n.score as negative_score
from positives p join scored n using (anchor)
where not n.is_alike and 100 * n.score::hugeint between 30 * p.score::hugeint and 90 * p.score::hugeint
qualify rank <= 10
"""
