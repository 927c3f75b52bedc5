"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

MIX_TARGETS = f"""
with recursive sized as (select doc_id, source, len({_WORDS_SQL}) as size from documents),
sources as (
    select source, sum(size) as source_size, (row_number() over (order by source nulls last) - 1) % 3 + 1 as weight
    from sized group by source
),
levels(level) as (
    select 0::double
    union
    select (sum(source_size) - coalesce(sum(3 * source_size) filter (level * weight > 3 * source_size), 0))
        / sum(weight) filter (level * weight <= 3 * source_size)
    from sources, levels group by level
)
select doc_id, size, source_size::bigint as source_size,
    least(3 * source_size, weight * (select max(level) from levels))::double as target
from sized join sources on sized.source is not distinct from sources.source
"""

BASE_TEXT_COUNTS = rf"""
with parsed as materialized (
    select row_number() over () as row_id, doc_id, coalesce(text, '') as text, {_WORDS_SQL} as words,
        [line for line in string_split(coalesce(text, ''), chr(10))
            if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from documents
),
placed as (select row_id, unnest(words) as word, generate_subscripts(words, 1) as place from parsed),
windows as (
    select row_id, place,
        list(word) over (partition by row_id order by place rows between current row and 4 following) as five
    from placed
),
repeated as (
    select row_id, count(distinct covered) as n_repeat_words
    from (select * from windows where len(five) = 5 qualify count(*) over (partition by row_id, five) > 1),
        unnest(range(place, place + 5)) as steps(covered)
    group by row_id
)
select doc_id, len(words) as n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols, len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) as n_repeat_words,
    len(words) < 10 or 100 * coalesce(repeated.n_repeat_words, 0) > 20 * len(words) as base_failed
from parsed left join repeated using (row_id)
"""

CONVERSATION_DIGESTS = """
with turns as (select conv_id, turn, coalesce(role, '') as role, coalesce(text, '') as text from conversations),
joined as (
    select conv_id, count(*) as n_turns,
        string_agg(role || chr(10) || text || chr(10), '' order by turn nulls last, role, text) as said,
        coalesce(string_agg(text, '' order by turn nulls last, text) filter (role = 'assistant'), '') as answered
    from turns group by conv_id
)
select conv_id, n_turns, sha256(said) as turns_sha256, length(answered) as loss_chars, sha256(answered) as loss_sha256
from joined
"""
