"""Quality-detection and profiling jobs over the ``corpus`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.operators import profile, quality
from corpusmill.session import stage_table
from corpusmill.sources.tables import read_table


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus")


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per corpus column other than label."""
    return quality.missing_values(_corpus(spark, root))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating an earlier row's exact text."""
    return quality.exact_duplicates(_corpus(spark, root))


def length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, min, max, std and quartiles of text length."""
    return quality.length_stats(_corpus(spark, root))


def length_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Texts strictly outside the 1.5 x IQR length fences."""
    return quality.length_outliers(_corpus(spark, root))


def empty_short_long(spark: SparkSession, root: str) -> DataFrame:
    """Blank, short and long texts."""
    return quality.empty_short_long(_corpus(spark, root))


def encoding_noise(spark: SparkSession, root: str) -> DataFrame:
    """Texts holding an HTML entity or a tag."""
    return quality.encoding_noise(_corpus(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Texts equal to another only after case and white-space normalisation."""
    return quality.near_duplicates(_corpus(spark, root))


def inconsistent_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw label spellings the default label map rewrites."""
    return quality.inconsistent_labels(_corpus(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw label and the imbalance ratio."""
    return quality.class_balance(_corpus(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality report of the raw corpus, written as a table."""
    return stage_table(quality.quality_report(_corpus(spark, root)), "quality_report")


def noisy_examples(spark: SparkSession, root: str) -> DataFrame:
    """First five texts with common entities or line-break tags."""
    return quality.noisy_examples(_corpus(spark, root))


def quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures per source."""
    return quality.quality_by_source(_corpus(spark, root))


def punct_insensitive_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicates at exact, normalised and punctuation-free strictness."""
    return quality.punct_insensitive_duplicates(_corpus(spark, root))


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of the corpus."""
    return profile.corpus_summary(_corpus(spark, root))


def value_shares(spark: SparkSession, root: str) -> DataFrame:
    """Row shares per label and per source."""
    return profile.value_shares(_corpus(spark, root))


def length_describe(spark: SparkSession, root: str) -> DataFrame:
    """Description of character and word lengths."""
    return profile.length_describe(_corpus(spark, root))


def length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Clipped equal-width histograms of characters and words."""
    return profile.length_histogram(_corpus(spark, root))


def length_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Word-count box statistics per label."""
    return profile.length_by_class(_corpus(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most frequent content words."""
    return profile.top_words(_corpus(spark, root))


def top_words_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent content words per label."""
    return profile.top_words_by_class(_corpus(spark, root))


def language_mix_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Script mix of each source's texts."""
    return profile.language_mix_by_source(_corpus(spark, root))


def label_spelling_report(spark: SparkSession, root: str) -> DataFrame:
    """Label spellings that the label map should cover."""
    return profile.label_spelling_report(_corpus(spark, root))


def script_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of Cyrillic, Latin, mixed and other texts."""
    return profile.script_mix(_corpus(spark, root))


# Reference SQL (DuckDB dialect) for the deterministic corpus measures; the
# tests run it over the same parquet tables and compare results.
_WS = r"[\x{9}-\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WS_CHARS_SQL = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)"
                 "||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)"
                 "||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)"
                 "||chr(8287)||chr(12288)")
_KEY = f"trim(regexp_replace(lower(text), '{_WS}+', ' ', 'g'), ' ')"
_ENTITY_OR_TAG = r"regexp_matches(text, '&([A-Za-z]+|#[0-9]+);') or regexp_matches(text, '<[^>]{1,60}>')"

MISSING_VALUES_SQL = """
select * from (
  select 'row_id' as "column", count(*) filter (where row_id is null) as n_missing from corpus
  union all select 'text', count(*) filter (where text is null) from corpus
  union all select 'source', count(*) filter (where source is null) from corpus
  union all select 'collected_at', count(*) filter (where collected_at is null) from corpus
) where n_missing > 0
"""

EXACT_DUPLICATES_SQL = """
select count(*) as n_rows, count(text) as n_texts, count(text) - count(distinct text) as n_duplicates
from corpus
"""

NEAR_DUPLICATES_SQL = f"""
select greatest(count(distinct text) - count(distinct {_KEY}), 0) as n_near from corpus where text is not null
"""

EMPTY_SHORT_LONG_SQL = f"""
select count(*) filter (where length(trim(text, {_WS_CHARS_SQL})) = 0) as n_empty,
       count(*) filter (where length(text) < 20) as n_short,
       count(*) filter (where length(text) > 5000) as n_long
from corpus
"""

ENCODING_NOISE_SQL = f"""
select count(*) filter (where text is not null and ({_ENTITY_OR_TAG})) as n_encoding from corpus
"""

LENGTH_STATS_SQL = """
select count(l) as n, round_even(avg(l), 1) as mean, round_even(quantile_cont(l, 0.5), 1) as median,
       min(l) as min, max(l) as max, round_even(stddev_samp(l), 1) as std,
       round_even(quantile_cont(l, 0.25), 1) as q1, round_even(quantile_cont(l, 0.75), 1) as q3
from (select length(text) as l from corpus where text is not null)
"""

LENGTH_OUTLIERS_SQL = """
with l as (select length(text) as l from corpus where text is not null),
q as (select quantile_cont(l, 0.25) as q1, quantile_cont(l, 0.75) as q3 from l)
select q1, q3, q1 - 1.5 * (q3 - q1) as lower, q3 + 1.5 * (q3 - q1) as upper,
       (select count(*) from l where l < q1 - 1.5 * (q3 - q1) or l > q3 + 1.5 * (q3 - q1)) as n_outliers
from q
"""

INCONSISTENT_LABELS_SQL = """
with m(k, v) as (values ('positive', 'pos'), ('1', 'pos'), ('true', 'pos'),
                        ('negative', 'neg'), ('0', 'neg'), ('false', 'neg'))
select distinct label as raw_label, m.v as canonical
from corpus join m on lower(corpus.label) = m.k
where m.v <> corpus.label
"""

CLASS_BALANCE_SQL = """
with c as (select label, count(*) as n from corpus where label is not null group by label)
select label, n, case when (select count(*) from c) >= 2
                      then round_even((select max(n) from c) / (select min(n) from c), 4) else 1.0 end
       as imbalance_ratio
from c
"""

NOISY_EXAMPLES_SQL = """
select row_id, substr(text, 1, 200) as snippet from corpus
where text is not null and (contains(text, '&amp;') or contains(text, '&#39;') or contains(text, '<br')
                            or contains(text, '&lt;') or contains(text, '&gt;'))
order by row_id limit 5
"""

CORPUS_SUMMARY_SQL = f"""
select count(*) as n_rows, count(distinct source) as n_sources, count(label) as n_labeled,
       count(*) filter (where label is null) as n_unlabeled,
       avg(length(text)) as mean_chars,
       avg(length(regexp_replace(text, '[^' || '{_WS[1:-1]}' || ']+', 'w', 'g'))
           - length(regexp_replace(text, '[^' || '{_WS[1:-1]}' || ']+', '', 'g'))) as mean_words,
       count(*) filter (where text is null) as n_null_text,
       count(*) filter (where label is null) as n_null_label
from corpus
"""

VALUE_SHARES_SQL = """
with d as (
  select 'label' as dimension, coalesce(label, 'unlabeled') as value from corpus
  union all select 'source', source from corpus),
c as (select dimension, value, count(*) as n from d group by all)
select dimension, value, n,
       round_even(n * 100.0 / sum(n) over (partition by dimension), 1) as pct,
       row_number() over (partition by dimension order by n desc, value) as rank
from c
"""

PUNCT_INSENSITIVE_DUPLICATES_SQL = f"""
with t as (select text, {_KEY} as k from corpus where text is not null),
p as (select text, k, trim(regexp_replace(regexp_replace(k, '\\pP', '', 'g'), ' +', ' ', 'g'), ' ') as pk from t)
select count(*) as n_texts, count(*) - count(distinct text) as n_exact,
       count(distinct text) - count(distinct k) as n_near, count(distinct k) - count(distinct pk) as n_punct
from p
"""

_STOP = ("'the','a','an','and','or','but','in','on','at','to','for','of','with','is','are','was','were','be',"
         "'been','has','have','had','it','this','that','they','i','he','she','we','you','not','no','br','its',"
         "'as','by','from','his','her','their','my','me','him','so','if','would','do','did','does','can',"
         "'could','will','what','which','who','about','just','more','also','when','there','one','all','very',"
         "'up','out','than','into','even','some','only','other','after','how','any','your','them','then',"
         "'these','those','am','each','over','such','through'")

TOP_WORDS_SQL = f"""
with w as (select unnest(regexp_extract_all(lower(text), '[a-z]+')) as word from corpus where text is not null),
c as (select word, count(*) as n from w where length(word) > 2 and word not in ({_STOP}) group by word)
select row_number() over (order by n desc, word) as rank, word, n from c
order by n desc, word limit 20
"""

TOP_WORDS_BY_CLASS_SQL = f"""
with w as (select label, unnest(regexp_extract_all(lower(text), '[a-z]+')) as word
           from corpus where text is not null and label is not null),
c as (select label, word, count(*) as n from w where length(word) > 2 and word not in ({_STOP}) group by all),
r as (select label, row_number() over (partition by label order by n desc, word) as rank, word, n from c)
select * from r where rank <= 10
"""

LENGTH_DESCRIBE_SQL = f"""
with b as (select length(text) as chars,
                  length(regexp_replace(text, '[^' || '{_WS[1:-1]}' || ']+', 'w', 'g'))
                  - length(regexp_replace(text, '[^' || '{_WS[1:-1]}' || ']+', '', 'g')) as words
           from corpus where text is not null)
select 'chars' as measure, count(chars) as count, avg(chars) as mean, stddev_samp(chars) as std,
       min(chars)::double as min, quantile_cont(chars, 0.25) as q25, quantile_cont(chars, 0.5) as q50,
       quantile_cont(chars, 0.75) as q75, max(chars)::double as max from b
union all
select 'words', count(words), avg(words), stddev_samp(words), min(words)::double,
       quantile_cont(words, 0.25), quantile_cont(words, 0.5), quantile_cont(words, 0.75), max(words)::double
from b
"""

QUALITY_BY_SOURCE_SQL = f"""
with l as (select source, text, length(text) as l from corpus),
q as (select source, quantile_cont(l, 0.25) as q1, quantile_cont(l, 0.75) as q3 from l
      where l is not null group by source)
select l.source, count(*) as n_rows,
       count(text) - count(distinct text) as n_duplicates,
       greatest(count(distinct text) - count(distinct trim(regexp_replace(lower(text), '{_WS}+', ' ', 'g'), ' ')), 0)
         as n_near,
       count(*) filter (where l < q1 - 1.5 * (q3 - q1) or l > q3 + 1.5 * (q3 - q1)) as n_outliers,
       count(*) filter (where length(trim(text, {_WS_CHARS_SQL})) = 0) as n_empty,
       count(*) filter (where l < 20) as n_short, count(*) filter (where l > 5000) as n_long,
       count(*) filter (where text is not null and ({_ENTITY_OR_TAG})) as n_encoding,
       avg(l) as mean_length
from l left join q using (source)
group by l.source
"""


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate length percentiles within one percent rank error."""
    from corpusmill.operators import sketches
    return sketches.approx_length_quantiles(_corpus(spark, root))


def approx_distinct_texts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct exact texts and normalised keys."""
    from corpusmill.operators import sketches
    return sketches.approx_distinct_texts(_corpus(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Approximate twenty most frequent content words."""
    from corpusmill.operators import sketches
    return sketches.approx_top_words(_corpus(spark, root))


_WORDS = (f"(length(regexp_replace(text, '[^' || '{_WS[1:-1]}' || ']+', 'w', 'g')) "
          f"- length(regexp_replace(text, '[^' || '{_WS[1:-1]}' || ']+', '', 'g')))")

LENGTH_BY_CLASS_SQL = f"""
with w as (select label, {_WORDS} as words from corpus where text is not null and label is not null),
q as (select label, count(*) as n, quantile_cont(words, 0.25) as q1, quantile_cont(words, 0.5) as median,
             quantile_cont(words, 0.75) as q3 from w group by label),
b as (select w.label, min(words) filter (where words >= q1 - 1.5 * (q3 - q1)) as whisker_lo,
             max(words) filter (where words <= q3 + 1.5 * (q3 - q1)) as whisker_hi
      from w join q using (label) group by w.label)
select q.label, n, q1, median, q3, whisker_lo, whisker_hi,
       (select count(*) from w where w.label = q.label and (words < whisker_lo or words > whisker_hi)) as n_fliers
from q join b using (label)
"""

LENGTH_HISTOGRAM_SQL = f"""
with v as (select 'chars' as series, least(length(text), 5000) as v from corpus where text is not null
           union all select 'words', least({_WORDS}, 800) from corpus where text is not null),
r as (select series, min(v) as lo0, max(v) as hi0 from v group by series),
r2 as (select series, case when lo0 = hi0 then lo0 - 0.5 else lo0 end as lo,
              case when lo0 = hi0 then hi0 + 0.5 else hi0 end as hi from r),
b as (select v.series, least(floor((v - lo) * 50 / (hi - lo)), 49)::int as bin, count(*) as n
      from v join r2 using (series) group by all),
g as (select series, lo, hi, unnest(range(50)) as bin from r2)
select g.series, g.bin::int as bin, lo + g.bin * ((hi - lo) / 50) as bin_lo, lo + (g.bin + 1) * ((hi - lo) / 50) as bin_hi,
       coalesce(n, 0) as n
from g left join b using (series, bin)
"""
