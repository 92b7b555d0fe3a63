"""Search queries over ``indexed_docs``: individual requests and the full ``query_specs`` workload."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.rows import spread
from loadstone.common.scratch import create_scratch_folder
from loadstone.operators import related, search, term_index
from loadstone.operators.currency import convert_currency
from loadstone.operators.elevation import search_with_elevation
from loadstone.operators.workload import Workload
from loadstone.plans.indexing import (
    AnalyzedIndex,
    InvertedIndex,
    delete_and_index,
    merge_and_index,
)
from loadstone.plans.searching import run_workload
from loadstone.queries import sql_fragments as sql
from loadstone.schema import (
    DOCUMENT_FIELDS,
    DOCUMENT_TIME_FIELD,
    INGEST_TIME_FIELD,
    TERM_FIELDS,
)
from loadstone.sources import config
from loadstone.sources.collection import Collection
from loadstone.sources.datasets import read_table

SHORT_PAGE = ("string1_s", "text3_txt_en")
WHOLE_PAGE = (
    *DOCUMENT_FIELDS,
    "tags_ss",
    "data_source_s",
    "lang_s",
    "body_txt",
    "price_d",
    "currency_s",
    INGEST_TIME_FIELD,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "indexed_docs"))


def boolean_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a four-clause boolean query twice: with both text clauses required, and with all clauses optional."""
    documents = read_table(spark, data_dir, "indexed_docs")

    def run_search(search_name: str, text_required: bool) -> DataFrame:
        clauses = [
            search.Clause("string1_s", "vemu"),
            search.Clause("boolean1_b", "true"),
            search.Clause("text1_txt_en", "birun", text_required),
            search.Clause("text3_txt_en", "sutak", text_required),
        ]
        match_count = search.clauses_met(clauses).alias("clauses_met")
        return search.search(documents, clauses).select(
            F.lit(search_name).alias("search_name"), "id", "text3_txt_en", match_count
        )

    return run_search("required", True).union(run_search("optional", False))


BOOLEAN_TERM_SEARCH_SQL = f"""
WITH tested AS (
    SELECT id, text3_txt_en,
           list_contains({sql.tokens("text1_txt_en")}, 'birun')::INT
               + list_contains({sql.tokens("text3_txt_en")}, 'sutak')::INT AS texts_met,
           texts_met + ((string1_s = 'vemu') IS TRUE)::INT + (boolean1_b IS TRUE)::INT AS clauses_met
    FROM indexed_docs
)
SELECT 'required' AS search_name, id, text3_txt_en, clauses_met FROM tested WHERE texts_met = 2
UNION ALL SELECT 'optional', id, text3_txt_en, clauses_met FROM tested WHERE clauses_met > 0
"""


def filtered_sorted_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply range and field existence filters, sort by timestamp and ``integer1_i``, and return hits 11 to 30."""
    filters = [
        search.in_range("integer1_i", 5000),
        search.in_range("long1_l", -9_000_000, 9_000_000),
        search.in_hour_range(
            "timestamp2_tdt",
            datetime(2013, 1, 15, 0, 50),
            datetime(2014, 4, 20, 17, 30),
        ),
        search.exists("double1_d"),
        search.missing("lang_s"),
    ]
    hits = search.search(read_table(spark, data_dir, "indexed_docs"), filters=filters)
    sort_order = [F.desc_nulls_last("timestamp1_tdt"), F.asc_nulls_last("integer1_i")]
    page = search.paginate_hits(hits, sort_order, start=10, rows=20)
    return page.select("hit_rank", "id", "timestamp1_tdt", "integer1_i", "num_found")


FILTERED_SORTED_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY timestamp1_tdt DESC NULLS LAST, integer1_i, id) AS hit_rank,
       id, timestamp1_tdt, integer1_i, count(*) OVER () AS num_found
FROM indexed_docs
WHERE integer1_i >= 5000 AND long1_l BETWEEN -9000000 AND 9000000 AND double1_d IS NOT NULL AND lang_s IS NULL
  AND timestamp2_tdt BETWEEN TIMESTAMP '2013-01-15 00:00:00' AND TIMESTAMP '2014-04-20 17:00:00'
QUALIFY hit_rank BETWEEN 11 AND 30
"""


def field_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 facet counts for each of four fields, over documents where ``boolean1_b`` is true."""
    hits = read_table(spark, data_dir, "indexed_docs").where("boolean1_b")
    return search.facets(hits, ["string1_s", "string2_s", "integer1_i", "tags_ss"])


FIELD_FACETS_SQL = """
WITH hits AS (SELECT * FROM indexed_docs WHERE boolean1_b),
held AS (
    SELECT 'string1_s' AS field, string1_s AS facet_value FROM hits
    UNION ALL SELECT 'string2_s', string2_s FROM hits
    UNION ALL SELECT 'integer1_i', integer1_i::VARCHAR FROM hits
    UNION ALL SELECT 'tags_ss', unnest(list_distinct(tags_ss)) FROM hits
)
SELECT field, facet_value, count(*) AS documents,
       (row_number() OVER (PARTITION BY field ORDER BY documents DESC, facet_value))::INT AS facet_rank
FROM held WHERE facet_value IS NOT NULL GROUP BY field, facet_value QUALIFY facet_rank <= 100
"""


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3000 terms by document frequency for each searchable field."""
    return term_index.get_top_terms(_documents(spark, data_dir))


TOP_TERMS_SQL = f"""
WITH {sql.TERM_OCCURRENCES_CTE}
SELECT field, term, count(DISTINCT id) AS doc_freq,
       (row_number() OVER (PARTITION BY field ORDER BY doc_freq DESC, term))::INT AS term_rank
FROM occurrences WHERE field <> 'boolean1_b' GROUP BY field, term QUALIFY term_rank <= 3000
"""


def _build_index(spark: SparkSession, data_dir: str) -> InvertedIndex:
    index = InvertedIndex(spark, create_scratch_folder(spark))
    index.build(_documents(spark, data_dir))
    return index


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted index, and return its postings with each term's document frequency."""
    return _build_index(spark, data_dir).read(TERM_FIELDS)


BUILD_POSTINGS_SQL = (
    f"WITH {sql.POSTINGS_CTE} SELECT * FROM postings WHERE field <> 'boolean1_b'"
)


def incremental_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a stored collection, upsert ``doc_lines``, delete by ``string2_s``, and return the updated index."""
    collection = Collection.from_documents(
        read_table(spark, data_dir, "indexed_docs"), create_scratch_folder(spark)
    )
    index = InvertedIndex(spark, create_scratch_folder(spark))
    index.build(collection.read(), TERM_FIELDS)
    merge_and_index(read_table(spark, data_dir, "doc_lines"), collection, index)
    delete_and_index(F.col("string2_s") == "tolik", collection, index)
    # The statistics are small enough to broadcast: one row for each of the four fields.
    return index.read().join(
        F.broadcast(index.field_statistics().toDF("field", "field_docs", "mean_len")),
        "field",
    )


INCREMENTAL_INDEX_UPDATE_SQL = f"""
WITH {sql.TYPED_LINES_CTE},
versions AS (SELECT * FROM typed WHERE id IS NOT NULL UNION ALL BY NAME SELECT * FROM main.indexed_docs),
indexed_docs AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
        AND string2_s IS DISTINCT FROM 'tolik'
),
{sql.POSTINGS_CTE},
sizes AS (SELECT field, count(DISTINCT id) AS field_docs, sum(tf) / field_docs AS mean_len FROM postings GROUP BY field)
SELECT * FROM postings JOIN sizes USING (field) WHERE field <> 'boolean1_b'
"""

_SCORED_POSTINGS = """field_sizes AS (
    SELECT field, count(*) AS n, avg(field_len) AS mean_len
    FROM (SELECT DISTINCT field, id, field_len FROM postings) GROUP BY field
),
term_scores AS (
    SELECT field, term, id,
           ln(1 + (n - doc_freq + 0.5::DOUBLE) / (doc_freq + 0.5)) * 2.2 * tf
               / (tf + 1.2 * (0.25 + 0.75 * field_len / mean_len)) AS score
    FROM postings JOIN field_sizes USING (field)
)"""
_TERM_SCORES = f"{sql.POSTINGS_CTE}, {_SCORED_POSTINGS}"


def indexed_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index, then score all matches for a boosted query using only its terms' postings."""
    clauses = [
        search.Clause("text3_txt_en", "Sutak", required=True, boost=2),
        search.Clause("text1_txt_en", "birun"),
        search.Clause("string1_s", "vemu", boost=50),
    ]
    return _build_index(spark, data_dir).search(clauses)


INDEXED_TERM_SEARCH_SQL = f"""
WITH {_TERM_SCORES},
clauses (field, term, boost) AS (
    VALUES ('text3_txt_en', 'sutak', 2), ('text1_txt_en', 'birun', 1), ('string1_s', 'vemu', 50)
)
SELECT id, sum(boost * score) AS score FROM term_scores JOIN clauses USING (field, term)
GROUP BY id HAVING bool_or(field = 'text3_txt_en')
"""

_CANDIDATES = """clause_rows AS (SELECT query_id, unnest(clauses, recursive := true) FROM query_specs),
needs AS (SELECT query_id, count(*) FILTER (required) AS needed FROM clause_rows GROUP BY query_id),
candidates AS (
    SELECT query_id, id, sum(coalesce(boost, 1) * score) AS score
    FROM clause_rows c JOIN needs USING (query_id)
    JOIN term_scores t ON t.field = c.field AND t.term = if(c.field LIKE 'text%', lower(c.term), c.term)
    GROUP BY query_id, id, needed HAVING count(*) FILTER (required) = needed
    UNION ALL SELECT query_id, id, 1 FROM query_specs JOIN indexed_docs ON coalesce(len(clauses), 0) = 0
)"""
_FILTERED = f"""cells AS (UNPIVOT (SELECT id AS doc, COLUMNS(*)::VARCHAR FROM indexed_docs) ON COLUMNS(* EXCLUDE doc)),
filter_rows AS (
    SELECT *, {sql.parse_cell("lo", "bigint")} AS low, {sql.parse_cell("hi", "bigint")} AS high,
           date_trunc('hour', {sql.parse_cell("lo", "timestamp_ntz")}) AS earliest,
           date_trunc('hour', {sql.parse_cell("hi", "timestamp_ntz")}) AS latest
    FROM (SELECT query_id, unnest(filters, recursive := true) FROM query_specs)
),
filtered_out AS (
    SELECT query_id, id FROM candidates JOIN filter_rows USING (query_id) LEFT JOIN cells ON doc = id AND name = field
    WHERE (field IN (SELECT column_name FROM (DESCRIBE indexed_docs)) AND CASE op
        WHEN 'exists' THEN value IS NOT NULL
        WHEN 'missing' THEN value IS NULL
        WHEN 'range' THEN regexp_matches(field, '_[il]$') AND try_cast(value AS BIGINT) >= low
                          AND (high = low OR try_cast(value AS BIGINT) <= high)
        WHEN 'hours' THEN ends_with(field, '_tdt') AND try_cast(value AS TIMESTAMP) BETWEEN earliest AND latest
    END) IS NOT TRUE
),
matches AS (SELECT * FROM candidates ANTI JOIN filtered_out USING (query_id, id))"""
_MATCHES = f"{_TERM_SCORES}, {_CANDIDATES}, {_FILTERED}"


def _prepare_workload(spark: SparkSession, data_dir: str, *parts: str) -> Workload:
    """Build a workload from the requests' clauses, filters and ``parts`` columns; other options use their defaults."""
    requests = read_table(spark, data_dir, "query_specs").select(
        "query_id", "clauses", "filters", *parts
    )
    return Workload(requests, _documents(spark, data_dir))


def workload_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching documents for each request."""
    return _prepare_workload(spark, data_dir).hit_counts()


WORKLOAD_HIT_COUNTS_SQL = f"""
WITH {_MATCHES}
SELECT query_id, count(id) AS num_found FROM query_specs LEFT JOIN matches USING (query_id) GROUP BY query_id
"""


def workload_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts for each request's facet fields over all of its matches."""
    return _prepare_workload(spark, data_dir, "facet_fields", "mincount").facet_counts()


WORKLOAD_FACETS_SQL = f"""
WITH {_MATCHES}
SELECT query_id, name AS field, value AS facet_value, count(*) AS documents,
       (row_number() OVER (PARTITION BY query_id, name ORDER BY documents DESC, value))::INT AS facet_rank
FROM matches JOIN query_specs USING (query_id) JOIN cells ON doc = id
WHERE name IN ('string1_s', 'string2_s', 'integer1_i') AND list_contains(facet_fields, name)
GROUP BY query_id, name, value, mincount HAVING documents >= coalesce(mincount, 1) QUALIFY facet_rank <= 100
"""


def bm25_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hits for each request, ranked by boosted BM25 score."""
    return (
        _prepare_workload(spark, data_dir)
        .page_hits()
        .withColumn("hit_rank", F.col("hit_rank").cast("int"))
    )


BM25_TOP_HITS_SQL = f"""
WITH {_MATCHES}
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id))::INT AS hit_rank, id,
       score
FROM matches QUALIFY hit_rank <= 10
"""


def pruned_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hits for each request, pruning document blocks that cannot contain a top hit."""
    requests = read_table(spark, data_dir, "query_specs").select(
        "query_id", "clauses", "filters"
    )
    hits = Workload(
        requests.withColumn("page_rows", F.lit(3)), _documents(spark, data_dir)
    ).page_hits(prune_from=0)
    return hits.withColumn("hit_rank", F.col("hit_rank").cast("int"))


PRUNED_TOP_HITS_SQL = f"SELECT * FROM ({BM25_TOP_HITS_SQL}) WHERE hit_rank <= 3"


def newest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most recent hits for each request, searching only the time range needed to find them."""
    newest_first = F.array(
        F.struct(
            F.lit(DOCUMENT_TIME_FIELD).alias("field"), F.lit(True).alias("descending")
        )
    )
    requests = read_table(spark, data_dir, "query_specs").select(
        "query_id", "clauses", "filters"
    )
    requests = requests.withColumns({"sort_keys": newest_first, "page_rows": F.lit(3)})
    return (
        Workload(requests, _documents(spark, data_dir))
        .page_hits(narrow_from=0)
        .drop("score")
    )


NEWEST_HITS_SQL = f"""
WITH {_MATCHES}
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY timestamp1_tdt DESC NULLS LAST, id) AS hit_rank, id
FROM matches JOIN indexed_docs USING (id) QUALIFY hit_rank <= 3
"""


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count those with the same ``string1_s`` within one day and list the three most recent."""
    return related.related_documents(_documents(spark, data_dir))


RELATED_DOCUMENTS_SQL = """
SELECT a.id, count(*) AS num_found, list(b.id ORDER BY b.timestamp1_tdt DESC, b.id)[:3] AS newest_ids
FROM (SELECT *, date_trunc('hour', timestamp1_tdt) AS own_hour FROM indexed_docs) a
JOIN indexed_docs b USING (string1_s)
WHERE b.timestamp1_tdt BETWEEN own_hour - INTERVAL 1 DAY AND own_hour + INTERVAL 1 DAY GROUP BY a.id
"""


def search_workload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result page, hit count and facets for each request, and return the pages."""
    requests = read_table(spark, data_dir, "query_specs")
    return run_workload(
        requests, _documents(spark, data_dir), create_scratch_folder(spark), SHORT_PAGE
    ).drop("score")


_PAGES = """usable_keys AS (
    SELECT * FROM (
        SELECT query_id, generate_subscripts(sort_keys, 1) AS key_no, unnest(sort_keys, recursive := true)
        FROM query_specs
    )
    WHERE regexp_matches(field, '_(i|l|f|d|tdt)$') AND field IN (SELECT column_name FROM (DESCRIBE indexed_docs))
),
value_ranks AS (
    SELECT doc, name, dense_rank() OVER (
        PARTITION BY name ORDER BY try_cast(value AS DOUBLE), try_cast(value AS BIGINT), try_cast(value AS TIMESTAMP)
    ) AS place
    FROM cells WHERE name IN (SELECT field FROM usable_keys)
),
sort_values AS (
    SELECT query_id, id, list(coalesce(if(descending, -place, place), 1e18::BIGINT) ORDER BY key_no) AS places
    FROM matches JOIN usable_keys USING (query_id) LEFT JOIN value_ranks ON doc = id AND name = field GROUP BY ALL
),
pages AS (
    SELECT row_number() OVER (PARTITION BY query_id ORDER BY places, if(places IS NULL, round(score, 6), 0) DESC, id)
               AS hit_rank,
           count(*) OVER (PARTITION BY query_id) AS num_found, *
    FROM matches LEFT JOIN sort_values USING (query_id, id) JOIN query_specs USING (query_id)
    QUALIFY hit_rank - coalesce(page_start, 0) BETWEEN 1 AND coalesce(page_rows, 10)
)"""


def _format_fields_sql(fields: tuple[str, ...]) -> str:
    projection_template = "if(coalesce(len(fl), 0) = 0 OR list_has_any(fl, ['*', '{0}']), {0}, NULL) AS {0}"
    return ", ".join(map(projection_template.format, fields))


SEARCH_WORKLOAD_RUN_SQL = f"""
WITH {_MATCHES}, {_PAGES}
SELECT query_id, hit_rank, id, num_found, {_format_fields_sql(SHORT_PAGE)} FROM pages JOIN indexed_docs USING (id)
"""


def analyzed_search_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index text with English stop words, synonyms and stemming, and return pages of full documents with scores."""
    requests = read_table(spark, data_dir, "query_specs")
    documents = _documents(spark, data_dir)
    index = AnalyzedIndex(
        spark, create_scratch_folder(spark), read_table(spark, data_dir, "conf_lines")
    )
    index.build(documents)
    return run_workload(
        requests,
        documents,
        create_scratch_folder(spark),
        WHOLE_PAGE,
        index,
        facets=False,
    )


ANALYZED_SEARCH_RUN_SQL = rf"""
WITH {sql.WORD_LISTS_CTE}, {sql.TERM_OCCURRENCES_CTE},
clause_rows AS (
    SELECT query_id, generate_subscripts(clauses, 1) AS clause_no, unnest(clauses, recursive := true) FROM query_specs
),
texts AS (
    SELECT id, 'text1_txt_en' AS field, text1_txt_en AS text FROM indexed_docs
    UNION ALL SELECT id, 'text3_txt_en', text3_txt_en FROM indexed_docs
),
pieces AS (
    SELECT text, 'en' AS lang, generate_subscripts(found, 1) AS pos, unnest(found) AS piece
    FROM (
        SELECT text, regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}]+[''’]?') AS found
        FROM (SELECT text FROM texts UNION SELECT term FROM clause_rows)
    )
),
expanded AS (
    SELECT text, lang, pos, coalesce(synonym, token) AS token
    FROM (
        SELECT t.* FROM (SELECT *, rtrim(piece, '''’') AS token FROM pieces) t
        ANTI JOIN articles a ON a.lang = t.lang AND a.token = t.token AND t.token <> piece
    ) ANTI JOIN stop_words USING (lang, token) LEFT JOIN synonyms USING (token)
),
analyzed AS (
    SELECT DISTINCT text, pos, if(is_protected, token, coalesce(listed_stem, token)) AS term
    FROM expanded LEFT JOIN protected USING (token) LEFT JOIN stems USING (lang, token)
),
postings AS (
    SELECT field, term, id, count(*) AS tf, field_len, count(*) OVER (PARTITION BY field, term) AS doc_freq
    FROM (
        SELECT field, term, id, count(DISTINCT pos) OVER (PARTITION BY field, id) AS field_len
        FROM texts JOIN analyzed USING (text)
        UNION ALL SELECT field, term, id, 1 FROM occurrences WHERE field NOT LIKE 'text%'
    ) GROUP BY field, term, id, field_len
),
{_SCORED_POSTINGS},
clause_terms AS (
    SELECT c.* REPLACE (a.term AS term) FROM clause_rows c JOIN analyzed a ON a.text = c.term
    WHERE field IN ('text1_txt_en', 'text3_txt_en')
    UNION ALL SELECT * FROM clause_rows WHERE (field IN ('text1_txt_en', 'text3_txt_en')) IS NOT TRUE
),
needs AS (SELECT query_id, count(DISTINCT clause_no) FILTER (required) AS needed FROM clause_terms GROUP BY query_id),
clause_scores AS (
    SELECT query_id, id, required, coalesce(boost, 1) * max(score) AS score
    FROM clause_terms JOIN term_scores USING (field, term) GROUP BY query_id, clause_no, id, required, boost
),
candidates AS (
    SELECT query_id, id, sum(score) AS score FROM clause_scores JOIN needs USING (query_id)
    GROUP BY query_id, id, needed HAVING count(*) FILTER (required) = needed
    UNION ALL SELECT query_id, id, 1 FROM query_specs JOIN indexed_docs ON coalesce(len(clauses), 0) = 0
),
{_FILTERED}, {_PAGES}
SELECT query_id, hit_rank, id, num_found, score, {_format_fields_sql(WHOLE_PAGE)} FROM pages JOIN indexed_docs USING (id)
"""


def elevated_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each query that has elevation rules, pinning or excluding the configured documents."""
    rules = config.read_elevation_rules(read_table(spark, data_dir, "conf_lines"))
    return search_with_elevation(rules, _documents(spark, data_dir), "text3_txt_en")


ELEVATED_SEARCH_SQL = f"""
WITH {_TERM_SCORES},
tags AS (
    SELECT generate_subscripts(found, 1) AS tag_no, unnest(found) AS tag
    FROM (SELECT regexp_extract_all(xml, '<(query|doc)[^>]*>') AS found FROM ({sql.select_xml_file("elevate.xml")}))
),
mentions AS (
    SELECT arg_max(regexp_extract(tag, 'text="([^"]*)"', 1),
           if(tag LIKE '<query%', tag_no, NULL)) OVER (ORDER BY tag_no) AS query_text,
           if(tag LIKE '<doc%', regexp_extract(tag, 'id="([^"]*)"', 1), NULL) AS id,
           contains(tag, 'exclude="true"') AS excluded, tag_no
    FROM tags
),
rules AS (
    SELECT query_text, id, bool_or(excluded) AS excluded, min(tag_no) AS mention
    FROM mentions SEMI JOIN indexed_docs USING (id) GROUP BY ALL
),
matches AS (
    SELECT query_text, id, sum(score) AS score
    FROM (SELECT DISTINCT query_text, unnest({sql.tokens("query_text")}) AS term FROM mentions)
    JOIN term_scores USING (term)
    WHERE field = 'text3_txt_en' GROUP BY ALL
)
SELECT query_text,
       (row_number() OVER (PARTITION BY query_text ORDER BY mention, round(score, 6) DESC, id))::INT AS hit_rank,
       id, mention IS NOT NULL AS pinned, count(*) OVER (PARTITION BY query_text) AS num_found
FROM matches FULL JOIN rules USING (query_text, id) WHERE excluded IS NOT TRUE QUALIFY hit_rank <= 10
"""


def currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each price to euros using the configured exchange rates, and report the conversion route."""
    prices = (
        read_table(spark, data_dir, "indexed_docs")
        .select("id", "price_d", "currency_s")
        .dropna(subset="price_d")
    )
    rates = config.read_currency_rates(read_table(spark, data_dir, "conf_lines"))
    return convert_currency(prices, "price_d", "currency_s", rates, "EUR", "price_eur")


CURRENCY_CONVERSION_SQL = rf"""
WITH tags AS (
    SELECT generate_subscripts(found, 1) AS tag_no, unnest(found) AS tag
    FROM (SELECT regexp_extract_all(xml, '<rate\s[^>]*>') AS found FROM ({sql.select_xml_file("currency.xml")}))
),
listed AS (
    SELECT regexp_extract(tag, 'from="([^"]*)"', 1) AS source, regexp_extract(tag, 'to="([^"]*)"', 1) AS target,
           try_cast(regexp_extract(tag, 'rate="([^"]*)"', 1) AS DOUBLE) AS rate
    FROM tags WHERE rate > 0 QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY tag_no DESC) = 1
),
one_step AS (
    SELECT *
    FROM (SELECT *, 'direct' AS way FROM listed UNION ALL SELECT target, source, 1 / rate, 'inverse' FROM listed)
    QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY way) = 1
),
priced AS (
    SELECT id, price_d, currency_s, euro.way, euro.rate,
           dollar.rate * (SELECT rate FROM one_step WHERE source = 'USD' AND target = 'EUR') AS via_rate
    FROM indexed_docs
    LEFT JOIN one_step euro ON euro.source = currency_s AND euro.target = 'EUR'
    LEFT JOIN one_step dollar ON dollar.source = currency_s AND dollar.target = 'USD'
    WHERE price_d IS NOT NULL
)
SELECT id, price_d, currency_s,
       if(currency_s = 'EUR', 'same', coalesce(way, if(via_rate IS NULL, 'none', 'via_usd'))) AS route,
       price_d * if(currency_s = 'EUR', 1, coalesce(rate, via_rate)) AS price_eur
FROM priced
"""
