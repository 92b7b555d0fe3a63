"""Analysis of the multilingual ``body_txt`` of ``indexed_docs`` with the word lists in ``conf_lines``."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.common.rows import spread
from loadstone.operators import analysis, morphology
from loadstone.queries import sql_fragments as sql
from loadstone.sources import config
from loadstone.sources.datasets import read_table

_TOKENS_CTE = rf"""{sql.WORD_LISTS_CTE},
pieces AS (
    SELECT id, lang, generate_subscripts(found, 1)::INT - 1 AS pos, unnest(found) AS piece
    FROM (
        SELECT id, lang_s AS lang, regexp_extract_all(lower(body_txt), '[\p{{L}}\p{{N}}]+[''’]?') AS found
        FROM indexed_docs
    )
),
tokens AS (SELECT id, lang, pos, rtrim(piece, '''’') AS token, token <> piece AS before_apostrophe FROM pieces),
unelided AS (
    SELECT t.* FROM tokens t ANTI JOIN articles a ON a.lang = t.lang AND a.token = t.token AND before_apostrophe
)"""


def _read_texts_and_conf(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return analysis.select_texts(
        read_table(spark, data_dir, "indexed_docs")
    ), read_table(spark, data_dir, "conf_lines")


def tokenize_with_elision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the texts with positions, removing each language's elided articles."""
    texts, conf = _read_texts_and_conf(spark, data_dir)
    return analysis.tokenize_with_elision(texts, config.elided_articles(conf)).drop(
        "lang"
    )


TOKENIZE_WITH_ELISION_SQL = f"""
WITH {_TOKENS_CTE} SELECT id, (row_number() OVER (PARTITION BY id ORDER BY pos))::INT - 1 AS pos, token FROM unelided
"""


def stopword_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that aren't stop words in their document's language."""
    texts, conf = _read_texts_and_conf(spark, data_dir)
    return analysis.remove_stop_words(
        analysis.tokenize(texts), config.stop_words(conf)
    ).drop("lang")


STOPWORD_REMOVAL_SQL = f"WITH {_TOKENS_CTE} SELECT id, pos, token FROM tokens ANTI JOIN stop_words USING (lang, token)"


def synonym_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace or expand each token according to the synonym rules."""
    texts, conf = _read_texts_and_conf(spark, data_dir)
    return analysis.expand_synonyms(
        analysis.tokenize(texts), config.synonyms(conf)
    ).drop("lang")


SYNONYM_EXPANSION_SQL = f"""
WITH {_TOKENS_CTE}
SELECT id, pos, coalesce(synonym, token) AS token, token AS source_token FROM tokens LEFT JOIN synonyms USING (token)
"""


def stem_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem each token using its language's stem dictionary, leaving protected words unchanged."""
    texts, conf = _read_texts_and_conf(spark, data_dir)
    stemmed = analysis.override_stems(
        analysis.tokenize(texts),
        config.stem_dictionary(conf),
        config.read_protected_words(conf),
    )
    return stemmed.drop("lang")


STEM_OVERRIDES_SQL = f"""
WITH {_TOKENS_CTE}
SELECT id, pos, token, if(is_protected, token, coalesce(listed_stem, token)) AS stem,
       CASE WHEN is_protected THEN 'protected' WHEN listed_stem IS NULL THEN 'none' ELSE 'dictionary' END AS rule
FROM tokens LEFT JOIN protected USING (token) LEFT JOIN stems USING (lang, token)
"""


def analyzed_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis chain and count the resulting terms per language."""
    return analysis.build_term_dictionary(*_read_texts_and_conf(spark, data_dir))


ANALYZED_TERM_DICTIONARY_SQL = f"""
WITH {_TOKENS_CTE},
expanded AS (
    SELECT id, lang, pos, coalesce(synonym, token) AS token
    FROM unelided ANTI JOIN stop_words USING (lang, token) LEFT JOIN synonyms USING (token)
)
SELECT coalesce(lang, '') AS lang, if(is_protected, token, coalesce(listed_stem, token)) AS term,
       count(DISTINCT id) AS doc_freq, count(DISTINCT (id, pos)) AS occurrences
FROM expanded LEFT JOIN protected USING (token) LEFT JOIN stems USING (lang, token) GROUP BY 1, 2
"""


def morphological_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the texts, using the user dictionary for Japanese, and apply each language's stemming rules."""
    return morphology.stem_words(*_read_texts_and_conf(spark, data_dir))


def stemmed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of ``prose_docs`` per language, with word counts and stems derived from ``stem_rules``."""
    texts = analysis.select_texts(
        spread(read_table(spark, data_dir, "prose_docs")).withColumnRenamed(
            "text_id", "id"
        )
    )
    conf = read_table(spark, data_dir, "conf_lines").unionByName(
        read_table(spark, data_dir, "language_lines")
    )
    return morphology.stem_vocabulary(
        texts, conf, read_table(spark, data_dir, "stem_rules")
    )
